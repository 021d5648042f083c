"""Licence scans with a positional index of rare template words.

Licence notices are templates: word sequences at known positions. A notice in a file must contain
its template's rarest words, at the same distances. The scan looks up each file's licence words with
the highest inverse document frequency, aligns the template postings of each such word with its
place in the file, scores an alignment by the rare words found at their relative positions, and
accepts it only if the template's mandatory key phrase stands in its place word by word.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.quality import free_names

#: After lower-casing, ASCII characters other than letters and digits separate words.
SEPARATORS = r"[\x00-/:-`{-\x7F]+"
RARE_WORDS = 6
SCORE = 0.6


class Template(NamedTuple):
    """A notice's words and the key phrase, part of the notice, that must be present in full."""

    label: str
    notice: str
    key_phrase: str


#: Phrases that name a licence by themselves.
PHRASES = (
    Template("gpl", "gnu general public license", "gnu general public license"),
    Template("apache", "apache license", "apache license"),
    Template("cc-by", "cc by", "cc by"),
    Template("mit", "mit license", "mit license"),
)

#: Standard notices of common licences.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("gpl-2.0", "gnu general public license version 2", "general public license version 2"),
    Template("gpl-3.0", "gnu general public license version 3", "general public license version 3"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    Template("all-rights-reserved", "all rights reserved", "all rights reserved"),
)


def file_words(text: str) -> Column:
    """Lower-case words of a whole text; a null text has none.

    Lower-casing also folds non-ASCII letters, which no template contains and no word ends at.
    """
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), SEPARATORS), lambda w: w != "")


def licence_word_frequencies(files: DataFrame, templates: Sequence[Template], words: str) -> dict[str, int]:
    """Number of files that hold each template word in their array ``words``, over all files. Its size is bounded by the
    templates' vocabulary."""
    vocabulary = sorted({w for t in templates for w in t.notice.split()})
    held = F.explode(F.array_intersect(words, F.array(*map(F.lit, vocabulary))))
    counts = files.select(held.alias("word")).groupBy("word").count()
    return dict.fromkeys(vocabulary, 0) | {r["word"]: r["count"] for r in counts.collect()}


def _anchor(template: Template, frequencies: dict[str, int]) -> int:
    """Place in the notice of the rarest word of its key phrase, which every match must hold."""
    notice, key = template.notice.split(), template.key_phrase.split()
    at = next(i for i in range(len(notice)) if notice[i:i + len(key)] == key)
    return min(range(at, at + len(key)), key=lambda i: (frequencies[notice[i]], i))


def _matches(template: Template, frequencies: dict[str, int], words: Column, rare: Column) -> Column:
    """Places (start, score) where the template stands in the file.

    ``rare`` holds the file's anchor words with their places.
    """
    notice, key = template.notice.split(), template.key_phrase.split()
    by_rarity = sorted(range(len(notice)), key=lambda i: (frequencies[notice[i]], i))
    checked = by_rarity[:RARE_WORDS]
    key_at = next(i for i in range(len(notice)) if notice[i:i + len(key)] == key)

    def share(start: Column) -> Column:
        hits = [F.when(F.get(words, start + i) == notice[i], 1).otherwise(0) for i in checked]
        return sum(hits[1:], hits[0]) / len(checked)

    anchor = _anchor(template, frequencies)
    starts = F.transform(F.filter(rare, lambda x: x["word"] == notice[anchor]), lambda x: x["at"] - anchor)
    in_place = F.filter(starts, lambda s: (s + key_at >= 0) & (F.slice(words, F.greatest(s + key_at, F.lit(0)) + 1, len(key)) == F.array(*map(F.lit, key))))
    scored = F.transform(in_place, lambda s: F.struct(s.alias("start"), share(s).alias("score")))
    return F.filter(scored, lambda m: m["score"] >= SCORE)


def scan_licenses(docs: DataFrame, text: str = "text", phrases: Sequence[Template] = PHRASES,
                  notices: Sequence[Template] = NOTICES) -> DataFrame:
    """``docs`` with a struct column ``licenses``, which replaces a column of that name.

    Its fields: ``n_words``; ``n_base``, the places where a phrase stands; ``first_word`` and
    ``last_word``, the smallest and largest start of these (words from 0, null if none);
    ``base_labels`` and ``labels`` (phrases only, phrases and notices; distinct, sorted, joined by
    commas, empty if none); ``score``, 1 for a phrase, else the best notice's share of rare words in
    place, 0 if none. An empty table gives an empty result.
    """
    templates = [*phrases, *notices]
    # Columns of passing use, named apart from those of ``docs``.
    words_name, rare_name, base, more = passing = free_names(docs, "words", "rare", "base", "more")
    files = docs.withColumn(words_name, file_words(text))
    frequencies = licence_word_frequencies(files, templates, words_name)
    anchors = sorted({t.notice.split()[_anchor(t, frequencies)] for t in templates})
    words, rare = F.col(words_name), F.col(rare_name)
    placed = F.filter(F.transform(words, lambda w, i: F.when(w.isin(anchors), F.struct(w.alias("word"), i.alias("at")))), lambda x: x.isNotNull())
    files = files.withColumn(rare_name, F.when(F.arrays_overlap(words, F.array(*map(F.lit, anchors))), placed)
                             .otherwise(F.array().cast("array<struct<word:string,at:int>>")))

    def labelled(template: Template) -> Column:
        return F.transform(_matches(template, frequencies, words, rare), lambda m: F.struct(
            F.lit(template.label).alias("label"), m["start"].alias("start"), m["score"].alias("score")))

    def found(which: Sequence[Template]) -> Column:
        return F.flatten(F.array(*map(labelled, which)))

    none = F.array().cast("array<struct<label:string,start:int,score:double>>")
    files = (files.withColumn(base, F.when(F.size(rare) > 0, found(phrases)).otherwise(none))
             .withColumn(more, F.when(F.size(rare) > 0, found(notices)).otherwise(none)))
    starts = F.transform(base, lambda m: m["start"].cast("long"))

    def labels(*columns: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.flatten(F.array(*[F.transform(c, lambda m: m["label"]) for c in columns])))), ",")

    best = F.array_max(F.transform(F.concat(base, more), lambda m: m["score"]))
    report = F.struct(F.size(words).cast("long").alias("n_words"), F.size(base).cast("long").alias("n_base"),
                      F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                      labels(base).alias("base_labels"), labels(base, more).alias("labels"),
                      F.coalesce(best, F.lit(0.0)).alias("score"))
    return files.withColumn("licenses", report).drop(*passing)


def document_licenses(spark, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document of ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "licenses.*")
