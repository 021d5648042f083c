"""Token counts of whole texts without making token ids.

A token never spans white space, so a text's count is the sum over its words of the pieces of each.
Every distinct word of the corpus is cut into pieces once; the texts then only carry how often they
hold each word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bpe import read_vocabulary
from tessera.llm.words import batches_of
from tessera.session import materialize, ship_package

#: The most frequent words, up to this many and this long, go to every task as a table (about 5 MB
#: at most). All others are joined by word.
SHARED_WORDS, SHARED_CHARS = 1 << 18, 32


def _tokenizer(vocabulary: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words between ASCII white space of all texts, as codes into the distinct ones, and the
    text that each belongs to. Null texts have none."""
    lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.large_string()))
    words, owners = lists.flatten(), pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    filled = pc.not_equal(words, "")
    return words.filter(filled).dictionary_encode(), owners[filled.to_numpy(zero_copy_only=False)]


def count_pieces(texts: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Each distinct word of the column ``text`` once: ``word``, its number of occurrences ``n`` and
    its number of tokens ``pieces``."""
    shared = texts.sparkSession.sparkContext.broadcast(vocabulary)
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batches_of(batch, text):
                words, _ = _words(piece.column(text))
                n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                yield pa.RecordBatch.from_arrays([words.dictionary.cast(pa.string()), pa.array(n, pa.int64())], ["word", "n"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            encoded = tokenizer.encode_batch(batch.column("word").to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(map(len, encoded), pa.int64())], ["word", "n", "pieces"])

    counted = texts.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.mapInArrow(cut, "word string, n long, pieces long")


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    ``vocabulary`` is the text of a JSON tokenizer file whose tokens never span white space; others
    are refused. Special tokens written out in a text count as one token each. Null and empty texts
    have no bytes and no tokens; repeated rows and null keys each keep a row; other columns are left out.
    """
    spark = docs.sparkSession
    tokenizer = _tokenizer(vocabulary)
    if len(tokenizer.encode("a b\n c", add_special_tokens=False)) != sum(len(tokenizer.encode(w, add_special_tokens=False)) for w in "abc"):
        raise ValueError("this vocabulary has tokens for white space, which this count leaves out")
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    pieces = materialize(spark, count_pieces(docs, vocabulary), "word_pieces")
    frequent = (pieces.filter(F.length("word") <= SHARED_CHARS).orderBy(F.desc("n"), "word").limit(SHARED_WORDS)
                .select("word", "pieces").toArrow().combine_chunks())
    shared = spark.sparkContext.broadcast(frequent)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value.column("word").combine_chunks()
        known = known.chunk(0) if isinstance(known, pa.ChunkedArray) else known
        known = known.cast(pa.large_string())
        sizes = shared.value.column("pieces").to_numpy()
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for piece in batches_of(batch, "text"):
                texts = piece.column("text")
                words, owners = _words(texts)
                distinct = len(words.dictionary)
                # How often each text holds each of its words.
                held, times = np.unique(owners.astype(np.int64) * distinct + words.indices.to_numpy(), return_counts=True)
                owner, code = np.divmod(held, max(distinct, 1))
                place = pc.index_in(words.dictionary, value_set=known).fill_null(-1).to_numpy()[code]
                found = place >= 0
                n_tokens = np.zeros(len(texts), np.int64)
                np.add.at(n_tokens, owner[found], times[found] * sizes[place[found]])
                rest = np.searchsorted(owner[~found], np.arange(len(texts) + 1))
                other = pa.StructArray.from_arrays([words.dictionary.take(pa.array(code[~found])).cast(pa.string()), pa.array(times[~found])], ["word", "times"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + len(texts))), piece.column("key"), pc.binary_length(texts.fill_null("")).cast(pa.int64()),
                     pa.array(n_tokens), pa.ListArray.from_arrays(pa.array(rest, pa.int32()), other)],
                    ["row", "key", "n_bytes", "n_tokens", "others"])
                row += len(texts)

    kind = docs.schema["key"].dataType.simpleString()
    texts = materialize(spark, docs.mapInArrow(measure, f"row long, key {kind}, n_bytes long, n_tokens long, others array<struct<word:string,times:long>>"), "word_frequencies")
    others = (texts.select("row", F.inline("others")).join(pieces.select("word", "pieces"), "word")
              .groupBy("row").agg(F.sum(F.col("times") * F.col("pieces")).alias("more")))
    return (texts.drop("others").join(others, "row", "left")
            .select(F.col("key").alias(key), "n_bytes", (F.col("n_tokens") + F.coalesce("more", F.lit(0))).alias("n_tokens")))


def document_token_counts(spark, tables_dir: str, limit: int = 2048) -> DataFrame:
    """Bytes and tokens of every document of ``documents``, and whether it has over ``limit`` tokens."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return count_tokens(docs, read_vocabulary()).withColumn("over_limit", F.col("n_tokens") > limit)
