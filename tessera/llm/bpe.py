"""Byte-pair encoding by a tokenization automaton, and decoding from its arc labels.

The automaton reads base symbols and emits tokens. It starts with one state and one arc per symbol;
merges are added in rank order. The gadget for a merge (a, b) forbids arc b right after arc a and
adds an arc ab in its place. A state is therefore given by the arc that led to it, and whether arc y
may follow arc x depends only on the merges that made both. Those answers form the transition
table, which is filled as words need it. Each word has exactly one path, its encoding.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
import unicodedata
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import batches_of
from tessera.session import ship_package

VOCABULARY_FILE = "word_bpe_49k.json"
#: Results kept for reuse, and the longest text they are kept for. A full store starts anew, and a
#: longer text is encoded each time; neither changes a result.
_STORE_ENTRIES, _STORE_CHARS = 400_000, 64


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies: itself if it
    is a visible Latin-1 character, else the next free one from U+0100."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return [chr(b if b in visible else 256 + hidden.index(b)) for b in range(256)]


class TokenizationAutomaton:
    """Encoder and decoder for a lower-casing, word-final byte-level BPE vocabulary in JSON form."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in [*model["vocab"].items(), *added.items()]}
        self.added = added
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.split_words = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self._compile(model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]], model["end_of_word_suffix"] or "")
        self.follows = _Store(lambda arcs: self._may_follow(*arcs, len(self.rank)))
        self.words = _Store(self._word)
        #: Runs between spaces, which no word spans: most are asked for often, punctuation included.
        self.runs = _Store(lambda run: b"".join(map(self.words.__getitem__, self.split_words.findall(run))))

    def _compile(self, vocabulary: dict[str, int], merges: list[list[str]], end: str) -> None:
        """Arcs are written as one character per byte, the last byte of a word raised by 256."""
        to_bytes = str.maketrans({symbol: chr(b) for b, symbol in enumerate(_byte_symbols())})

        def arc(token: str) -> str:
            plain = token.removesuffix(end).translate(to_bytes)
            return _mark_end(plain) if end and token.endswith(end) and plain else plain

        self.mark_end = _mark_end if end else str
        merges = [(arc(a), arc(b)) for a, b in merges]
        self.rank = {pair: r for r, pair in reversed(list(enumerate(merges)))}
        #: Per arc: the rank of the merge that made it, and its two parts.
        self.made: dict[str, tuple[int, str, str]] = {chr(b): (-1, "", "") for b in range(512 if end else 256)}
        for rank, (a, b) in enumerate(merges):
            if a + b not in self.made and a in self.made and b in self.made and self._may_follow(a, b, rank):
                self.made[a + b] = (rank, a, b)
        self.ids = {arc(token): i.to_bytes(4, "little") for token, i in vocabulary.items() if arc(token) in self.made}
        #: Length of the longest arc that begins with the given three characters.
        self.reach: dict[str, int] = {}
        for label in self.made:
            self.reach[label[:3]] = max(self.reach.get(label[:3], 0), len(label))

    def _may_follow(self, left: str, right: str, before: int) -> bool:
        """Whether no merge of a rank under ``before`` joins symbols across the boundary.

        Goes back in time: the later-made of the two arcs is taken apart, and the parts that touched
        the boundary until then must not have had an earlier merge. Of equal merges the left one
        comes first.
        """
        while True:
            if self.rank.get((left, right), before) < before:
                return False
            made_left, made_right = self.made[left], self.made[right]
            if made_left[0] > made_right[0]:
                before, left = made_left[0], made_left[2]
            elif made_right[0] >= 0:
                before, right = made_right[0] + 1, made_right[1]
            else:
                return True

    def _word(self, word: str) -> bytes:
        """Token ids of one word, as little-endian 32-bit integers.

        Takes the longest arc that may follow the one before, and goes back where none leads on.
        Each prefix has one path only, so a place once left that way is never entered again.
        """
        text = self.mark_end(word.encode().decode("latin-1"))
        ids, follows, reach = self.ids, self.follows, self.reach
        if text in ids:
            return ids[text]
        path, left, at, size = [], set(), 0, len(text)
        stop = reach.get(text[:3], 2)
        while at < size:
            while stop > at:
                arc = text[at:stop]
                if arc in ids and stop not in left and (not path or follows[path[-1], arc]):
                    path.append(arc)
                    at = stop
                    stop = min(at + reach.get(text[at:at + 3], 2), size)
                    break
                stop -= 1
            else:
                left.add(at)
                stop = at - 1
                at -= len(path.pop())
        return b"".join(map(ids.__getitem__, path))

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian 32-bit integers."""
        out = []
        for part in self.split_added.split(text) if self.split_added else [text]:
            if part in self.added:
                out.append(self.added[part].to_bytes(4, "little"))
                continue
            # Each character is lower-cased by itself, so a final sigma is no special case.
            plain = part if part.isascii() else unicodedata.normalize("NFC", part).replace("Σ", "σ")
            out.extend(map(self.runs.__getitem__, plain.lower().replace("\n", " ").split(" ")))
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The labels of the tokens' arcs, separated by spaces."""
        return " ".join(map(self.labels.__getitem__, ids.tolist()))


class _Store(dict):
    """Results of a function, each computed when first asked for."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        result = self.compute(key)
        if len(self) >= _STORE_ENTRIES:
            self.clear()
        if len(key) <= _STORE_CHARS:
            self[key] = result
        return result


def _mark_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + 256)


_compiled: dict[int, TokenizationAutomaton] = {}


def _automaton(vocabulary: str) -> TokenizationAutomaton:
    """The automaton of a vocabulary, compiled once per Python worker."""
    key = hash(vocabulary)
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = TokenizationAutomaton(vocabulary)
    return _compiled[key]


def read_vocabulary(path: str | None = None) -> str:
    """Text of a vocabulary file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """``docs`` with the token ids of each whole text in a new array<int> column ``tokens``, which
    replaces a column of that name. A null text has no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    ship_package(docs.sparkSession)
    kept = docs.drop(tokens) if tokens != text else docs

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value)
        for batch in batches:
            for piece in batches_of(batch, text, 4 << 20):
                ids = [automaton.encode(t or "") for t in piece.column(text).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
                columns = dict(zip(piece.schema.names, piece.columns)) | {tokens: lists}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = kept.withColumn(tokens, F.array().cast("array<int>")).schema
    return kept.mapInArrow(encode, schema)


def decode_tokens(docs: DataFrame, vocabulary: str, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of each token array in a new column ``text``; null tokens give an
    empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(ids):
        automaton = _automaton(shared.value)
        return ids.map(lambda row: "" if row is None else automaton.decode(row))

    ship_package(docs.sparkSession)
    return docs.withColumn(text, decode(tokens))


def token_digests(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """Per row of (doc_id, tokens): number of tokens, and SHA-256 of the ids and the decoded text."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value)
        for batch in batches:
            rows = [row.values.to_numpy(zero_copy_only=False) for row in batch.column("tokens")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(r) for r in rows], pa.int64()),
                 pa.array([hashlib.sha256(r.astype("<u4").tobytes()).hexdigest() for r in rows], pa.string()),
                 pa.array([hashlib.sha256(automaton.decode(r).encode()).hexdigest() for r in rows], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "tokens").mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_tokens(spark, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document of ``documents``, encoded and decoded whole."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    vocabulary = read_vocabulary()
    return token_digests(encode_texts(docs, vocabulary), vocabulary)
