"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A word's hash is a polynomial over its bytes modulo 2**64. Prefix sums over the column's byte
buffer give every word's hash at once, so no Python object is made per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
PIECE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_CHAIN = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection on 64-bit integers)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _byte_codes(is_separator) -> np.ndarray:
    """A random code per byte, 0 for separators; A-Z share the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[[b for b in range(256) if is_separator(b)]] = 0
    return codes


#: Words are runs of anything but ASCII white space.
SPACED = _byte_codes(lambda b: b == 32 or 9 <= b <= 13)
#: Words are runs of ASCII letters, digits and non-ASCII characters; punctuation separates.
ALPHANUMERIC = _byte_codes(lambda b: b < 128 and not chr(b).isalnum())

_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, at least ``n`` of each."""
    size = max(PIECE_BYTES * 2, 1 << (n - 1).bit_length())
    if size not in _powers:
        _powers.clear()
        _powers[size] = tuple(np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, b)]))
                              for b in (_BASE, _BASE_INVERSE))
    return _powers[size]


@dataclass
class Words:
    """Hashes of all words of a text column; text ``i`` owns ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def _text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and the offset of each text in them; a null has no bytes."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def hash_words(texts: pa.Array, codes: np.ndarray = ALPHANUMERIC) -> Words:
    """Hash every word of every text. Works through pieces of about 1 MB cut between words, so
    memory does not depend on how long a text is."""
    if len(texts) == 0:
        return Words(np.zeros(0, np.uint64), np.zeros(1, np.int64))
    data, offsets = _text_bytes(texts)
    starts_of_texts = np.unique(offsets[:-1])
    hashes, places, at = [], [], 0
    while at < len(data):
        to = min(at + PIECE_BYTES, len(data))
        while to < len(data) and codes[data[to]]:
            gaps = np.flatnonzero(codes[data[to:to + 4096]] == 0)
            to = min(to + (int(gaps[0]) if len(gaps) else 4096), len(data))
        code = codes[data[at:to]]
        word = code != 0
        opens, closes = word.copy(), word.copy()
        opens[1:] &= ~word[:-1]
        closes[:-1] &= ~word[1:]
        inner = starts_of_texts[np.searchsorted(starts_of_texts, at):np.searchsorted(starts_of_texts, to)] - at
        opens[inner] = word[inner]
        inner = inner[inner > 0] - 1
        closes[inner] = word[inner]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        power, inverse = _power_tables(len(code))
        sums = np.zeros(len(code) + 1, np.uint64)
        np.cumsum(code * power[:len(code)], out=sums[1:])
        hashes.append(mix((sums[last + 1] - sums[first]) * inverse[first]))
        places.append(first + at)
        at = to
    if not hashes:
        return Words(np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64))
    places = np.concatenate(places)
    return Words(np.concatenate(hashes), np.searchsorted(places, offsets))


def chain(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of ``n`` consecutive entries."""
    out = hashes[:len(hashes) - n + 1].copy()
    for k in range(1, n):
        out = out * _CHAIN + hashes[k:len(hashes) - n + 1 + k]
    return mix(out)


def hash_shingles(words: Words, n: int = SHINGLE_WORDS) -> Words:
    """Hashes of all runs of ``n`` words inside each text. A text of fewer words, but at least one,
    has a single shingle of all its words."""
    counts = words.counts
    sizes = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    first = np.concatenate([[0], np.cumsum(sizes)])
    out = np.zeros(first[-1], np.uint64)
    if len(words.hashes) >= n:
        runs = chain(words.hashes, n)
        whole = np.zeros(len(words.hashes) + 1, np.int64)
        long = counts >= n
        np.add.at(whole, words.first[:-1][long], 1)
        np.add.at(whole, words.first[1:][long] - n + 1, -1)
        inside = np.cumsum(whole[:-1])[:len(runs)] > 0
        target = np.zeros(first[-1] + 1, np.int64)
        np.add.at(target, first[:-1][long], 1)
        np.add.at(target, first[1:][long], -1)
        out[np.cumsum(target[:-1]) > 0] = runs[inside]
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        out[first[i]] = chain(words.hashes[words.first[i]:words.first[i + 1]], int(counts[i]))[0] ^ np.uint64(counts[i])
    return Words(out, first)


def batches_of(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20):
    """Slices of a record batch whose text column has about ``most_bytes`` each; a longer text has
    a slice of its own."""
    texts = batch.column(column)
    if len(texts) == 0:
        return
    sizes = texts.fill_null("") if texts.null_count else texts
    ends = np.cumsum(pc.binary_length(sizes).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to
