"""Words of many texts at once, as numpy arrays over the texts' UTF-8 bytes.

Arrow hands a column of texts to Python as one run of bytes with offsets. Splitting and
hashing words on that run costs a few nanoseconds a byte, where a Python loop over words
costs a hundred times that. Memory stays bounded: texts come in slices of ``SLICE_BYTES``
(one longer text makes a slice of its own) and hashes are built in segments.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
SEGMENT = 1 << 18
_GRAM = np.uint64(0x9E3779B97F4A7C15)
_POWER = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    up, down = (np.full(SEGMENT, x, np.uint64) for x in (_POWER, pow(_POWER, -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@cache
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _GRAM) | np.uint64(1)


@cache
def letter_case() -> np.ndarray:
    """Each byte, A-Z as a-z."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


@cache
def blank_bytes() -> np.ndarray:
    """True for the bytes that part words: space and the controls 09 to 0D."""
    table = np.zeros(256, bool)
    table[[32, *range(9, 14)]] = True
    return table


@cache
def non_alphanumeric_bytes() -> np.ndarray:
    """True for ASCII bytes other than 0-9 and a-z; for lower-cased text."""
    table = np.zeros(256, bool)
    table[:128] = True
    table[48:58] = table[97:123] = False
    return table


@dataclass
class Words:
    """Words of a slice of texts: word i is data[starts[i]:ends[i]], text t has words first[t] to first[t + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.empty(len(self.starts), np.uint64)
        up, down = _powers()
        i = 0
        while i < len(out):
            begin = self.starts[i]
            j = int(np.searchsorted(self.ends, begin + SEGMENT, "right"))
            if j == i:
                out[i] = _long_hash(self.data[begin : self.ends[i]])
                i += 1
                continue
            part, at = self.data[begin : self.ends[j - 1]], self.starts[i:j] - begin
            sums = np.concatenate(([np.uint64(0)], np.cumsum(_byte_codes()[part] * up[: len(part)])))
            out[i:j] = (sums[self.ends[i:j] - begin] - sums[at]) * down[at]
            i = j
        return mix(out)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def _long_hash(data: np.ndarray) -> np.uint64:
    """Hash of a word longer than a segment, equal for equal words."""
    up, _ = _powers()
    total = np.uint64(len(data))
    for k in range(0, len(data), SEGMENT):
        part = data[k : k + SEGMENT]
        total = mix(np.array([total + np.sum(_byte_codes()[part] * up[: len(part)], dtype=np.uint64)]))[0]
    return total


def grams(hashes: np.ndarray, k: int) -> np.ndarray:
    """A hash for every run of k consecutive words, by the run's first word."""
    n = max(0, len(hashes) - k + 1)
    out = hashes[:n].copy()
    for j in range(1, k):
        out *= _GRAM
        out += hashes[j : j + n]
    return mix(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one run, and the offsets at which each begins (null: empty)."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, breaks: np.ndarray, lower: bool = False) -> Words:
    """Words of each text: the longest runs of bytes for which ``breaks`` is false."""
    data, offsets = text_bytes(texts)
    if lower:
        data = letter_case()[data]
    gap = np.ones(len(data) + 1, bool)
    gap[:-1] = breaks[data]
    before = np.empty(len(data) + 1, bool)
    before[0], before[1:] = True, gap[:-1]
    before[offsets] = True
    starts = np.flatnonzero(before & ~gap)
    after = gap[1:].copy()
    inner = offsets[(offsets > 0) & (offsets <= len(data))]
    after[inner - 1] = True
    ends = np.flatnonzero(after & ~gap[:-1]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold at most ``SLICE_BYTES`` together, or one text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to
