"""Packing of tokenised documents into training sequences of equal length and similar cost."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ledgerline.llm.tokenizing import WordTokenizer
from ledgerline.llm.words import slices

#: Tokens that are packed together.
POOL_TOKENS = 4_000_000


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 2, attention: float = 1 / 2048) -> DataFrame:
    """Pieces of documents, placed in sequences: (doc_id, start, length, ids, doc_tokens, sequence_id, offset).

    Each text of ``docs`` (doc_id: long, text) is encoded whole by the tokenizer file and closed
    by ``end_id``; null and empty texts are that id alone. ``ids`` holds a piece's ids as unsigned
    little-endian 32-bit numbers. A piece of n tokens costs n + attention * n**2. From the longest
    on, documents go to the sequence that has cost least so far and still has room; what doesn't fit
    goes on to the next. All sequences get full: the last tokens of a pool go to shorter sequences
    whose lengths are powers of two, so no padding is needed.

    Each task packs its own documents, pool by pool, without a shuffle. Repeated rows are packed as
    often as they occur.
    """
    encoder = WordTokenizer(tokenizer)
    schema = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select("doc_id", "text").mapInArrow(lambda b: _packed(b, encoder, capacity, end_id, attention), schema)


def _packed(batches: Iterator[pa.RecordBatch], encoder: WordTokenizer, capacity: int, end_id: int, attention: float) -> Iterator[pa.RecordBatch]:
    sequence = TaskContext.get().partitionId() << 33
    docs: list = []
    tokens: list[np.ndarray] = []
    size = 0
    for batch in slices(batches):
        ids, begins = encoder.encode(batch["text"], end_id)
        docs += zip(batch["doc_id"].to_pylist(), (begins[:-1] + size).tolist(), np.diff(begins).tolist(), strict=True)
        tokens.append(ids)
        size += len(ids)
        if size >= POOL_TOKENS:
            sequence = yield from _pool(docs, np.concatenate(tokens), sequence, capacity, attention)
            docs, tokens, size = [], [], 0
    if docs:
        yield from _pool(docs, np.concatenate(tokens), sequence, capacity, attention)


def sequence_lengths(tokens: int, capacity: int) -> list[int]:
    """Full sequences, then powers of two for the rest."""
    rest = tokens % capacity
    return [capacity] * (tokens // capacity) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def place(lengths: list[int], capacity: int, attention: float) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) for each piece; together they fill all sequences."""
    room = sequence_lengths(sum(lengths), capacity)
    filled = [0] * len(room)
    cheapest = [(0.0, s) for s in range(len(room))]
    for doc in sorted(range(len(lengths)), key=lambda d: -lengths[d]):
        start = 0
        while start < lengths[doc]:
            cost, s = heapq.heappop(cheapest)
            n = min(lengths[doc] - start, room[s] - filled[s])
            yield doc, start, n, s, filled[s]
            start += n
            filled[s] += n
            if filled[s] < room[s]:
                heapq.heappush(cheapest, (cost + n + attention * n * n, s))


def _pool(docs: list, ids: np.ndarray, sequence: int, capacity: int, attention: float) -> Iterator[pa.RecordBatch]:
    """Pieces of one pool; returns the next free sequence number."""
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    rows, last = [], 0
    for doc, start, n, s, offset in place([n for _, _, n in docs], capacity, attention):
        doc_id, begin, size = docs[doc]
        rows.append((doc_id, start, n, ids[begin + start : begin + start + n].astype("<u4").tobytes(), size, sequence + s, offset))
        last = max(last, s)
        if len(rows) == 1000:
            yield _batch(rows, names)
            rows = []
    if rows:
        yield _batch(rows, names)
    return sequence + last + 1


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, zip(*rows, strict=True), strict=True)], names)
