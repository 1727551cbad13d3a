"""Best documents for many texts at once, by the words that they share.

Texts that are searched for share many words, so their scores share many partial sums. Sets of words
that several texts hold are joined pair by pair into a graph of partial sums. For each slice of
documents every partial sum is worked out once and serves all texts above it. Scores are whole
numbers, so the order in which they are added doesn't matter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.words import Words, non_alphanumeric_bytes, slices, split_words

#: Characters of searched texts that are worked on together; more texts take further passes over the documents.
BLOCK_CHARACTERS = 4_000_000
#: Partial sums held at once, in numbers of 8 bytes.
HELD_SUMS = 4_000_000
SATURATION, LENGTH_SHARE = 12, 25


def rank_documents(items: DataFrame, docs: DataFrame, top: int = 20) -> DataFrame:
    """(item_id, rank, doc_id, score) of the ``top`` documents for each row of ``items`` (item_id, text).

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z in lower case. A term counts
    for more the fewer documents hold it; its repeats in a document count for less each time, and
    for less in long documents. Each repeat in the searched text counts anew. Equal scores are
    ranked by doc_id. Documents without a common term are no result, so null and empty texts on either
    side give no rows. A row of ``items`` that occurs more than once is ranked once; repeated documents
    are ranked each.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARACTERS
    searched = (items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b) for b in range(blocks))
    kinds = (items.schema["item_id"].dataType.simpleString(), docs.schema["doc_id"].dataType.simpleString())
    found = None
    for block in searched:
        ranked = _rank_block(block.toArrow(), docs.select("doc_id", "text"), top, kinds)
        found = ranked if found is None else found.union(ranked)
    return found


def _rank_block(items: pa.Table, docs: DataFrame, top: int, kinds: tuple[str, str]) -> DataFrame:
    context = docs.sparkSession.sparkContext
    words = _terms(items["text"].combine_chunks())
    terms, which = np.unique(words.hashes, return_inverse=True)
    plan = shared_sums([Counter(which[a:b].tolist()) for a, b in pairwise(words.first.tolist())])

    known = context.broadcast(terms)
    counts = docs.mapInArrow(lambda b: _counted(b, known.value), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts = dict(zip(counts["term"].to_pylist(), counts["n"].to_pylist(), strict=True))
    filled, length = counts.get(-1, 0), counts.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * counts.get(t, 0) + 1))) for t in range(len(terms))], np.int64)

    search = context.broadcast(Search(terms, weights, plan, filled, length, top))
    ids = items["item_id"].combine_chunks()
    item_kind, doc_kind = kinds
    best = docs.mapInArrow(lambda b: _searched(b, search.value, ids), f"item_id {item_kind}, item int, doc_id {doc_kind}, score long")
    # Spark cuts each task's rows to the best before it shuffles them.
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def _terms(texts: pa.Array) -> Words:
    return split_words(texts, non_alphanumeric_bytes(), lower=True)


@dataclass
class SharedSums:
    """Sums of term scores as a graph.

    The first sums are ``times[i]`` times the score of ``terms[i]``. Each layer adds sums that join two
    earlier ones. Item i is the total of the sums in ``parts[i]``.
    """

    terms: np.ndarray
    times: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]]
    parts: list[list[int]]

    @property
    def size(self) -> int:
        return len(self.terms) + sum(len(left) for left, _ in self.layers)


def shared_sums(items: list[Counter]) -> SharedSums:
    """Join pairs of sums that several items hold, until no two items share a pair.

    An item's sums are kept in order of how many items hold them, so that common ones lie side by side
    and only neighbours need to be counted: the work grows with the items' length, not its square.
    """
    held = Counter(part for item in items for part in item.items())
    first = {part: i for i, (part, _) in enumerate(sorted(held.items(), key=lambda p: (-p[1], p[0])))}
    parts = [sorted(first[part] for part in item.items()) for item in items]
    layers, size = [], len(first)
    while True:
        often = {pair: n for pair, n in Counter(pair for p in parts for pair in pairwise(p)).items() if n > 1}
        joined: dict[tuple[int, int], int] = {}
        for i, p in enumerate(parts):
            new, at = [], 0
            while at < len(p):
                pair = tuple(p[at : at + 2])
                # A pair gives way to the next one if more items share that.
                if pair in often and often[pair] >= often.get(tuple(p[at + 1 : at + 3]), 0):
                    new.append(joined.setdefault(pair, size + len(joined)))
                    at += 2
                else:
                    new.append(p[at])
                    at += 1
            parts[i] = new
        if not joined:
            break
        layers.append(tuple(np.array(side) for side in zip(*joined, strict=True)))
        size += len(joined)
    terms, times = (np.array(side, np.int64) for side in zip(*first, strict=True)) if first else (np.empty(0, np.int64),) * 2
    return SharedSums(terms, times, layers, parts)


@dataclass
class Search:
    """What a task needs to know: hashes and weights of all searched terms, the graph, and the documents' number and total length."""

    terms: np.ndarray
    weights: np.ndarray
    plan: SharedSums
    filled: int
    length: int
    top: int

    def scores(self, held: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Scores of all items (rows) for documents (columns), from how often each term (row) occurs in them."""
        norm = 100 - LENGTH_SHARE + LENGTH_SHARE * sizes * self.filled // max(self.length, 1)
        of_term = self.weights[:, None] * (1_000_000_000 * held // (1000 * held + SATURATION * norm))
        sums = np.empty((self.plan.size, held.shape[1]), np.int64)
        at = len(self.plan.terms)
        np.multiply(of_term[self.plan.terms], self.plan.times[:, None], out=sums[:at])
        for left, right in self.plan.layers:
            np.add(sums[left], sums[right], out=sums[at : at + len(left)])
            at += len(left)
        return np.stack([sums[parts].sum(axis=0) for parts in self.plan.parts])


def _places(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each word that is a searched term: its text and its term."""
    if not len(terms):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    hit = np.flatnonzero(terms[at] == words.hashes)
    return words.text_of_word()[hit], at[hit]


def _counted(batches: Iterator[pa.RecordBatch], terms: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many documents of a task hold each term (-1: any), and how many terms they have (-2)."""
    held, filled, length = np.zeros(len(terms), np.int64), 0, 0
    for batch in slices(batches):
        words = _terms(batch["text"])
        text, term = _places(words, terms)
        held += np.bincount(np.unique(text * len(terms) + term) % max(len(terms), 1), minlength=len(terms))
        filled += int(np.count_nonzero(np.diff(words.first)))
        length += int(words.first[-1])
    found = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(found, (-1, -2))), pa.array(np.append(held[found], (filled, length)))], ["term", "n"])


def _searched(batches: Iterator[pa.RecordBatch], search: Search, ids: pa.Array) -> Iterator[pa.RecordBatch]:
    """The best documents of each slice for every item."""
    if not search.plan.size:
        return
    width = max(1, HELD_SUMS // (search.plan.size + len(search.terms)))
    for batch in slices(batches):
        batch = batch.sort_by("doc_id")  # so that a stable sort by score leaves equal scores in order
        words = _terms(batch["text"])
        text, term = _places(words, search.terms)
        sizes = np.diff(words.first)
        for begin in range(0, batch.num_rows, width):
            end = min(begin + width, batch.num_rows)
            low, high = np.searchsorted(text, (begin, end))
            held = np.bincount(term[low:high] * (end - begin) + text[low:high] - begin, minlength=len(search.terms) * (end - begin))
            scores = search.scores(held.reshape(len(search.terms), -1), sizes[begin:end])
            best = np.argsort(-scores, axis=1, kind="stable")[:, : search.top]
            found = np.take_along_axis(scores, best, axis=1)
            item, rank = np.nonzero(found > 0)
            docs = batch["doc_id"].take(pa.array(begin + best[item, rank]))
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(item)), pa.array(item.astype(np.int32)), docs, pa.array(found[item, rank])], ["item_id", "item", "doc_id", "score"])
