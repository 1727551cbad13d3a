"""Removal of word passages that an earlier document already holds.

Seed and extend: from every run of ``threshold`` words, winnowing picks the short word group
with the smallest hash. Equal runs pick equal groups, so documents that share a long
passage share anchors, and an anchor that only one document has needs no further look.
Documents are joined on their anchors; around each shared one the match is extended both
ways by comparing the runs that chose it. Runs that touch merge into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import Words, blank_bytes, grams, slices, split_words

#: Words of an anchor. Shorter ones are shared by chance, longer ones lie more densely.
ANCHOR_WORDS = 6


def remove_repeats(docs: DataFrame, threshold: int = 13) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of ``docs`` (doc_id: long, text).

    Words are runs of anything but blanks. A passage is ``threshold`` or more consecutive words;
    each word of a passage that also stands in a document with a smaller doc_id is removed.
    Passages are judged on the texts as given. ``text`` holds the words that stay, joined by
    single spaces. Null and short texts keep all their words (none, for null). Rows that share
    a doc_id don't affect each other; a row without doc_id neither loses words nor takes any.
    """
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text")
    texts = docs.repartition(_partitions(docs), "row")

    anchors = docs.where("doc_id is not null").mapInArrow(lambda b: _anchors(b, threshold), "row long not null, doc_id long not null, anchor long not null")
    anchors = anchors.repartition(_partitions(docs), "anchor")
    seeds = anchors.join(_shared(anchors, "anchor"), "anchor").groupBy("row", "doc_id").agg(F.collect_set("anchor").alias("anchors")).select("row", "anchors")

    runs = texts.join(seeds, "row").select("row", "doc_id", "text", "anchors")
    runs = runs.mapInArrow(lambda b: _runs_at(b, threshold), "row long not null, doc_id long not null, run long not null, start int not null").repartition(_partitions(docs), "run")
    repeats = runs.join(_shared(runs, "run"), "run").where("doc_id > low").groupBy("row").agg(F.collect_set("start").alias("starts"))

    return texts.join(repeats, "row", "left").select("doc_id", "text", "starts").mapInArrow(lambda b: _without(b, threshold), "doc_id long, n_words long, n_removed long, text string")


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Keys that several documents have, with the smallest doc_id.

    The condition reads every column: Spark then shuffles the rows once, for this and for the
    join that follows, instead of once for each with the columns that it needs.
    """
    others = [c for c in rows.columns if c not in (key, "doc_id")]
    found = rows.groupBy(key).agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), *(F.max(c).alias(c) for c in others))
    return found.where(" and ".join(["low < high", *(f"{c} is not null" for c in others)])).select(key, "low")


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _winnowed(words: Words, threshold: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First words of all runs of ``threshold`` words that lie in one text, their anchors' places, and all anchor hashes."""
    groups = grams(words.hashes, ANCHOR_WORDS)
    n, span = len(words.starts) - threshold + 1, threshold - ANCHOR_WORDS + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), groups
    lowest, place = groups[:n].copy(), np.arange(n)
    for j in range(1, span):
        less = groups[j : j + n] < lowest
        np.copyto(lowest, groups[j : j + n], where=less)
        place[less] = np.flatnonzero(less) + j
    owner = words.text_of_word()
    whole = np.flatnonzero(owner[:n] == owner[threshold - 1 :])
    return whole, place[whole], groups


def _anchors(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = split_words(batch["text"], blank_bytes())
        _, places, groups = _winnowed(words, threshold)
        places = places[np.concatenate(([True], places[1:] != places[:-1]))] if len(places) else places
        text = pa.array(words.text_of_word()[places])
        yield pa.RecordBatch.from_arrays([batch["row"].take(text), batch["doc_id"].take(text), pa.array(groups[places].view(np.int64))], ["row", "doc_id", "anchor"])


def _runs_at(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """The runs of words around each document's shared anchors, with their first word's place in the document."""
    for batch in slices(batches):
        words = split_words(batch["text"], blank_bytes())
        starts, places, groups = _winnowed(words, threshold)
        owner = words.text_of_word()
        anchors = batch["anchors"]
        flat = anchors.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        of = np.repeat(np.arange(len(anchors), dtype=np.uint64), np.diff(anchors.offsets.to_numpy()))
        seed = np.uint64(0x9E3779B97F4A7C15)
        chosen = np.isin(groups[places] + owner[places].astype(np.uint64) * seed, flat + of * seed)
        starts = starts[chosen]
        text = pa.array(owner[starts])
        run = grams(words.hashes, threshold)[starts].view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["row"].take(text), batch["doc_id"].take(text), pa.array(run), pa.array((starts - words.first[owner[starts]]).astype(np.int32))],
            ["row", "doc_id", "run", "start"],
        )


def _without(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """Texts without the words that lie in repeated runs."""
    for batch in slices(batches):
        words = split_words(batch["text"], blank_bytes())
        n_words, removed, kept = np.diff(words.first), [], []
        for t, starts in enumerate(batch["starts"]):
            begin, end = words.first[t], words.first[t + 1]
            stays = np.ones(end - begin, bool)
            if starts.is_valid:
                change = np.zeros(end - begin + 1, np.int64)
                places = np.asarray(starts.values, np.int64)
                change[places] += 1
                change[places + threshold] -= 1
                stays = np.cumsum(change)[:-1] == 0
            removed.append(len(stays) - int(stays.sum()))
            kept.append(_joined(words, begin + np.flatnonzero(stays)))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n_words, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def _joined(words: Words, chosen: np.ndarray) -> str:
    """The chosen words with one space between them."""
    if not len(chosen):
        return ""
    starts, lengths = words.starts[chosen], words.ends[chosen] - words.starts[chosen] + 1
    begins = np.concatenate(([0], np.cumsum(lengths)))
    source = np.arange(begins[-1]) + np.repeat(starts - begins[:-1], lengths)
    out = words.data[np.minimum(source, len(words.data) - 1)]
    out[begins[1:] - 1] = 32
    return out[:-1].tobytes().decode()


def digests(repeats: DataFrame) -> DataFrame:
    """The result of :func:`remove_repeats` with a SHA-256 of each remaining text in place of the text."""
    return repeats.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
