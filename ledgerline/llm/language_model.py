"""Scores of texts by a mixed bit model and by word frequencies.

The bit model reads every text as a whole, so what it expects depends on the words before. It
learns from running text too: most texts fill its tables, the others fit its weights. The word
frequencies are a plain base to compare with. Frequent words reach the texts by a broadcast
whose size has a fixed bound, others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm import byte_mixer
from ledgerline.llm.byte_mixer import ORDERS, SLOTS, ByteCode, ByteMixer
from ledgerline.llm.tables import saved
from ledgerline.llm.words import blank_bytes, letter_case, slices, split_words, text_bytes

#: A word counts as frequent from 1/FREQUENT of all training words on, so there are at most so many.
FREQUENT = 1 << 20
#: Bytes of text that one task learns from; its tables are as large for fewer.
BYTES_PER_TASK = 48 << 20
#: Slots of a table that are added up together.
_BLOCK = SLOTS // 16
_TEXT_END = 0


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) for every row.

    ``learn`` tells from which rows of ``docs`` (doc_id: long, text) to learn; null means no. A
    text's tokens are its words (runs of anything but blanks, with A-Z in lower case) and its end;
    null counts as empty. Known tokens occur in what was learned from. ``base_score`` sums
    log10((c + 0.5) / (N + 0.5 * (V + 1))) over the tokens, with c the token's count, N all and V the
    distinct tokens learned from. ``score`` is the text's log10 probability in the bit model,
    ``bits_per_byte`` the same per byte of its words and their ends. Repeated rows each get a row.
    """
    docs = docs.select(F.xxhash64("doc_id", "text").alias("row"), "doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    words = saved(docs.mapInArrow(_counted, "token long, count long").groupBy("token").agg(F.sum("count").alias("count")), "vocabulary")
    total = words.agg(F.sum("count").alias("tokens"), F.count_if(F.expr("count > 0")).alias("known")).first()
    n, v = total["tokens"] or 0, total["known"] or 0
    words = words.withColumn("base", F.log10((F.col("count") + 0.5) / (n + 0.5 * (v + 1))))

    context = docs.sparkSession.sparkContext
    model = context.broadcast(_learned(docs.where("learn and text is not null")))
    frequent = words.where(F.col("count") * FREQUENT >= max(n, 1)).toArrow().sort_by("token")
    frequent = context.broadcast({c: frequent[c].to_numpy() for c in frequent.column_names})
    partly = "row long, doc_id long, n_tokens long, n_bytes long, n_known long, base double, score double, rare array<long>"
    texts = saved(docs.mapInArrow(lambda b: _summed(b, frequent.value, model.value), partly), "text-scores")
    rare = texts.select("row", F.explode("rare").alias("token")).join(words, "token")
    rare = rare.groupBy("row").agg(F.count_if(F.expr("count > 0")).alias("more_known"), F.sum("base").alias("more_base"))
    # Repeated rows would count their rare words once each.
    copies = texts.groupBy("row").agg(F.count("*").alias("copies"))
    rare = rare.join(copies, "row")
    part = lambda name: F.coalesce(F.col(name) / F.col("copies"), F.lit(0.0))
    return texts.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + part("more_known")).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + part("more_base")).alias("base_score"),
        "score",
        (-F.col("score") * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All tokens, ends included, and the text of each."""
    words = split_words(texts, blank_bytes(), lower=True)
    ends = np.arange(len(texts))
    return np.concatenate((words.hashes.view(np.int64), np.full(len(ends), _TEXT_END))), np.concatenate((words.text_of_word(), ends))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct tokens of each slice, with counts over the texts to learn from."""
    for batch in slices(batches):
        tokens, owner = _tokens(batch["text"])
        tokens, which = np.unique(tokens, return_inverse=True)
        learn = batch["learn"].to_numpy(zero_copy_only=False).astype(bool)
        yield pa.RecordBatch.from_arrays([pa.array(tokens), pa.array(np.bincount(which, learn[owner], len(tokens)).astype(np.int64))], ["token", "count"])


def _learned(docs: DataFrame) -> ByteMixer:
    """The model: tables are summed over tasks, weights averaged."""
    context, common = docs.sparkSession.sparkContext, np.zeros(256, np.int64)
    for row in docs.select("text").mapInArrow(_byte_counts, "byte int, count long").groupBy("byte").agg(F.sum("count").alias("count")).collect():
        common[row["byte"]] = row["count"]
    code = byte_mixer.byte_code(common)
    parts, apart = docs.coalesce(int(common.sum()) // BYTES_PER_TASK + 1), F.pmod("row", F.lit(4)) == 0
    tables = parts.where(~apart).select("text").mapInArrow(lambda b: _bit_counts(b, code), "part int, counts binary").groupBy("part").applyInPandas(_odds, "part int, odds binary")
    odds = np.zeros((len(ORDERS), SLOTS), np.int8)
    for row in tables.toLocalIterator():
        odds.reshape(-1, _BLOCK)[row["part"]] = np.frombuffer(row["odds"], np.int8)
    shared = context.broadcast(odds)
    fitted = parts.where(apart).select("text").mapInArrow(lambda b: _weights(b, shared.value, code), "at int, weight double, size long")
    weights = byte_mixer.starting_weights()
    for row in fitted.groupBy("at").agg((F.sum(F.expr("weight * size")) / F.sum("size")).alias("weight")).collect():
        weights.reshape(-1)[row["at"]] = row["weight"]
    return ByteMixer(odds, weights, code)


def _byte_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte occurs, with A-Z in lower case and all blanks as the end of a word."""
    as_spelled = np.where(blank_bytes(), np.uint8(byte_mixer.WORD_END), letter_case())
    counts = np.zeros(256, np.int64)
    for batch in slices(batches):
        counts += np.bincount(as_spelled[text_bytes(batch["text"])[0]], minlength=256)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(256, dtype=np.int32)), pa.array(counts)], ["byte", "count"])


def _bit_counts(batches: Iterator[pa.RecordBatch], code: ByteCode) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((len(ORDERS), 2, SLOTS), np.float32)
    for batch in slices(batches):
        byte_mixer.count_bits(*byte_mixer.spell(batch["text"]), np.ones(batch.num_rows), counts, code)
    for part in range(len(ORDERS) * SLOTS // _BLOCK):
        k, at = divmod(part * _BLOCK, SLOTS)
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([counts[k, :, at : at + _BLOCK].tobytes()], pa.binary())], ["part", "counts"])


def _odds(rows: pd.DataFrame) -> pd.DataFrame:
    counts = np.zeros((2, _BLOCK), np.float64)
    for found in rows["counts"]:
        counts += np.frombuffer(found, np.float32).reshape(2, _BLOCK)
    return pd.DataFrame({"part": rows["part"].iloc[:1], "odds": [byte_mixer.log_odds(counts).tobytes()]})


def _weights(batches: Iterator[pa.RecordBatch], odds: np.ndarray, code: ByteCode) -> Iterator[pa.RecordBatch]:
    weights, size = byte_mixer.learn_weights(odds, (byte_mixer.spell(b["text"]) for b in slices(batches)), code)
    if size:
        weights = weights.reshape(-1).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights), dtype=np.int32)), pa.array(weights), pa.array(np.full(len(weights), size))], ["at", "weight", "size"])


def _summed(batches: Iterator[pa.RecordBatch], frequent: dict[str, np.ndarray], model: ByteMixer) -> Iterator[pa.RecordBatch]:
    """Each text's score, and sums over its frequent tokens; its other ones are listed."""
    keys = frequent["token"]
    for batch in slices(batches):
        data, starts = byte_mixer.spell(batch["text"])
        tokens, owner = _tokens(batch["text"])
        n = np.bincount(owner, minlength=batch.num_rows)
        at = np.minimum(np.searchsorted(keys, tokens), max(len(keys) - 1, 0))
        hit = keys[at] == tokens if len(keys) else np.zeros(len(tokens), bool)
        known, base = (np.bincount(owner[hit], x, len(n)) for x in (frequent["count"][at[hit]] > 0, frequent["base"][at[hit]]))
        order = np.argsort(owner[~hit], kind="stable")
        rare = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(np.bincount(owner[~hit], minlength=len(n))))).astype(np.int32), pa.array(tokens[~hit][order]))
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"], pa.array(n), pa.array(np.diff(starts)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(byte_mixer.score_words(model, data, starts)), rare],
            ["row", "doc_id", "n_tokens", "n_bytes", "n_known", "base", "score", "rare"],
        )
