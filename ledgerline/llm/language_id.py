"""Language of texts, by a multinomial naive Bayes model over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerline.llm.words import slices

BUCKETS = 1 << 16
ORDERS = (2, 3)
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log odds of each n-gram bucket by language, against the mean language; and of the languages themselves."""

    languages: tuple[str, ...]
    buckets: np.ndarray
    priors: np.ndarray


def learn_languages(labelled: DataFrame, texts_per_language: int = 5000) -> LanguageModel:
    """Fit the model on ``labelled`` (text, lang); rows without text or lang are left out.

    A language with more than ``texts_per_language`` different texts is represented by a random
    sample of about that many, chosen by a hash of the text; copies count only towards how frequent
    the language is. The model's size depends on the number of
    languages alone. Without labelled rows it knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang")
    texts = labelled.groupBy("lang", F.xxhash64("text").alias("hash")).agg(F.count("*").alias("copies"))
    found = texts.groupBy("lang").agg(F.count("*").alias("texts"), F.sum("copies").alias("rows")).collect()
    sizes, different = {r["lang"]: r["rows"] for r in found}, {r["lang"]: r["texts"] for r in found}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.empty((0, BUCKETS), np.float32), np.empty(0))
    shares = F.create_map(*(F.lit(x) for lang in languages for x in (lang, min(1.0, texts_per_language / different[lang]))))
    sample = labelled.where((F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)) < shares[F.col("lang")]).distinct()
    counts = sample.repartition(16).mapInArrow(_bucket_counts, "lang string, counts binary").groupBy("lang").applyInPandas(_summed, "lang string, counts binary")
    found = {r["lang"]: np.frombuffer(r["counts"], np.int64) for r in counts.collect()}
    table = np.stack([found.get(lang, np.zeros(BUCKETS, np.int64)) for lang in languages]) + 0.5
    logs = np.log(table / table.sum(axis=1, keepdims=True))
    total = sum(sizes.values())
    return LanguageModel(languages, (logs - logs.mean(axis=0)).astype(np.float32), np.log([sizes[x] / total for x in languages]))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` (with a text column) with lang_pred and score, the model's probability of that language.

    Whole texts are scored. Null texts and texts without a letter get ``und`` and score 0, and so
    does everything if the model knows no language. Columns of these names are replaced; other
    columns and repeated rows stay as they are.
    """
    docs = docs.drop("lang_pred", "score")
    known = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return docs.mapInArrow(lambda batches: _predicted(batches, known.value), schema)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the key's text falls into one of ``folds`` parts by its CRC-32; never for null."""
    return F.coalesce(F.crc32(key.cast("string")) % folds == fold, F.lit(False))


@cache
def _letters() -> np.ndarray:
    """Each code point as the lower-case letter that it stands for, or as a space."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 32 for i in range(0x110000)], np.uint32)


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the n-grams that start at each letter or space (by order), where each text begins, and which texts have letters."""
    texts = [t or "" for t in texts.to_pylist()]
    begins = np.concatenate(([0], np.cumsum([len(t) + 2 for t in texts])))[:-1]
    letters = _letters()[np.frombuffer("  ".join([*texts, ""]).encode("utf-32-le"), np.uint32)]
    lettered = np.logical_or.reduceat(letters != 32, begins)
    out, key = [], letters.copy()
    for n in range(2, max(ORDERS) + 1):
        key = key[:-1] * np.uint32(0x9E3779B1) + letters[n - 1 :]
        if n in ORDERS:
            hashed = (key ^ (key >> np.uint32(15))) * np.uint32(0x85EBCA6B)
            out.append(np.concatenate((hashed >> np.uint32(16), np.zeros(n - 1, np.uint32))))
    return np.stack(out), begins, lettered


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        buckets, begins, _ = _grams(batch["text"])
        ends = [*begins[1:], buckets.shape[1]]
        for lang, begin, end in zip(batch["lang"].to_pylist(), begins, ends, strict=True):
            total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
            total += np.bincount(buckets[:, begin:end].ravel(), minlength=BUCKETS)
    if counts:
        yield pa.RecordBatch.from_arrays([pa.array(list(counts)), pa.array([c.tobytes() for c in counts.values()], pa.binary())], ["lang", "counts"])


def _summed(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c, np.int64) for c in rows["counts"])
    return pd.DataFrame({"lang": rows["lang"].iloc[:1], "counts": [total.tobytes()]})


def _predicted(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        lang, score = np.full(batch.num_rows, UNDETERMINED, object), np.zeros(batch.num_rows)
        if model.languages:
            buckets, begins, lettered = _grams(batch["text"])
            odds = np.stack([sum(np.add.reduceat(row[b], begins, dtype=np.float64) for b in buckets) for row in model.buckets]) + model.priors[:, None]
            chance = np.exp(odds - odds.max(axis=0))
            best = odds.argmax(axis=0)
            lang[lettered] = np.array(model.languages, object)[best[lettered]]
            score[lettered] = (1 / chance.sum(axis=0))[lettered]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang, pa.string()), pa.array(score)], [*batch.schema.names, "lang_pred", "score"])
