"""Small tables of documents and plain versions of what the operators compute."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def documents(spark: SparkSession, texts, **columns) -> DataFrame:
    """One document a text, numbered from 1; a column named score is there to clash with results."""
    rows = [(i, t, *(columns.get(c, [None] * len(texts))[i - 1] for c in ("lang", "source")), None, "mine") for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, empty, blank and very long texts, repeated rows and ids, and a null id. All wording is made up."""
    long = " ".join(f"w{i % 977}" for i in range(60_000))
    texts = [None, "", " \t\n", "one", "one", "x" * 400_000, long, long + " end", "Ünïcödé wörds ÄÖ ß 漢字 🙂", "a b c d e f g h i j k l m n o p"]
    rows = documents(spark, texts)
    return rows.union(rows.where("doc_id in (4, 7, 10)")).union(spark.createDataFrame([(10, "another text for id ten", None, "s", 0, ""), (None, "one", None, None, 0, "")], SCHEMA))


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", lower: bool = False) -> list[str]:
    text = text or ""
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text) if lower else text)


def gibberish(n: int, seed: int, vocabulary: int = 400) -> list[str]:
    """Made-up words, few enough to recur."""
    return [f"v{x}" for x in np.random.default_rng(seed).integers(vocabulary, size=n)]


def lowest_reachable(n: int, links) -> list[int]:
    """For each of n nodes, the smallest one that links lead to."""
    low = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low
