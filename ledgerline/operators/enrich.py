"""Joins with lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_lookup(facts: DataFrame, lookup: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``facts`` to a lookup of any size.

    Spark broadcasts the lookup if its size in bytes, as estimated or as measured at run
    time, is under ``spark.sql.autoBroadcastJoinThreshold``; otherwise both sides are
    shuffled, and skewed keys are split.
    """
    return facts.join(lookup, on, how)
