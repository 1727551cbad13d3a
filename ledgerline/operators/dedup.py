"""Deduplication: bus replays, and one row per business key.

Both are aggregations rather than window sorts, so Spark combines rows map-side
before the shuffle: a hot key that holds a large share of the rows reaches the
reducer as one partial row per map task instead of as one huge sorted group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGE_ID = ("topic", "partition", "offset")


def drop_replays(df: DataFrame, cols: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """Rows equal in topic, partition and offset are copies of one message: keep one."""
    return df.dropDuplicates(list(cols))


def latest_first(ts: str = "event_time", tiebreak: Sequence[str] = ("offset", "partition")) -> Column:
    """Ordering struct for "latest wins": non-null time first, then later time, then larger tiebreaks."""
    return F.struct(F.col(ts).isNotNull(), F.col(ts), *[F.col(c) for c in tiebreak])


def earliest_first(ts: str = "event_time", tiebreak: Sequence[str] = ("offset", "partition")) -> Column:
    """Ordering struct for "earliest wins" when used with ``min_by``."""
    return F.struct(F.col(ts).isNull(), F.col(ts), *[F.col(c) for c in tiebreak])


def one_per_key(df: DataFrame, keys: Sequence[str], ordering: Column, pick: str = "max") -> DataFrame:
    """Keep one row per key: the row with the largest (``pick='max'``) or smallest
    (``'min'``) ordering value. Rows whose key has a null part are dropped.

    The null-key drop is applied to the aggregate's output, so the optimizer cannot push
    it below an expensive projection (such as JSON parsing) and evaluate that twice.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    chooser = F.max_by if pick == "max" else F.min_by
    picked = (df.groupBy(*keys).agg(chooser(row, ordering).alias("_row"))
                .select(*[F.col("_row." + c).alias(c) for c in cols]))
    has_key = None
    for k in keys:
        cond = F.col(k).isNotNull()
        has_key = cond if has_key is None else (has_key & cond)
    return picked.filter(has_key)


def one_per_id_or_message(df: DataFrame, key: str, ordering: Column,
                          message: Sequence[str] = MESSAGE_ID) -> DataFrame:
    """One row per non-null ``key`` (largest ordering), and one row per message for rows
    whose key is null (replays of a message collapse, distinct messages all stay).

    A single aggregation does both: null-key rows are grouped by their message identity.
    """
    cols = df.columns
    ident = F.when(F.col(key).isNull(), F.struct(*[F.col(c) for c in message]))
    row = F.struct(*[F.col(c) for c in cols])
    return (df.withColumn("_message", ident).groupBy(key, "_message")
              .agg(F.max_by(row, ordering).alias("_row"))
              .select(*[F.col("_row." + c).alias(c) for c in cols]))


def latest_per_key(df: DataFrame, key: str, ts: str = "event_time",
                   tiebreak: Sequence[str] = ("offset", "partition")) -> DataFrame:
    """Latest row per non-null key by ``ts`` (null last), ties to the larger tiebreak columns."""
    return one_per_key(df, [key], latest_first(ts, tiebreak), "max")


def earliest_per_key(df: DataFrame, key: str, ts: str = "event_time",
                     tiebreak: Sequence[str] = ("offset", "partition")) -> DataFrame:
    """Earliest row per non-null key by ``ts`` (null last), ties to the smaller tiebreak columns."""
    return one_per_key(df, [key], earliest_first(ts, tiebreak), "min")
