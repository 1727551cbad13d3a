"""Ordered-neighbour operators that stay bounded when one group is huge.

A per-key window (``lag``/``lead``) puts a whole key in one task, so a key holding
a third of the rows becomes one giant sort. Here each key is cut into buckets
(an offset range, a day): neighbours are found inside each bucket with a window,
and the neighbour across a bucket edge comes from a small per-bucket summary
(one row per key and bucket). Results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_next(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
              carry: Sequence[str], prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the value from the next row of
    the same key in ``order`` (null for the key's last row). ``bucket`` must be
    non-decreasing along ``order`` within a key (e.g. the day of a timestamp)."""
    keys, order, carry = list(keys), list(order), list(carry)
    b = "_bucket"
    x = df.withColumn(b, bucket)
    w = Window.partitionBy(*keys, b).orderBy(*order)
    inner = x
    for c in carry:
        inner = inner.withColumn(prefix + c, F.lead(c).over(w))
    inner = inner.withColumn("_edge", F.lead(F.lit(1)).over(w).isNull())

    firsts = (x.groupBy(*keys, b)
               .agg(F.min_by(F.struct(*[F.col(c) for c in carry]),
                             F.struct(*[F.col(c) for c in order])).alias("_first")))
    w2 = Window.partitionBy(*keys).orderBy(b)
    following = (firsts.withColumn("_following", F.lead("_first").over(w2))
                       .select(*keys, b, "_following"))
    joined = inner.join(following, keys + [b], "left")
    out = joined
    for c in carry:
        out = out.withColumn(prefix + c, F.when(F.col("_edge"), F.col("_following." + c))
                                          .otherwise(F.col(prefix + c)))
    return out.drop("_edge", "_following", b)


def missing_ranges(df: DataFrame, keys: Sequence[str], value: str, bucket_bits: int = 20) -> DataFrame:
    """Maximal runs of integers missing strictly between the smallest and largest
    ``value`` of each key: ``first_missing``, ``last_missing``, ``missing_count``.

    Repeated values are harmless (their difference is 0). Values are bucketed by
    their high bits, so each window holds at most ``2**bucket_bits`` values.
    """
    keys = list(keys)
    v = F.col(value)
    x = df.select(*keys, value, F.shiftright(v, bucket_bits).alias("_bucket"))
    w = Window.partitionBy(*keys, "_bucket").orderBy(value)
    prev = F.lag(value).over(w)
    inside = (x.withColumn("_prev", prev)
               .filter(v - F.col("_prev") > 1)
               .select(*keys, (F.col("_prev") + 1).alias("first_missing"),
                       (v - 1).alias("last_missing")))
    spans = x.groupBy(*keys, "_bucket").agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"))
    w2 = Window.partitionBy(*keys).orderBy("_bucket")
    across = (spans.withColumn("_prev_hi", F.lag("_hi").over(w2))
                   .filter(F.col("_lo") - F.col("_prev_hi") > 1)
                   .select(*keys, (F.col("_prev_hi") + 1).alias("first_missing"),
                           (F.col("_lo") - 1).alias("last_missing")))
    return (inside.unionByName(across)
                  .withColumn("missing_count", F.col("last_missing") - F.col("first_missing") + 1))
