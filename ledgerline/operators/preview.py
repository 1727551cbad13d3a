"""Small, repeatable looks at a table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview(df: DataFrame, rows: int = 10, order_by=None) -> DataFrame:
    """The first ``rows`` rows; ordered (and so repeatable) when ``order_by`` is given.
    Spark turns order-then-limit into a per-task top-k, so no full sort happens."""
    if order_by:
        df = df.orderBy(*([order_by] if isinstance(order_by, str) else order_by))
    return df.limit(rows)
