"""Per-run watermarks of an hourly-scheduled stream, computed in batch.

A scheduled stream processes the messages of one broker hour per run. The
watermark a run applies is the largest event time seen in earlier runs minus the
delay. These helpers reproduce that outcome exactly from the full feed, without
replaying the runs one by one: one small table with a row per run carries the
running maximum, and each row looks up its run's watermark by equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def run_watermarks(rows: DataFrame, run_col: str, delay: str, ts: str = "event_time",
                   highest: Column | None = None) -> DataFrame:
    """(run, watermark, final_watermark): ``watermark`` is the max ``ts`` over strictly earlier
    runs minus ``delay`` (null for the first run); ``final_watermark`` is the one after the
    last run, which decides the windows published by the end. ``highest`` is the max ``ts`` of
    runs that came before all of ``rows``.

    The table has one row per run (per hour of data), so the ordered window over it
    stays small however large the feed grows.
    """
    per_run = rows.groupBy(run_col).agg(F.max(ts).alias("_run_max"))
    earlier = Window.orderBy(run_col).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(run_col).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    delay_iv = F.expr(f"INTERVAL {delay}")
    latest = lambda runs: F.greatest(F.max("_run_max").over(runs), F.lit(None).cast("timestamp") if highest is None else highest)
    return (per_run.withColumn("watermark", latest(earlier) - delay_iv)
                   .withColumn("final_watermark", latest(every) - delay_iv)
                   .select(run_col, "watermark", "final_watermark"))


def with_run_watermark(rows: DataFrame, run_col: str, delay: str, ts: str = "event_time",
                       highest: Column | None = None) -> DataFrame:
    """Attach each row's run watermark.

    The per-run table (one row per hour of data) goes to every task, so rows stay where they are.
    A shuffle by run would gather a large run, such as a backlog, in one task.
    """
    return rows.join(F.broadcast(run_watermarks(rows, run_col, delay, ts, highest)), run_col, "left")


def behind_watermark(ts: str = "event_time"):
    """Rows a deduplicating stream drops: event time strictly below the run's watermark."""
    return F.coalesce(F.col(ts) < F.col("watermark"), F.lit(False))


def window_closed_for_run(window_end: str = "window_end"):
    """Rows an aggregating stream drops: their window already ended at or before the run's watermark."""
    return F.coalesce(F.col(window_end) <= F.col("watermark"), F.lit(False))
