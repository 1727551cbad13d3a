"""Windowed regional summaries whose result doesn't depend on where a job stops.

A run of the job takes new facts, drops those that come too late, adds the rest to the windows
that are still open, and publishes the windows that the watermark has passed. What the next run
needs, the open windows' totals and the latest event time seen, is written with the run's results
and not only kept in memory. A run that stopped part-way is done again from what the run before it
left, and replaces what it had written.

A batch of a stream may hold one hourly run or the backlog of many: facts carry their run, and each
is judged by the watermark that its own run had.

Tables under ``root``, each with a folder ``batch=`` for every batch: ``published`` windows, ``open``
windows, ``late`` facts, and ``progress``, whose single row is written last and makes the batch count.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.rollups import (EXPENSE_SUMMARY_COLUMNS, PROFIT_SUMMARY_COLUMNS, SALES_SUMMARY_COLUMNS,
                                          window_bounds, with_city, with_profit)
from ledgerline.operators.runs import behind_watermark, with_run_watermark
from ledgerline.sinks.tables import read_or_empty

PROGRESS = T.StructType([T.StructField("highest", T.TimestampType()), T.StructField("rows_in", T.LongType()),
                         T.StructField("rows_late", T.LongType()), T.StructField("batch", T.LongType())])


@dataclass(frozen=True)
class Summary:
    """What a summary adds up.

    ``totals`` are SQL aggregates of facts; totals are merged by sums, or as ``merged`` says. ``finish``
    adds what is worked out when a window is published, and ``some`` tells a window that has facts left
    after corrections. A fact is late once the watermark has passed its time, or, with ``by_window``,
    once it has passed its window.
    """
    size: str
    delay: str
    columns: list
    totals: dict
    finish: Callable[[DataFrame], DataFrame]
    some: str
    merged: dict = field(default_factory=dict)
    by_window: bool = False


def _sales_averages(windows: DataFrame) -> DataFrame:
    return windows.withColumns({"uniq_prods_sold": F.expr("hll_sketch_estimate(products)"),
                                "aov": F.try_divide("total_revenue", "total_orders"),
                                "avg_uts_per_order": F.try_divide("total_units_sold", "orders_with_units")})


def _expense_average(windows: DataFrame) -> DataFrame:
    return windows.withColumn("avg_expense_per_event", F.try_divide("total_spend", "total_expenses"))


# A fact with a negative amount takes back one that was counted before.
HOURLY_SALES = Summary(
    "1 hour", "2 hours", SALES_SUMMARY_COLUMNS,
    {"total_orders": "sum(if(sales_amount < 0, -1, 1))", "total_units_sold": "coalesce(sum(quantity), 0)",
     "orders_with_units": "sum(if(quantity is null, 0, if(sales_amount < 0, -1, 1)))",
     "total_revenue": "sum(sales_amount)", "products": "hll_sketch_agg(product_id, 12)"},
    _sales_averages, "total_orders > 0", {"products": "hll_union_agg(products)"})
HOURLY_EXPENSES = Summary(
    "1 hour", "2 hours", EXPENSE_SUMMARY_COLUMNS,
    {"total_expenses": "sum(if(expense_amount < 0, -1, 1))", "total_spend": "sum(expense_amount)"},
    _expense_average, "total_expenses > 0")
_PROFIT = {"columns": PROFIT_SUMMARY_COLUMNS, "finish": with_profit, "some": "total_revenue <> 0 or total_expenses <> 0",
           "totals": {"total_revenue": "sum(sales_amount)", "total_expenses": "sum(expense_amount)"}, "by_window": True}
HOURLY_PROFIT = Summary("1 hour", "2 hours", **_PROFIT)
DAILY_PROFIT = Summary("1 day", "12 hours", **_PROFIT)


class WindowedSummary:
    """foreachBatch handler that keeps one summary.

    ``facts`` have event_time, region_id and what the summary adds up; ``run`` names the column with
    each fact's run, in the order of which runs follow each other.
    """

    def __init__(self, spark: SparkSession, root: str, summary: Summary, regions: DataFrame, run: str,
                 fail_at: str | None = None):
        self.spark, self.root, self.summary, self.regions, self.run = spark, root, summary, regions, run
        self.fail_at = fail_at  # test hook: raise at a named step to emulate a crash
        self.counts: dict[int, tuple[int, int]] = {}  # facts read and windows published, per batch

    def _maybe_fail(self, step: str) -> None:
        if self.fail_at == step:
            self.fail_at = None
            raise RuntimeError(f"injected stop at {step}")

    def progress(self) -> DataFrame:
        """One row per finished batch: latest event time so far, facts read and facts that were late."""
        return read_or_empty(self.spark, f"{self.root}/progress", PROGRESS)

    def _finished(self, table: str) -> DataFrame:
        """Rows of finished batches only, so a reader never sees half of one."""
        last = self.progress().agg(F.max("batch")).first()[0]
        rows = self.spark.read.option("basePath", f"{self.root}/{table}").parquet(f"{self.root}/{table}")
        return rows.where(F.col("batch") <= (-1 if last is None else last)).drop("batch")

    def published(self) -> DataFrame:
        return self._finished("published")

    def late(self) -> DataFrame:
        """Facts left out for coming late, with the watermark they missed and by how many seconds."""
        return self._finished("late")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        latest = F.max_by(F.struct("batch", F.unix_micros("highest").alias("highest")), "batch")
        last = self.progress().agg(latest).first()[0]
        if last is not None and last.batch >= batch_id:
            return
        s, before = self.summary, last.highest if last else None
        marked = with_run_watermark(batch.where("event_time is not null"), self.run, s.delay, highest=_moment(before))
        marked = marked.drop("final_watermark").withColumn("window", F.window("event_time", s.size))
        missed = F.col("window.end") <= F.col("watermark") if s.by_window else behind_watermark()
        marked = marked.withColumn("_late", F.coalesce(missed, F.lit(False))).persist()
        seen = marked.agg(F.max(F.unix_micros("event_time")).alias("highest"), F.count("*").alias("rows"),
                          F.count_if("_late").alias("late")).first()
        highest = _moment(max((t for t in (before, seen.highest) if t is not None), default=None))

        behind = F.floor((F.unix_micros("watermark") - F.unix_micros("event_time")) / 1_000_000).cast("long")
        self._write(marked.where("_late").withColumn("behind_seconds", behind).drop("_late", "window"), "late", batch_id)
        self._maybe_fail("after_late")
        totals = [F.expr(total).alias(name) for name, total in s.totals.items()]
        added = marked.where("not _late").groupBy("window", "region_id").agg(*totals)
        if last is not None:
            added = added.union(self.spark.read.schema(added.schema).parquet(f"{self.root}/open/batch={last.batch}"))
        merged = [F.expr(s.merged.get(name, f"sum({name})")).alias(name) for name in s.totals]
        windows = added.groupBy("window", "region_id").agg(*merged)
        passed = F.coalesce(F.col("window.end") <= highest - F.expr(f"INTERVAL {s.delay}"), F.lit(False))
        ended = s.finish(window_bounds(windows.where(passed)).where(s.some))
        self._write(with_city(ended, self.regions).select(*s.columns), "published", batch_id)
        self._maybe_fail("after_publish")
        self._write(windows.where(~passed), "open", batch_id)
        self._maybe_fail("after_state")
        done = self.spark.range(1).coalesce(1).select(highest.alias("highest"), F.lit(seen.rows).alias("rows_in"), F.lit(seen.late).alias("rows_late"))
        self._write(done, "progress", batch_id)
        self.counts[batch_id] = seen.rows, self.spark.read.parquet(f"{self.root}/published/batch={batch_id}").count()
        marked.unpersist()

    def _write(self, rows: DataFrame, table: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.root}/{table}/batch={batch_id}")


def _moment(micros: int | None):
    return F.timestamp_micros(F.lit(micros).cast("long"))
