"""Incremental refresh, end to end.

One call carries new messages through every stage in dependency order, each stage a
drain-and-stop streaming query with its own checkpoint, started only after the stage
before it has finished:

1. land the four feeds as raw tables;
2. rebuild the region lookup (overwrite) before anything joins it;
3. clean sales and expenses (facts, quarantine, audit) and flatten employee changes;
4. apply the changes to the type-2 employee dimension;
5. publish the hourly sales, expense and profit summaries and the daily profit summary,
   and replace the week-to-date snapshot.

Calling it again later picks up only what arrived since; after a failure it resumes
from the checkpoints.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.money import profit, profit_margin
from ledgerline.operators.enrich import join_lookup
from ledgerline.operators.parse import flatten_changes
from ledgerline.operators.rollups import ledger
from ledgerline.plans.cleaning import region_dimension_from
from ledgerline.sinks.tables import read_current, versioned_replace
from ledgerline.sources.messages import stream_feed
from ledgerline.streaming.cleaning import (DEFAULT_BUCKET_BITS, IncrementalCleaner, accepted_schema, read_facts,
                                           read_quarantine)
from ledgerline.streaming.control import start_batches
from ledgerline.streaming.history import CHANGE_SCHEMA, DimensionUpkeep
from ledgerline.streaming.landing import as_messages, read_raw, start_landing, stream_raw
from ledgerline.streaming.run_log import RunLog, Step, read_log
from ledgerline.streaming.summaries import start_append
from ledgerline.streaming.windows import (DAILY_PROFIT, HOURLY_EXPENSES, HOURLY_PROFIT, HOURLY_SALES,
                                          WindowedSummary)

SUMMARIES = {"hourly_sales": HOURLY_SALES, "hourly_expenses": HOURLY_EXPENSES, "hourly_profit": HOURLY_PROFIT,
             "daily_profit": DAILY_PROFIT}


class RefreshPipeline:
    """``sources`` gives each feed as a message folder or as a stream with the columns of a message table,
    such as ``sources.messages.kafka_stream`` makes."""

    def __init__(self, spark: SparkSession, sources: dict[str, str | DataFrame], root: str, timeout_s: float = 3600,
                 bucket_bits: int = DEFAULT_BUCKET_BITS, dimension_buckets: int = 256):
        self.spark, self.sources, self.root, self.timeout_s = spark, sources, root, timeout_s
        self.bucket_bits, self.dimension_buckets = bucket_bits, dimension_buckets

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def log(self) -> DataFrame:
        """What every run did, step by step."""
        return read_log(self.spark, self.path("log"))

    def _batches(self, task: str, sources: str, target: str, rows, handler) -> Step:
        """A step whose batches go through ``handler``; ``rows`` makes its stream when the step begins."""
        return Step(task, sources, target, lambda: start_batches(rows(), handler, self.path("_checkpoints", task), task), handler)

    def _raw(self, feed: str) -> DataFrame:
        return as_messages(stream_raw(self.spark, self.path("raw", feed)))

    def run(self, as_of: dt.date | None = None) -> dict[str, str]:
        spark, log = self.spark, RunLog(self.spark, self.path("log"), "refresh")
        feeds = {f: s if isinstance(s, DataFrame) else stream_feed(spark, s) for f, s in self.sources.items()}
        raw = {feed: self.path("raw", feed) for feed in feeds}
        land = lambda feed: lambda: start_landing(feeds[feed], raw[feed], self.path("_checkpoints", "raw", feed), f"land_{feed}")
        log.streams([Step(f"land_{feed}", feed, f"raw/{feed}", land(feed)) for feed in feeds], self.timeout_s)

        regions = region_dimension_from(as_messages(read_raw(spark, raw["regions"]))).coalesce(1)
        log.table("region_dimension", "raw/regions", "dims/regions", lambda: versioned_replace(regions, self.path("dims", "regions")))

        cleaners = {f: IncrementalCleaner(spark, f, self.path("clean", f), self.bucket_bits) for f in ("sales", "expenses")}
        clean = [self._batches(f"clean_{f}", f"raw/{f}", f"clean/{f}", lambda f=f: self._raw(f), c) for f, c in cleaners.items()]
        flat = lambda: flatten_changes(self._raw("employees"), keep=("partition", "offset", "timestamp")).withColumn("processed_time", F.current_timestamp())
        flatten = lambda: start_append(flat(), self.path("changes"), self.path("_checkpoints", "changes"), "flatten_changes")
        log.streams([*clean, Step("flatten_changes", "raw/employees", "changes", flatten)], self.timeout_s)

        upkeep = DimensionUpkeep(spark, self.path("dims", "employees"), self.dimension_buckets)
        changes = lambda: spark.readStream.schema(_flat_schema()).parquet(self.path("changes")).drop("processed_time")
        log.streams([self._batches("employees", "changes", "dims/employees", changes, upkeep)], self.timeout_s)

        lookup = read_current(spark, self.path("dims", "regions"), regions.schema)
        accepted = lambda f: spark.readStream.schema(accepted_schema(spark, f)).parquet(self.path("clean", f, "accepted"))
        both = lambda: ledger(accepted("sales"), accepted("expenses"), extra=("run",))
        rows = {"hourly_sales": lambda: accepted("sales"), "hourly_expenses": lambda: accepted("expenses"),
                "hourly_profit": both, "daily_profit": both}
        log.streams([self._batches(name, "clean", f"gold/{name}", rows[name], self.summary(name, lookup)) for name in SUMMARIES],
                    self.timeout_s)

        log.table("week_to_date", "clean", "gold/week_to_date", lambda: versioned_replace(self.week_to_date(lookup, as_of), self.path("gold", "week_to_date")))
        # Fact folders can hold replaced editions: tables() gives the facts that count.
        return {**{f"raw_{feed}": path for feed, path in raw.items()},
                "sales_facts": self.path("clean", "sales", "facts"),
                "expense_facts": self.path("clean", "expenses", "facts"), "changes": self.path("changes"),
                "employees": self.path("dims", "employees", "dimension"),
                **{name: self.path("gold", name, "published") for name in SUMMARIES}}

    def summary(self, name: str, regions: DataFrame) -> WindowedSummary:
        return WindowedSummary(self.spark, self.path("gold", name), SUMMARIES[name], regions, "run")

    def week_to_date(self, regions: DataFrame, as_of: dt.date | None) -> DataFrame:
        """The week-to-date snapshot of the fact tables."""
        sales = read_facts(self.spark, self.path("clean", "sales"), "sales")
        expenses = read_facts(self.spark, self.path("clean", "expenses"), "expenses")
        if as_of is None:
            as_of = sales.agg(F.max("event_date")).first()[0] or dt.date.today()
        return week_to_date_snapshot(sales, expenses, regions, as_of)

    def tables(self) -> dict[str, DataFrame]:
        """The tables that the refresh keeps, as readers see them."""
        spark, city = self.spark, "region_id int, city string, processed_time timestamp"
        regions = read_current(spark, self.path("dims", "regions"), spark.createDataFrame([], city).schema)
        week = "week_start_date timestamp, city string, total_revenue long, total_expenses long, profit long, profit_margin double"
        clean = {f"clean_{f}": read_facts(spark, self.path("clean", f), f) for f in ("sales", "expenses")}
        bad = {f"quarantine_{f}": read_quarantine(spark, self.path("clean", f), f) for f in ("sales", "expenses")}
        return {**clean, **bad, "region_dimension": regions,
                "employee_history": DimensionUpkeep(spark, self.path("dims", "employees")).read(),
                "hourly_sales_summary": self.summary("hourly_sales", regions).published(),
                "hourly_expense_summary": self.summary("hourly_expenses", regions).published(),
                "hourly_profit_summary": self.summary("hourly_profit", regions).published(),
                "daily_profit_summary": self.summary("daily_profit", regions).published(),
                "week_to_date_profit": read_current(spark, self.path("gold", "week_to_date"), spark.createDataFrame([], week).schema)}


def week_to_date_snapshot(sales: DataFrame, expenses: DataFrame, regions: DataFrame, as_of: dt.date) -> DataFrame:
    """Week-to-date profit per city over date-partitioned fact tables; the date filter prunes
    the scan to the week's partitions."""
    monday = as_of - dt.timedelta(days=as_of.weekday())
    in_week = F.col("event_date").between(F.lit(monday), F.lit(as_of))
    led = ledger(sales.filter(in_week), expenses.filter(in_week))
    per = (led.groupBy("region_id").agg(F.sum("sales_amount").cast("long").alias("total_revenue"),
                                        F.sum("expense_amount").cast("long").alias("total_expenses")))
    per = (per.withColumn("profit", profit(F.col("total_revenue"), F.col("total_expenses")))
              .withColumn("profit_margin", profit_margin(F.col("total_revenue"), F.col("profit")))
              .withColumn("week_start_date", F.to_timestamp(F.lit(monday))))
    return join_lookup(per, regions.select("region_id", "city"), "region_id").select(
        "week_start_date", "city", "total_revenue", "total_expenses", "profit", "profit_margin")


def _flat_schema() -> T.StructType:
    fields = [f for f in CHANGE_SCHEMA.fields if f.name != "key_bucket"]
    return T.StructType(fields + [T.StructField("processed_time", T.TimestampType())])
