"""Windowed regional summaries as append-mode streams.

Each window is written once, after the watermark (largest event time seen minus the
delay) passes its end. Deduplication on the business id runs ahead of the sales and
expense aggregates; the profit summaries stack both feeds into one ledger so a single
state store and a single watermark serve both (no stream-stream join).

The log of accepted facts holds each fact once, and a row with negative amounts for each
fact that a correction replaced. Streams over it need no deduplication (``dedupe="none"``);
sums over both give the corrected figures as long as the window is open. A window that was
written keeps its figures: what takes back or corrects its facts later is late and dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.rollups import (EXPENSE_SUMMARY_COLUMNS, PROFIT_SUMMARY_COLUMNS, SALES_SUMMARY_COLUMNS,
                                          expenses_by_window, ledger, profit_by_window, sales_by_window, with_city)
from ledgerline.streaming.run_log import counted


def _dedupe(df: DataFrame, key: str, mode: str) -> DataFrame:
    if mode == "state":
        return df.dropDuplicates([key])            # exact, state grows with distinct ids
    if mode == "watermark":
        return df.dropDuplicatesWithinWatermark([key])  # state evicted as the watermark passes
    return df


def hourly_sales_stream(sales: DataFrame, regions: DataFrame, delay: str = "2 hours",
                        dedupe: str = "state", with_products: bool = True) -> DataFrame:
    s = sales.filter(F.col("event_time").isNotNull()).withWatermark("event_time", delay)
    summary = sales_by_window(_dedupe(s, "sales_id", dedupe), "1 hour")
    cols = SALES_SUMMARY_COLUMNS if with_products else [c for c in SALES_SUMMARY_COLUMNS if c != "uniq_prods_sold"]
    return with_city(summary, regions).select(*cols)


def hourly_expense_stream(expenses: DataFrame, regions: DataFrame, delay: str = "2 hours",
                          dedupe: str = "state") -> DataFrame:
    e = expenses.filter(F.col("event_time").isNotNull()).withWatermark("event_time", delay)
    summary = expenses_by_window(_dedupe(e, "expense_id", dedupe), "1 hour")
    return with_city(summary, regions).select(*EXPENSE_SUMMARY_COLUMNS)


def profit_stream(sales: DataFrame, expenses: DataFrame, regions: DataFrame, size: str = "1 hour",
                  delay: str = "2 hours") -> DataFrame:
    led = ledger(sales.filter(F.col("event_time").isNotNull()), expenses.filter(F.col("event_time").isNotNull()))
    # Facts have positive amounts, so a window of nothing but zeros had all of its facts taken back.
    summary = profit_by_window(led.withWatermark("event_time", delay), size).filter("total_revenue <> 0 or total_expenses <> 0")
    return with_city(summary, regions).select(*PROFIT_SUMMARY_COLUMNS)


def start_append(df: DataFrame, table: str, checkpoint: str, name: str | None = None):
    """Append-mode Parquet sink, drain-and-stop; the sink's commit log makes retries idempotent."""
    w = (counted(df).writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        w = w.queryName(name)
    return w.start(table)
