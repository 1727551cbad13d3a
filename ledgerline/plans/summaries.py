"""Regional financial summaries: hourly sales, expenses and profit, daily profit,
calendar-week profit, and the per-run view of the hourly-scheduled streams.

Batch forms here equal what one streaming run publishes: a window appears once
the watermark (largest event time minus the delay) has passed its end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.calendar import day_start, hour_start, week_start
from ledgerline.operators.rollups import (EXPENSE_SUMMARY_COLUMNS, PRODUCT_COUNT_RSD, PROFIT_SUMMARY_COLUMNS,
                                          SALES_SUMMARY_COLUMNS, closed_by_watermark, expenses_by_window, ledger,
                                          profit_by, profit_by_window, sales_by_window, with_city)
from ledgerline.operators.runs import (behind_watermark, window_closed_for_run, with_run_watermark)
from ledgerline.plans.cleaning import expense_facts, region_dimension, sales_facts

HOURLY_DELAY = "2 hours"
DAILY_DELAY = "12 hours"
DEFAULT_AS_OF = dt.date(2026, 1, 14)


def _timed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("event_time").isNotNull())


def _ledger(spark, root, extra=()) -> DataFrame:
    return ledger(_timed(sales_facts(spark, root)), _timed(expense_facts(spark, root)), extra)


def hourly_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hourly sales per city, windows closed under a 2-hour watermark."""
    sales = _timed(sales_facts(spark, root))
    summary = closed_by_watermark(sales_by_window(sales, "1 hour"), HOURLY_DELAY)
    return with_city(summary, region_dimension(spark, root)).select(*SALES_SUMMARY_COLUMNS)


def hourly_expense_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hourly expenses per city, windows closed under a 2-hour watermark."""
    expenses = _timed(expense_facts(spark, root))
    summary = closed_by_watermark(expenses_by_window(expenses, "1 hour"), HOURLY_DELAY)
    return with_city(summary, region_dimension(spark, root)).select(*EXPENSE_SUMMARY_COLUMNS)


def _profit_summary(spark, root, size, delay) -> DataFrame:
    led = _ledger(spark, root)
    summary = closed_by_watermark(profit_by_window(led, size), delay)
    return with_city(summary, region_dimension(spark, root)).select(*PROFIT_SUMMARY_COLUMNS)


def hourly_profit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Hourly revenue, expenses, profit and margin per city under one shared 2-hour watermark."""
    return _profit_summary(spark, root, "1 hour", HOURLY_DELAY)


def daily_profit_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily (UTC) revenue, expenses, profit and margin per city under a 12-hour watermark."""
    return _profit_summary(spark, root, "1 day", DAILY_DELAY)


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def week_to_date_profit(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profit per city from Monday of the as-of week through the as-of date."""
    as_of = _as_date(as_of)
    monday = as_of - dt.timedelta(days=as_of.weekday())
    led = _ledger_dated(spark, root).filter(F.col("event_date").between(F.lit(monday), F.lit(as_of)))
    out = profit_by(led, "region_id").withColumn("week_start_date", day_start(F.lit(monday)))
    return with_city(out, region_dimension(spark, root)).select(
        "week_start_date", "city", "total_revenue", "total_expenses", "profit", "profit_margin")


def previous_week_profit(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Profit per city for the full Monday-to-Sunday week before the as-of week."""
    as_of = _as_date(as_of)
    start = as_of - dt.timedelta(days=as_of.weekday() + 7)
    led = _ledger_dated(spark, root).filter(
        F.col("event_date").between(F.lit(start), F.lit(start + dt.timedelta(days=6))))
    out = profit_by(led, "region_id").withColumn("week_start_date", F.lit(start))
    return with_city(out, region_dimension(spark, root)).select(
        "week_start_date", "city", "total_revenue", "total_expenses", "profit", "profit_margin")


def _ledger_dated(spark, root) -> DataFrame:
    s = sales_facts(spark, root)
    e = expense_facts(spark, root)
    return (ledger(s, e, extra=("event_date",)).filter(F.col("event_date").isNotNull()))


def weekly_profit_history(spark: SparkSession, root: str) -> DataFrame:
    """One profit row per Monday-start week and city over the whole history."""
    led = _ledger_dated(spark, root).withColumn("week_start_date", week_start(F.col("event_date")))
    out = profit_by(led, "week_start_date", "region_id")
    return with_city(out, region_dimension(spark, root)).select(
        "week_start_date", "city", "total_revenue", "total_expenses", "profit", "profit_margin")


def hourly_daily_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Do the published hourly profit rows add up to the published daily row per day and city?"""
    hourly = (hourly_profit_summary(spark, root).groupBy("date", "city")
              .agg(F.count(F.lit(1)).alias("hourly_windows"),
                   F.sum("total_revenue").cast("long").alias("hourly_revenue"),
                   F.sum("total_expenses").cast("long").alias("hourly_expenses")))
    daily = daily_profit_summary(spark, root).select(
        "date", "city", F.col("total_revenue").alias("daily_revenue"),
        F.col("total_expenses").alias("daily_expenses"))
    j = daily.join(hourly, ["date", "city"], "left")
    return j.select(
        "date", "city",
        F.coalesce("hourly_windows", F.lit(0)).cast("long").alias("hourly_windows"),
        F.coalesce("hourly_revenue", F.lit(0)).cast("long").alias("hourly_revenue"),
        "daily_revenue",
        F.coalesce("hourly_expenses", F.lit(0)).cast("long").alias("hourly_expenses"),
        "daily_expenses",
        ((F.coalesce("hourly_revenue", F.lit(0)) == F.col("daily_revenue"))
         & (F.coalesce("hourly_expenses", F.lit(0)) == F.col("daily_expenses"))).alias("matches"))


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Estimated and exact distinct products per day and region, with a tolerance flag."""
    sales = sales_facts(spark, root).filter(F.col("event_date").isNotNull())
    out = (sales.groupBy("event_date", "region_id")
                .agg(F.approx_count_distinct("product_id", PRODUCT_COUNT_RSD).alias("approx_products"),
                     F.count_distinct("product_id").alias("exact_products")))
    tol = F.greatest(F.lit(2.0), F.col("exact_products") * 0.05)
    return out.withColumn("within_tolerance",
                          F.abs(F.col("approx_products") - F.col("exact_products")) <= tol)


# --- per-run view of the hourly-scheduled streams --------------------------------------------

def _runs(df: DataFrame) -> DataFrame:
    """Run = UTC clock hour of the broker timestamp of each row's chosen message."""
    return df.withColumn("run_hour", hour_start(F.col("timestamp")))


def _closed_for_runs(counted: DataFrame, by_window, size: str) -> DataFrame:
    """Aggregate counted rows per window and keep windows closed by the final watermark.

    The final watermark is carried on every row from the per-run table and grouped on
    as a constant extra key, so the facts are aggregated in a single pass.
    """
    agg = by_window(counted, size, extra_keys=("final_watermark",))
    return agg.filter(F.col("window_end") <= F.col("final_watermark")).drop("final_watermark")


def _sales_runs_from(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    timed = _runs(_timed(sales))
    return timed, with_run_watermark(timed, "run_hour", HOURLY_DELAY)


def hourly_sales_by_run_from(sales: DataFrame, regions: DataFrame) -> DataFrame:
    """Per-run hourly sales over valid sales facts that carry their message's broker ``timestamp``."""
    _, marked = _sales_runs_from(sales)
    summary = _closed_for_runs(marked.filter(~behind_watermark()), sales_by_window, "1 hour")
    cols = [c for c in SALES_SUMMARY_COLUMNS if c != "uniq_prods_sold"]
    return with_city(summary, regions).select(*cols)


def hourly_sales_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Hourly sales as the hourly stream publishes them: sales behind their run's watermark drop."""
    return hourly_sales_by_run_from(sales_facts(spark, root), region_dimension(spark, root))


def late_sales_excluded(spark: SparkSession, root: str) -> DataFrame:
    """Every valid sale the hourly stream drops for arriving behind the watermark."""
    _, marked = _sales_runs_from(sales_facts(spark, root))
    late = marked.filter(behind_watermark())
    behind = F.floor((F.unix_micros("watermark") - F.unix_micros("event_time")) / 1_000_000).cast("long")
    return late.select("sales_id", "region_id", "sales_amount", "event_time", "run_hour", "watermark",
                       behind.alias("behind_seconds"))


def hourly_expense_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Hourly expenses as the hourly stream publishes them."""
    expenses = _runs(_timed(expense_facts(spark, root)))
    counted = with_run_watermark(expenses, "run_hour", HOURLY_DELAY).filter(~behind_watermark())
    summary = _closed_for_runs(counted, expenses_by_window, "1 hour")
    return with_city(summary, region_dimension(spark, root)).select(*EXPENSE_SUMMARY_COLUMNS)


def profit_windows_by_run(sales: DataFrame, expenses: DataFrame, size: str, delay: str) -> DataFrame:
    """Per-run profit by region over valid facts that carry their message's broker ``timestamp``:
    a row counts unless its window had already closed when its run started."""
    led = _runs(ledger(_timed(sales), _timed(expenses), extra=("timestamp",)))
    marked = with_run_watermark(led, "run_hour", delay)
    windowed = marked.withColumn("window_end", F.window("event_time", size).end)
    counted = windowed.filter(~window_closed_for_run()).drop("window_end")
    return _closed_for_runs(counted, profit_by_window, size)


def profit_by_run_from(sales: DataFrame, expenses: DataFrame, regions: DataFrame, size: str,
                       delay: str) -> DataFrame:
    """The same by city, as published."""
    return with_city(profit_windows_by_run(sales, expenses, size, delay), regions).select(*PROFIT_SUMMARY_COLUMNS)


def hourly_profit_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Hourly profit as the hourly stream publishes it: late rows count while their window is open."""
    return profit_by_run_from(sales_facts(spark, root), expense_facts(spark, root), region_dimension(spark, root),
                              "1 hour", HOURLY_DELAY)


def daily_profit_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Daily profit as the hourly stream publishes it under a 12-hour watermark."""
    return profit_by_run_from(sales_facts(spark, root), expense_facts(spark, root), region_dimension(spark, root),
                              "1 day", DAILY_DELAY)
