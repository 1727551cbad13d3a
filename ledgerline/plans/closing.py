"""Figures that changed after they were published: months as closed and as known now, and hourly profit to restate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.known import known_by_month, month_of
from ledgerline.operators.parse import parse_expenses, parse_sales
from ledgerline.operators.quality import expense_rules, sales_rules, valid_rows
from ledgerline.operators.rollups import closed_by_watermark, ledger, profit_by_window, with_city
from ledgerline.plans.cleaning import BUS, expense_facts, region_dimension, sales_facts
from ledgerline.plans.summaries import HOURLY_DELAY, profit_windows_by_run
from ledgerline.session import use_utc
from ledgerline.sources.messages import read_feed


def _closed_and_current(parsed: DataFrame, rules, key: str, amount: str, name: str) -> DataFrame:
    """Per month and region, the ``name`` known at the month's end, known now, and known only since."""
    facts = valid_rows(known_by_month(parsed, key), rules).withColumn("month", month_of(F.col("event_time"))).where("month is not null")
    at_close = F.expr("known_from <= month and (known_until is null or month < known_until)")
    now, late = F.expr("known_until is null"), F.expr("known_until is null and first_seen > month")
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col(amount))), F.lit(0))
    return facts.where(at_close | now).groupBy("month", "region_id").agg(
        total(at_close).alias(f"closed_{name}"), total(late).alias(f"late_{name}"), total(now).alias(f"current_{name}"))


def month_end_close(spark: SparkSession, root: str) -> DataFrame:
    """Each region's monthly revenue and expenses as closed at month end and as known now.

    The change is split into what came late and what corrections did. Each feed is read once.
    """
    use_utc(spark)
    sales = _closed_and_current(parse_sales(read_feed(spark, root, "sales"), BUS), sales_rules(), "sales_id", "sales_amount", "revenue")
    expenses = _closed_and_current(parse_expenses(read_feed(spark, root, "expenses"), BUS), expense_rules(), "expense_id",
                                   "expense_amount", "expenses")

    def figures(name: str) -> list[Column]:
        closed, late, current = (F.coalesce(f"{state}_{name}", F.lit(0)) for state in ("closed", "late", "current"))
        return [closed.alias(f"closed_{name}"), late.alias(f"late_{name}"), (current - closed - late).alias(f"corrected_{name}"),
                current.alias(f"current_{name}")]
    return sales.join(expenses, ["month", "region_id"], "full").select("month", "region_id", *figures("revenue"), *figures("expenses"))


def profit_restatement(spark: SparkSession, root: str) -> DataFrame:
    """Hourly profit rows that late facts have made wrong since the hourly stream published them, with the right figures.

    A window that was never published has null published totals.
    """
    sales, expenses = (facts(spark, root).where("event_time is not null") for facts in (sales_facts, expense_facts))
    full = closed_by_watermark(profit_by_window(ledger(sales, expenses), "1 hour"), HOURLY_DELAY)
    published = profit_windows_by_run(sales, expenses, "1 hour", HOURLY_DELAY).select(
        "window_start", "region_id", F.col("total_revenue").alias("published_revenue"), F.col("total_expenses").alias("published_expenses"))
    wrong = full.join(published, ["window_start", "region_id"], "left").where(
        "not (total_revenue <=> published_revenue and total_expenses <=> published_expenses)")
    return with_city(wrong, region_dimension(spark, root)).select(
        "window_start", "region_id", "city", "published_revenue", "published_expenses", "total_revenue", "total_expenses",
        "profit", "profit_margin")
