"""Cleaning of the sales and expense feeds, and the region lookup.

Parse -> drop bus replays -> keep the latest message per business id across the
whole feed -> split into valid facts (with calendar columns) and quarantined rows
(with the names of the rules they failed). Null-id rows skip deduplication and
land in quarantine. The same operators run per micro-batch in
``ledgerline.streaming.cleaning``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.calendar import with_calendar
from ledgerline.functions.labels import title_case
from ledgerline.operators.dedup import latest_first, latest_per_key, one_per_id_or_message
from ledgerline.operators.parse import parse_expenses, parse_regions, parse_sales
from ledgerline.operators.quality import (expense_rules, normalize_expense_type, quarantined_rows,
                                          sales_rules, valid_rows)
from ledgerline.session import use_utc
from ledgerline.sources.messages import read_feed

BUS = ("topic", "partition", "offset", "timestamp")

SALES_FACT_COLUMNS = ["sales_id", "employee_id", "region_id", "product_id", "quantity",
                      "sales_amount", "event_time", "event_date", "day", "week_of_month",
                      "processed_time"]
EXPENSE_FACT_COLUMNS = ["expense_id", "employee_id", "region_id", "expense_type", "expense_amount",
                        "event_time", "event_date", "day", "week_of_month", "processed_time"]
SALES_QUARANTINE_COLUMNS = ["partition", "offset", "sales_id", "employee_id", "region_id", "product_id",
                            "quantity", "sales_amount", "event_time", "failed_rules", "processed_time"]
EXPENSE_QUARANTINE_COLUMNS = ["partition", "offset", "expense_id", "employee_id", "region_id",
                              "expense_type", "expense_amount", "event_time", "failed_rules",
                              "processed_time"]


def dedupe_by_id(parsed: DataFrame, key: str) -> DataFrame:
    """One row per non-null id (latest event_time, null last; ties to the larger offset),
    plus every null-id message once. Replays of one message collapse either way."""
    return one_per_id_or_message(parsed, key, latest_first("event_time", ("offset", "partition")))


def kept_sales_from(messages: DataFrame) -> DataFrame:
    return dedupe_by_id(parse_sales(messages, keep=BUS), "sales_id")


def kept_expenses_from(messages: DataFrame) -> DataFrame:
    return normalize_expense_type(dedupe_by_id(parse_expenses(messages, keep=BUS), "expense_id"))


def sales_facts_from(kept: DataFrame) -> DataFrame:
    """Valid sales with calendar columns; keeps the bus columns of the chosen message."""
    return with_calendar(valid_rows(kept, sales_rules())).withColumn("processed_time", F.current_timestamp())


def expense_facts_from(kept: DataFrame) -> DataFrame:
    return with_calendar(valid_rows(kept, expense_rules())).withColumn("processed_time", F.current_timestamp())


def sales_quarantine_from(kept: DataFrame) -> DataFrame:
    return quarantined_rows(kept, sales_rules()).withColumn("processed_time", F.current_timestamp())


def expense_quarantine_from(kept: DataFrame) -> DataFrame:
    return quarantined_rows(kept, expense_rules()).withColumn("processed_time", F.current_timestamp())


# --- building blocks reused by other plans -------------------------------------------------

def kept_sales(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return kept_sales_from(read_feed(spark, root, "sales"))


def kept_expenses(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return kept_expenses_from(read_feed(spark, root, "expenses"))


def sales_facts(spark: SparkSession, root: str) -> DataFrame:
    """Valid sales (internal form, with the chosen message's bus columns)."""
    return sales_facts_from(kept_sales(spark, root))


def expense_facts(spark: SparkSession, root: str) -> DataFrame:
    return expense_facts_from(kept_expenses(spark, root))


# --- published queries ----------------------------------------------------------------------

def clean_sales(spark: SparkSession, root: str) -> DataFrame:
    """Valid sales, one per sales_id, with event_date, day and week_of_month."""
    return sales_facts(spark, root).select(*SALES_FACT_COLUMNS)


def quarantine_sales(spark: SparkSession, root: str) -> DataFrame:
    """Kept sales rows that fail validation, with the names of the failed rules."""
    return sales_quarantine_from(kept_sales(spark, root)).select(*SALES_QUARANTINE_COLUMNS)


def clean_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Valid expenses, one per expense_id, type label normalised, with calendar columns."""
    return expense_facts(spark, root).select(*EXPENSE_FACT_COLUMNS)


def quarantine_expenses(spark: SparkSession, root: str) -> DataFrame:
    """Kept expense rows that fail validation; a null amount is quarantined, not lost."""
    return expense_quarantine_from(kept_expenses(spark, root)).select(*EXPENSE_QUARANTINE_COLUMNS)


def region_dimension_from(messages: DataFrame) -> DataFrame:
    parsed = parse_regions(messages, keep=("topic", "partition", "offset"))
    latest = latest_per_key(parsed, "region_id")
    return latest.select("region_id", title_case(F.col("region_name")).alias("city"),
                         F.current_timestamp().alias("processed_time"))


def region_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per region id, latest message winning, city title-cased."""
    use_utc(spark)
    return region_dimension_from(read_feed(spark, root, "regions"))


def quarantine_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined rows per feed, event date and failed rule (a row counts once per rule)."""
    def per_rule(q: DataFrame, feed: str) -> DataFrame:
        return (q.select(F.lit(feed).alias("feed"), F.to_date("event_time").alias("event_date"),
                         F.explode("failed_rules").alias("rule")))
    sales = per_rule(sales_quarantine_from(kept_sales(spark, root)), "sales")
    expenses = per_rule(expense_quarantine_from(kept_expenses(spark, root)), "expenses")
    return (sales.unionByName(expenses).groupBy("feed", "event_date", "rule")
                 .agg(F.count(F.lit(1)).alias("rows")))
