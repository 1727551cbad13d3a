"""Regional roll-ups: windowed sales, expenses and profit, and calendar-week totals.

The same functions run on batch DataFrames and on streams (after ``withWatermark``).
Aggregation happens before the region join, so the join sees one row per window
and region instead of one per fact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.money import profit, profit_margin
from ledgerline.operators.enrich import join_lookup

SALES_SUMMARY_COLUMNS = ["date", "window_start", "window_end", "city", "total_orders", "uniq_prods_sold",
                         "total_units_sold", "total_revenue", "aov", "avg_uts_per_order"]
EXPENSE_SUMMARY_COLUMNS = ["date", "window_start", "window_end", "city", "total_expenses",
                           "total_spend", "avg_expense_per_event"]
# Relative error of the distinct-product sketch: 2**11 registers (about 1.7 KB per group);
# the coarser default (0.05) misses the +-2 products tolerance on some hourly groups.
PRODUCT_COUNT_RSD = 0.02
MAX_TIME = "_max_event_time"  # per-window largest event time, for the closing watermark
PROFIT_SUMMARY_COLUMNS = ["date", "window_start", "window_end", "city", "total_revenue",
                          "total_expenses", "profit", "profit_margin"]


def ledger(sales: DataFrame, expenses: DataFrame, extra=()) -> DataFrame:
    """Stack sales and expenses as (region_id, event_time, sales_amount, expense_amount),
    zero-filling the missing measure. Duplicates are kept."""
    s = sales.select("region_id", "event_time", *extra, F.col("sales_amount").cast("long").alias("sales_amount"),
                     F.lit(0).cast("long").alias("expense_amount"))
    e = expenses.select("region_id", "event_time", *extra, F.lit(0).cast("long").alias("sales_amount"),
                        F.col("expense_amount").cast("long").alias("expense_amount"))
    return s.unionByName(e)


def window_bounds(df: DataFrame) -> DataFrame:
    """Flatten the ``window`` struct into window_start, window_end and the start's date."""
    return (df.withColumn("window_start", F.col("window.start"))
              .withColumn("window_end", F.col("window.end"))
              .withColumn("date", F.to_date(F.col("window.start")))
              .drop("window"))


def sales_by_window(sales: DataFrame, size: str, exact_products: bool = False, extra_keys=()) -> DataFrame:
    """Orders, distinct products, units, revenue and averages per window and region.

    Rows with a negative amount take back a sale that was counted before; a window left without
    sales has no row. Products that only such a sale had stay in the distinct count.
    """
    products = (F.count_distinct("product_id") if exact_products
                else F.approx_count_distinct("product_id", PRODUCT_COUNT_RSD))
    one = counted("sales_amount")
    agg = (sales.groupBy(F.window("event_time", size), "region_id", *extra_keys)
                .agg(F.sum(one).alias("total_orders"),
                     products.alias("uniq_prods_sold"),
                     F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_units_sold"),
                     F.sum("sales_amount").cast("long").alias("total_revenue"),
                     F.try_divide(F.sum("quantity"), F.sum(F.when(F.col("quantity").isNotNull(), one))).alias("avg_uts_per_order"),
                     F.max("event_time").alias(MAX_TIME)))
    agg = agg.filter("total_orders > 0").withColumn("aov", F.try_divide("total_revenue", "total_orders"))
    return window_bounds(agg)


def counted(amount: str) -> Column:
    """1 for a fact, -1 for one that takes back an earlier fact."""
    return F.when(F.col(amount) < 0, -1).otherwise(1)


def expenses_by_window(expenses: DataFrame, size: str, extra_keys=()) -> DataFrame:
    agg = (expenses.groupBy(F.window("event_time", size), "region_id", *extra_keys)
                   .agg(F.sum(counted("expense_amount")).alias("total_expenses"),
                        F.sum("expense_amount").cast("long").alias("total_spend"),
                        F.max("event_time").alias(MAX_TIME)))
    agg = agg.filter("total_expenses > 0").withColumn("avg_expense_per_event", F.try_divide("total_spend", "total_expenses"))
    return window_bounds(agg)


def with_profit(df: DataFrame) -> DataFrame:
    return (df.withColumn("profit", profit(F.col("total_revenue"), F.col("total_expenses")))
              .withColumn("profit_margin", profit_margin(F.col("total_revenue"), F.col("profit"))))


def profit_by_window(ledger_df: DataFrame, size: str, extra_keys=()) -> DataFrame:
    """Revenue, expenses, profit and margin per window and region over a ledger."""
    agg = (ledger_df.groupBy(F.window("event_time", size), "region_id", *extra_keys)
                    .agg(F.sum("sales_amount").cast("long").alias("total_revenue"),
                         F.sum("expense_amount").cast("long").alias("total_expenses"),
                         F.max("event_time").alias(MAX_TIME)))
    return with_profit(window_bounds(agg))


def profit_by(ledger_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Profit figures of a ledger grouped by arbitrary keys."""
    agg = (ledger_df.groupBy(*keys)
                    .agg(F.sum("sales_amount").cast("long").alias("total_revenue"),
                         F.sum("expense_amount").cast("long").alias("total_expenses")))
    return with_profit(agg)


def closed(summary: DataFrame, watermark: Column) -> DataFrame:
    """Windows whose end is at or before the watermark."""
    return summary.filter(F.col("window_end") <= watermark)


def closed_by_watermark(summary: DataFrame, delay: str) -> DataFrame:
    """Windows closed by the watermark of all the summary's input: its largest event time
    minus ``delay``. The largest time comes from the per-window maxima of the same
    aggregate, so the input is read and shuffled once."""
    watermark = summary.agg(F.max(MAX_TIME)).scalar() - F.expr(f"INTERVAL {delay}")
    return closed(summary, watermark)


def with_city(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Inner join to the region lookup: swaps region_id for city; unknown regions drop."""
    return join_lookup(df, regions.select("region_id", "city"), "region_id", "inner")

