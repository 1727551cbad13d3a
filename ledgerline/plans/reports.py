"""Sales and expense analytics over the clean facts: rankings, shares, categories,
pricing checks and the business-calendar weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import (day_name, expense_weight, hour_start, hour_weight, is_daytime,
                                           is_payroll_day, is_salary_period, is_weekend, sales_weight,
                                           season_weight, week_of_month, week_of_month_legacy, week_start)
from ledgerline.functions.labels import expense_category, regional_multiplier_text
from ledgerline.functions.money import ratio, scale_truncate
from ledgerline.operators.enrich import join_lookup
from ledgerline.operators.rollups import with_city
from ledgerline.plans.cleaning import (expense_facts, kept_sales, region_dimension, sales_facts,
                                       sales_quarantine_from)
from ledgerline.plans.employees import employee_history
from ledgerline.session import fresh_dir
from ledgerline.sinks.tables import overwrite_partitions
from ledgerline.sources.messages import read_table


def _dated_sales(spark, root) -> DataFrame:
    return sales_facts(spark, root).filter(F.col("event_date").isNotNull())


def _catalog(spark, root) -> DataFrame:
    return read_table(spark, root, "product_catalog")


def employee_leaderboard(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """Top sellers by revenue per day (ties to the smaller employee id)."""
    per = (_dated_sales(spark, root).groupBy("event_date", "employee_id")
           .agg(F.sum("sales_amount").cast("long").alias("revenue"), F.count(F.lit(1)).alias("orders")))
    w = Window.partitionBy("event_date").orderBy(F.desc("revenue"), F.asc("employee_id"))
    return (per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
               .select("event_date", F.col("rank").cast("int"), "employee_id", "revenue", "orders"))


def top_products_by_region(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """Best-selling products by units per week and region."""
    sales = _dated_sales(spark, root).filter(F.col("product_id").isNotNull())
    per = (sales.groupBy(week_start(F.col("event_date")).alias("week_start_date"), "region_id", "product_id")
           .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
                F.sum("sales_amount").cast("long").alias("revenue")))
    w = Window.partitionBy("week_start_date", "region_id").orderBy(
        F.desc("units"), F.desc("revenue"), F.asc("product_id"))
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    names = _catalog(spark, root).select("product_id", "product_name")
    return join_lookup(ranked, names, "product_id", "left").select(
        "week_start_date", "region_id", F.col("rank").cast("int"), "product_id", "product_name", "units", "revenue")


def employee_cost_vs_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per employee: what they sold against the expenses booked to them."""
    s = (sales_facts(spark, root).filter(F.col("employee_id").isNotNull()).groupBy("employee_id")
         .agg(F.count(F.lit(1)).alias("orders"), F.sum("sales_amount").cast("long").alias("revenue")))
    e = (expense_facts(spark, root).filter(F.col("employee_id").isNotNull()).groupBy("employee_id")
         .agg(F.count(F.lit(1)).alias("expense_lines"), F.sum("expense_amount").cast("long").alias("expenses")))
    j = s.join(e, "employee_id", "full")
    revenue = F.coalesce("revenue", F.lit(0)).cast("long")
    expenses = F.coalesce("expenses", F.lit(0)).cast("long")
    return j.select("employee_id", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
                    revenue.alias("revenue"),
                    F.coalesce("expense_lines", F.lit(0)).cast("long").alias("expense_lines"),
                    expenses.alias("expenses"), ratio(expenses, revenue).alias("cost_ratio"))


def refunds_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Daily refunds (negative amounts among quarantined sales) per region."""
    q = sales_quarantine_from(kept_sales(spark, root)).filter(F.col("sales_amount") < 0)
    return (q.groupBy(F.to_date("event_time").alias("event_date"), "region_id")
             .agg(F.count(F.lit(1)).alias("refunds"), F.sum(-F.col("sales_amount")).cast("long").alias("refund_total")))


def region_revenue_share(spark: SparkSession, root: str) -> DataFrame:
    """Each city's share of the day's revenue (unknown regions excluded)."""
    per = (_dated_sales(spark, root).groupBy("event_date", "region_id")
           .agg(F.sum("sales_amount").cast("long").alias("revenue")))
    per = with_city(per, region_dimension(spark, root))
    per = (per.groupBy("event_date", "city").agg(F.sum("revenue").cast("long").alias("revenue")))
    day_total = F.sum("revenue").over(Window.partitionBy("event_date"))
    return per.select("event_date", "city", "revenue", (F.col("revenue") / day_total).alias("share"))


def orphan_region_facts(spark: SparkSession, root: str) -> DataFrame:
    """Valid facts whose region has no region row, per feed and region."""
    regions = region_dimension(spark, root).select("region_id")

    def orphans(df, feed, amount):
        per = (df.groupBy("region_id")
               .agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).cast("long").alias("amount"),
                    F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event")))
        return join_lookup(per, regions, "region_id", "left_anti").withColumn("feed", F.lit(feed))
    out = orphans(sales_facts(spark, root), "sales", "sales_amount").unionByName(
        orphans(expense_facts(spark, root), "expenses", "expense_amount"))
    return out.select("feed", "region_id", "rows", "amount", "first_event", "last_event")


def revenue_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, units and revenue per product category (unknown products: null category)."""
    per = (_dated_sales(spark, root).groupBy("event_date", "product_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
                F.sum("sales_amount").alias("revenue")))
    cats = _catalog(spark, root).select("product_id", "category")
    j = join_lookup(per, cats, "product_id", "left")
    return (j.groupBy("event_date", "category")
             .agg(F.sum("orders").cast("long").alias("orders"), F.sum("units").cast("long").alias("units"),
                  F.sum("revenue").cast("long").alias("revenue")))


def seller_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Share of each region's daily revenue that comes from its biggest seller."""
    per = (_dated_sales(spark, root).groupBy("event_date", "region_id", "employee_id")
           .agg(F.sum("sales_amount").alias("rev")))
    out = (per.groupBy("event_date", "region_id")
              .agg(F.count(F.lit(1)).alias("sellers"), F.sum("rev").cast("long").alias("revenue"),
                   F.max_by(F.struct("employee_id", "rev"),
                            F.struct(F.col("rev"), -F.col("employee_id"))).alias("top")))
    return out.select("event_date", "region_id", "sellers", "revenue",
                      F.col("top.employee_id").alias("top_employee_id"),
                      ratio(F.col("top.rev"), F.col("revenue")).alias("top_share"))


def line_pricing_check(spark: SparkSession, root: str) -> DataFrame:
    """Valid sales whose amount differs from catalogue price times quantity, or whose product is unknown."""
    sales = sales_facts(spark, root).filter(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
    prices = _catalog(spark, root).select("product_id", F.col("unit_price").cast("long").alias("unit_price"))
    j = join_lookup(sales, prices, "product_id", "left")
    expected = F.col("unit_price") * F.col("quantity")
    status = (F.when(F.col("unit_price").isNull(), F.lit("unknown_product"))
              .when(F.col("sales_amount") != expected, F.lit("mismatch")))
    out = j.withColumn("status", status).filter(F.col("status").isNotNull())
    known = F.col("status") == "mismatch"
    return out.select("sales_id", "product_id", "quantity", "unit_price",
                      F.when(known, expected).alias("expected_amount"), "sales_amount",
                      F.when(known, F.col("sales_amount") - expected).alias("difference"), "status")


def trading_calendar_flags(spark: SparkSession, root: str) -> DataFrame:
    """Calendar flags and volume weights for each trading hour, with its orders and expenses."""
    s = (sales_facts(spark, root).filter(F.col("event_time").isNotNull())
         .select(hour_start(F.col("event_time")).alias("hour_start"), F.lit(1).alias("o"), F.lit(0).alias("e")))
    e = (expense_facts(spark, root).filter(F.col("event_time").isNotNull())
         .select(hour_start(F.col("event_time")).alias("hour_start"), F.lit(0).alias("o"), F.lit(1).alias("e")))
    per = (s.unionByName(e).groupBy("hour_start")
           .agg(F.sum("o").cast("long").alias("orders"), F.sum("e").cast("long").alias("expenses")))
    h = F.col("hour_start")
    return per.select("hour_start", is_daytime(h).alias("is_daytime"), is_weekend(h).alias("is_weekend"),
                      is_salary_period(h).alias("is_salary_period"), is_payroll_day(h).alias("is_payroll_day"),
                      hour_weight(h).alias("hour_weight"), sales_weight(h).alias("sales_weight"),
                      expense_weight(h).alias("expense_weight"), "orders", "expenses")


def season_weights(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal demand and logistics weights per trading day, next to revenue and logistics spend."""
    s = (sales_facts(spark, root).filter(F.col("event_date").isNotNull())
         .select("event_date", F.col("sales_amount").alias("r"), F.lit(0).cast("long").alias("l")))
    e = (expense_facts(spark, root).filter(F.col("event_date").isNotNull())
         .select("event_date", F.lit(0).cast("long").alias("r"),
                 F.when(F.col("expense_type") == "Logistics", F.col("expense_amount"))
                  .otherwise(F.lit(0)).cast("long").alias("l")))
    per = (s.unionByName(e).groupBy("event_date")
           .agg(F.sum("r").cast("long").alias("revenue"), F.sum("l").cast("long").alias("logistics_spend")))
    d = F.col("event_date")
    return per.select("event_date", season_weight(d, "demand").alias("demand_weight"),
                      season_weight(d, "logistics").alias("logistics_weight"), "revenue", "logistics_spend")


def regional_cost(spark: SparkSession, root: str) -> DataFrame:
    """Every valid expense with its regional cost multiplier applied exactly, then truncated."""
    e = expense_facts(spark, root)
    rate = regional_multiplier_text(F.col("region_id"))
    return e.select("expense_id", "region_id", "expense_amount", rate.cast("double").alias("multiplier"),
                    scale_truncate(F.col("expense_amount"), rate).alias("adjusted_amount"))


def expense_categories(spark: SparkSession, root: str) -> DataFrame:
    """Each normalised expense label with its category, count and spend."""
    per = (expense_facts(spark, root).groupBy("expense_type")
           .agg(F.count(F.lit(1)).alias("expenses"), F.sum("expense_amount").cast("long").alias("spend")))
    return per.select("expense_type", expense_category(F.col("expense_type")).alias("category"),
                      "expenses", "spend")


def expense_by_category_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend per region and expense category."""
    e = expense_facts(spark, root).filter(F.col("event_date").isNotNull())
    return (e.groupBy("event_date", "region_id", expense_category(F.col("expense_type")).alias("category"))
             .agg(F.count(F.lit(1)).alias("expenses"), F.sum("expense_amount").cast("long").alias("spend"),
                  F.count_distinct("employee_id").alias("employees")))


def week_of_month_report(spark: SparkSession, root: str) -> DataFrame:
    """Every trading date with its week of month by the corrected and the earlier rule."""
    dates = (sales_facts(spark, root).select("event_date")
             .unionByName(expense_facts(spark, root).select("event_date"))
             .filter(F.col("event_date").isNotNull()).distinct())
    d = F.col("event_date")
    return dates.select("event_date", day_name(d).alias("day"), week_of_month(d).alias("week_of_month"),
                        week_of_month_legacy(d).alias("week_of_month_legacy"))


def product_daily_velocity(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Units sold per product and day, with the average over the trailing ``days`` calendar days.

    Each product has a row for every day from its first sale to the feed's last day, so one
    that stops selling shows days without units and an average that falls to 0. Sales are
    rolled up per product and day first; the window runs over one row per day.
    """
    per = (_dated_sales(spark, root).filter(F.col("product_id").isNotNull())
           .groupBy("product_id", "event_date")
           .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("orders")))
    last = _dated_sales(spark, root).agg(F.max("event_date").alias("last_day"))
    calendar = (per.groupBy("product_id").agg(F.min("event_date").alias("first_day")).join(F.broadcast(last))  # one row
                .select("product_id", F.explode(F.sequence("first_day", "last_day")).alias("event_date")))
    daily = calendar.join(per, ["product_id", "event_date"], "left")
    units, orders = (F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("units", "orders"))
    daily = daily.select("product_id", "event_date", units, orders)
    trailing = Window.partitionBy("product_id").orderBy("event_date").rowsBetween(-(days - 1), 0)
    return daily.withColumn("trailing_avg_units", F.sum("units").over(trailing) / F.lit(float(days)))


def enriched_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every clean sale with its city, its product and the seller as they were on the sale date, from a table
    partitioned by event_date that it writes."""
    columns = ["sales_id", "event_time", "event_date", "region_id", "product_id", "employee_id", "quantity", "sales_amount"]
    sellers = employee_history(spark, root).select(
        F.col("employee_id").alias("seller_id"), "start_date", "end_date",
        *[F.col(c).alias(f"seller_{c.removeprefix('employee_')}") for c in ("employee_name", "role", "department", "region_id")])
    wide = join_lookup(sales_facts(spark, root).select(*columns), region_dimension(spark, root).select("region_id", "city"), "region_id", "left")
    wide = join_lookup(wide, _catalog(spark, root).select("product_id", "product_name", "category"), "product_id", "left")
    then = F.expr("employee_id = seller_id and start_date <= event_date and (end_date is null or event_date < end_date)")
    wide = join_lookup(wide, sellers, then, "left").select(
        *columns, "city", "product_name", "category", "seller_name", "seller_role", "seller_department", "seller_region_id")
    path = fresh_dir(spark, "enriched-sales")
    overwrite_partitions(wide, path, ["event_date"])
    return spark.read.schema(wide.schema).parquet(path).select(*wide.columns)
