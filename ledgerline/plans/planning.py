"""Queries for planning: expected revenue, what products earn, and how long to wait for late sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions.calendar import hour_start
from ledgerline.operators.enrich import join_lookup
from ledgerline.operators.known import month_of
from ledgerline.operators.runs import with_run_watermark
from ledgerline.plans.cleaning import expense_facts, sales_facts
from ledgerline.sources.messages import read_table

FORECAST_FROM = dt.date(2026, 1, 11)
HISTORY_DAYS = 28
DELAYS = (1, 2, 4, 6, 12, 24, 72)


def forecast_revenue(daily: DataFrame, as_of: dt.date) -> DataFrame:
    """(region_id, forecast_date, expected_revenue) for the seven days after ``as_of``, from revenue per region and date.

    The level is last week's revenue of all regions. Regions get their part of the last four weeks, and
    weekdays their mean part of each of these weeks, so that one region's odd day isn't repeated. Later
    revenue has no effect. A region without sales in these weeks gets 0.
    """
    past = daily.withColumn("days_ago", F.datediff(F.lit(as_of), "event_date")).where("days_ago >= 0")
    recent = F.when(F.col("days_ago") < HISTORY_DAYS, F.col("revenue"))
    part = lambda column, whole: F.try_divide(F.col(column), F.sum(column).over(whole))
    everything = Window.partitionBy()  # a row per region or weekday
    regions = past.groupBy("region_id").agg(F.sum(recent).alias("sold"), F.sum(F.when(F.col("days_ago") < 7, F.col("revenue"))).alias("last_week"))
    regions = regions.select("region_id", (part("sold", everything) * F.sum("last_week").over(everything)).alias("level"))
    days = (past.where(F.col("days_ago") < HISTORY_DAYS)
            .groupBy(F.expr("days_ago div 7").alias("week"), F.expr("7 - days_ago % 7").alias("ahead")).agg(F.sum("revenue").alias("sold"))
            .withColumn("part", part("sold", Window.partitionBy("week"))).groupBy("ahead").agg(F.sum("part").alias("parts"))
            .select("ahead", part("parts", everything).alias("day_part")))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(7)))
    return join_lookup(regions.withColumn("ahead", ahead), days, "ahead", "left").select(
        "region_id", F.date_add(F.lit(as_of), F.col("ahead")).alias("forecast_date"),
        F.coalesce(F.col("level") * F.col("day_part"), F.lit(0.0)).alias("expected_revenue"))


def revenue_forecast(spark: SparkSession, root: str, as_of: dt.date = FORECAST_FROM) -> DataFrame:
    """Each region's expected revenue for the next seven days beside what was sold."""
    daily = sales_facts(spark, root).where("event_date is not null").groupBy("region_id", "event_date").agg(F.sum("sales_amount").alias("revenue"))
    actual = daily.select("region_id", F.col("event_date").alias("forecast_date"), F.col("revenue").alias("actual_revenue"))
    return forecast_revenue(daily, as_of).join(actual, ["region_id", "forecast_date"], "left").select(
        "region_id", "forecast_date", "expected_revenue", F.coalesce("actual_revenue", F.lit(0)).alias("actual_revenue"))


def product_profit(spark: SparkSession, root: str) -> DataFrame:
    """What each product earns per month once each region's expenses are shared among the products sold there by revenue.

    Expenses of a region that sold nothing that month go to the row without a product.
    """
    place = ["month", "region_id"]
    monthly = lambda facts: facts(spark, root).withColumn("month", month_of(F.col("event_time"))).where("month is not null")
    sold = monthly(sales_facts).groupBy(*place, "product_id").agg(F.sum("quantity").alias("units"), F.sum("sales_amount").alias("revenue"))
    sold = sold.withColumn("part", F.col("revenue") / F.sum("revenue").over(Window.partitionBy(*place)))
    spent = monthly(expense_facts).groupBy(*place).agg(F.sum("expense_amount").alias("expenses"))
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0))
    earned = sold.join(spent, place, "full").groupBy("month", "product_id").agg(
        total("units").alias("units"), total("revenue").alias("revenue"),
        total(F.col("expenses") * F.coalesce("part", F.lit(1.0))).cast("double").alias("shared_expenses"))
    names = read_table(spark, root, "product_catalog").select("product_id", "product_name")
    return join_lookup(earned, names, "product_id", "left").select(
        "month", "product_id", "product_name", "units", "revenue", "shared_expenses", (F.col("revenue") - F.col("shared_expenses")).alias("profit"))


def watermark_tradeoff(spark: SparkSession, root: str, delays: tuple[int, ...] = DELAYS) -> DataFrame:
    """For each watermark delay in hours, the revenue that hourly sales would drop and the wait before windows are published.

    How late each sale came doesn't depend on the delay, so the feed is read and rolled up once for all of them.
    """
    sales = sales_facts(spark, root).where("event_time is not null").withColumn("run", hour_start("timestamp"))
    sales = with_run_watermark(sales, "run", "0 hours")  # the latest event time before each run
    late = F.expr("coalesce(unix_micros(watermark) - unix_micros(event_time), 0)").alias("late")
    sales = sales.select("run", "event_time", "sales_amount", late, hour_start("event_time").alias("hour"))
    dropped = [F.when(F.col("late") > delay * 3_600_000_000, F.col("sales_amount")) for delay in delays]
    hours = sales.groupBy("hour", "run").agg(
        F.min("late").alias("late"), F.max("event_time").alias("latest"),
        F.array(*[F.struct(F.lit(delay).alias("delay_hours"), F.count(amount).alias("sales"), F.sum(amount).alias("revenue"))
                  for delay, amount in zip(delays, dropped, strict=True)]).alias("dropped"))
    lost = hours.select(F.inline("dropped")).groupBy("delay_hours").agg(
        F.sum("sales").alias("dropped_sales"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("dropped_revenue"))

    # A window is published by the first run that has seen a time past its end and the delay: in order of time, the
    # run that follows. Both sides have a row per hour of data, not per sale.
    delay = F.explode(F.array(*map(F.lit, delays)))
    windows = hours.groupBy("hour").agg(F.min("late").alias("late")).withColumn("delay_hours", delay).where("late <= delay_hours * 3600000000L")
    windows = windows.select("delay_hours", F.expr("hour + make_interval(0, 0, 0, 0, 1)").alias("ended"), F.lit(None).cast("timestamp").alias("run"))
    windows = windows.withColumn("moment", F.expr("ended + make_interval(0, 0, 0, 0, delay_hours)"))
    so_far = F.max("latest").over(Window.orderBy("run"))
    runs = hours.groupBy("run").agg(F.max("latest").alias("latest")).withColumn("moment", so_far).withColumn("delay_hours", delay)
    both = windows.unionByName(runs.select("delay_hours", F.lit(None).cast("timestamp").alias("ended"), "run", "moment"))
    following = Window.partitionBy("delay_hours").orderBy("moment").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    waited = F.expr("(unix_seconds(published_by) + 3600 - unix_seconds(ended)) / 3600")
    published = both.withColumn("published_by", F.min("run").over(following)).where("ended is not null").groupBy("delay_hours").agg(
        F.count("published_by").alias("published_windows"), F.count_if(F.col("published_by").isNull()).alias("open_windows"),
        F.avg(waited).alias("mean_wait_hours"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return lost.join(published, "delay_hours", "left").select(
        "delay_hours", "dropped_sales", "dropped_revenue", zero("published_windows"), zero("open_windows"), "mean_wait_hours")
