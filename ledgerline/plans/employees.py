"""Employee dimension queries: history, current view, snapshots, payroll and change analytics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.calendar import hour_start
from ledgerline.functions.labels import regional_multiplier_text, salary_band
from ledgerline.functions.money import scale_truncate
from ledgerline.operators.dedup import drop_replays, earliest_per_key
from ledgerline.operators.erasure import leavers, without_names
from ledgerline.operators.history import (ATTRIBUTES, DIMENSION_COLUMNS, current, employment, full_history,
                                          history_by_run, usable_changes, valid_on)
from ledgerline.operators.parse import flatten_changes
from ledgerline.plans.cleaning import expense_facts, sales_facts
from ledgerline.session import fresh_dir, use_utc
from ledgerline.sources.messages import read_feed

DEFAULT_SNAPSHOT_DATE = dt.date(2025, 12, 31)
DEFAULT_PAY_DATE = dt.date(2025, 12, 30)
DEFAULT_SALARY = 80000


def _date(v) -> dt.date:
    return v if isinstance(v, dt.date) else dt.date.fromisoformat(str(v))


def change_rows(spark: SparkSession, root: str) -> DataFrame:
    """Flattened employee changes, bus replays removed, with the message's partition,
    offset and broker timestamp."""
    use_utc(spark)
    messages = drop_replays(read_feed(spark, root, "employees"))
    return flatten_changes(messages, keep=("partition", "offset", "timestamp"))


def changes(spark: SparkSession, root: str) -> DataFrame:
    return usable_changes(change_rows(spark, root))


def employee_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 dimension, one row per version, independent of batch boundaries."""
    return full_history(changes(spark, root)).select(*DIMENSION_COLUMNS)


def employee_history_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Dimension as hourly batches (broker hour) applied by the latest-change-wins merge rule."""
    c = changes(spark, root).withColumn("batch", hour_start(F.col("timestamp")))
    return history_by_run(c, "batch").select(*DIMENSION_COLUMNS)


def current_employees(spark: SparkSession, root: str, department: str | None = None) -> DataFrame:
    """Active employees, optionally for one department (ignoring case and outer spaces)."""
    return current(employee_history(spark, root), department).select("employee_id", *ATTRIBUTES)


def headcount_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Active employees and their total salary per department and region."""
    return (current_employees(spark, root).groupBy("department", "region_id")
            .agg(F.count(F.lit(1)).alias("headcount"),
                 F.coalesce(F.sum("salary"), F.lit(0)).cast("long").alias("total_salary")))


def distinct_employees(spark: SparkSession, root: str) -> DataFrame:
    """Every employee id in the dimension, with versions, deletion and activity flags."""
    return (employee_history(spark, root).groupBy("employee_id")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.bool_or("is_del").alias("ever_deleted"),
                 F.bool_or(F.col("is_curr") & ~F.col("is_del")).alias("active"),
                 F.min("start_date").alias("first_start")))


def employee_snapshot_asof(spark: SparkSession, root: str, as_of=DEFAULT_SNAPSHOT_DATE) -> DataFrame:
    """The dimension as it stood on a date: the version in force per employee."""
    dim = valid_on(employee_history(spark, root), F.lit(_date(as_of)))
    return dim.select("employee_id", *ATTRIBUTES, "start_date")


def _payroll(dim: DataFrame) -> DataFrame:
    annual = F.coalesce(F.col("salary"), F.lit(DEFAULT_SALARY)).cast("decimal(20,0)")
    monthly = (annual / F.lit(12)).cast("long")
    return (dim.withColumn("monthly_salary", monthly)
               .withColumn("payroll_amount",
                           scale_truncate(F.col("monthly_salary"), regional_multiplier_text(F.col("region_id")))))


def payroll_run(spark: SparkSession, root: str, pay_date=DEFAULT_PAY_DATE) -> DataFrame:
    """Monthly salary expense per employee in force on the pay date, regionally adjusted."""
    day = _date(pay_date)
    dim = valid_on(employee_history(spark, root), F.lit(day))
    return _payroll(dim).select(F.lit(day).alias("pay_date"), "employee_id", "region_id",
                                "monthly_salary", "payroll_amount")


def payroll_vs_booked_salary(spark: SparkSession, root: str) -> DataFrame:
    """Salary expenses booked per pay date and employee against what payroll says is due."""
    salary = expense_facts(spark, root).filter(F.col("expense_type") == "Salary")
    booked = (salary.groupBy(F.col("event_date").alias("pay_date"), "employee_id")
                    .agg(F.sum("expense_amount").cast("long").alias("booked_amount"),
                         F.count(F.lit(1)).alias("lines")))
    # Versions meet the pay dates of each month that they cover, so the join has a key to go by.
    month = lambda day: F.trunc(day, "month")
    dates = salary.select(F.col("event_date").alias("pay_date")).where("pay_date is not null").distinct()
    dates = dates.withColumn("month", month(F.col("pay_date")))
    last = dates.agg(F.max("pay_date").alias("last_pay_date"))
    until = F.least(F.coalesce("end_date", "last_pay_date"), F.col("last_pay_date"))
    dim = employee_history(spark, root).join(F.broadcast(last)).where(F.col("start_date") <= until)  # last is one row
    due = (dim.withColumn("month", F.explode(F.sequence(month(F.col("start_date")), month(until), F.expr("interval 1 month"))))
              .join(dates, "month")
              .where("start_date <= pay_date and (end_date is null or pay_date < end_date)"))
    expected = _payroll(due).select(F.col("pay_date").alias("due_date"), F.col("employee_id").alias("due_id"),
                                    F.col("payroll_amount").alias("expected_amount"))
    j = expected.join(booked, F.expr("due_date = pay_date and due_id <=> employee_id"), "full")
    return j.select(
        F.coalesce("due_date", "pay_date").alias("pay_date"),
        F.coalesce("due_id", "employee_id").alias("employee_id"),
        "expected_amount", "booked_amount",
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        (F.coalesce("booked_amount", F.lit(0)) - F.coalesce("expected_amount", F.lit(0))).alias("difference"))


def sales_by_department_asof(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue by the seller's department as it was on the sale date.

    Sales are first rolled up per day and employee, so a seller with a huge share of
    sales reaches the history join as one row per day.
    """
    per_seller = (sales_facts(spark, root).filter(F.col("event_date").isNotNull())
                  .groupBy("event_date", "employee_id")
                  .agg(F.count(F.lit(1)).alias("orders"), F.sum("sales_amount").alias("revenue")))
    dim = employee_history(spark, root).select(
        F.col("employee_id").alias("_eid"), "department", "start_date", "end_date")
    cond = ((per_seller.employee_id == dim._eid) & (dim.start_date <= per_seller.event_date)
            & (dim.end_date.isNull() | (per_seller.event_date < dim.end_date)))
    j = per_seller.join(dim, cond, "left")
    return (j.groupBy("event_date", "department")
             .agg(F.sum("orders").cast("long").alias("orders"), F.sum("revenue").cast("long").alias("revenue")))


def _updates(spark, root) -> DataFrame:
    return changes(spark, root).filter(F.col("operation") == "U")


def employee_change_audit(spark: SparkSession, root: str) -> DataFrame:
    """Label each update as transfer, role change, raise or no-op, and flag suspicious edits."""
    def differs(a):
        return ~F.col("before_" + a).eqNullSafe(F.col("after_" + a))
    change_type = (F.when(differs("region_id"), "transfer").when(differs("role"), "role_change")
                   .when(differs("salary"), "raise").otherwise("no_op"))
    return _updates(spark, root).select(
        "employee_id", "event_time", "event_id", change_type.alias("change_type"),
        (differs("employee_name") | differs("department") | differs("joining_date")).alias("immutable_changed"),
        F.coalesce(F.col("after_salary") > 250000, F.lit(False)).alias("over_cap"),
        (F.col("after_salary") - F.col("before_salary")).alias("salary_change"))


def salary_band_check(spark: SparkSession, root: str) -> DataFrame:
    """Each active employee's salary against the band for their role."""
    cur = current_employees(spark, root)
    lo, hi = salary_band(F.col("role"), "min"), salary_band(F.col("role"), "max")
    return cur.select("employee_id", "role", "salary", lo.alias("band_min"), hi.alias("band_max"),
                      ((F.col("salary") >= lo) & (F.col("salary") <= hi)).alias("in_band"))


def monthly_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Joiners (a key's earliest insert) and leavers (each delete) per month and department."""
    c = changes(spark, root)
    joiners = earliest_per_key(c.filter(F.col("operation") == "I"), "employee_id").select(
        F.trunc("event_time", "month").alias("month"), F.col("after_department").alias("department"),
        F.lit(1).alias("j"), F.lit(0).alias("l"))
    leavers = c.filter(F.col("operation") == "D").select(
        F.trunc("event_time", "month").alias("month"), F.col("before_department").alias("department"),
        F.lit(0).alias("j"), F.lit(1).alias("l"))
    return (joiners.unionByName(leavers).groupBy("month", "department")
            .agg(F.sum("j").cast("long").alias("joiners"), F.sum("l").cast("long").alias("leavers")))


def transfer_flows(spark: SparkSession, root: str) -> DataFrame:
    """Employee moves between regions, counted per (from, to)."""
    moves = _updates(spark, root).filter(
        F.col("before_region_id").isNotNull() & F.col("after_region_id").isNotNull()
        & (F.col("before_region_id") != F.col("after_region_id")))
    return (moves.groupBy(F.col("before_region_id").alias("from_region_id"),
                          F.col("after_region_id").alias("to_region_id"))
            .agg(F.count(F.lit(1)).alias("transfers"), F.count_distinct("employee_id").alias("employees")))


def flatten_employee_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change envelopes as flat rows with before_* and after_* columns, replays counted once."""
    rows = change_rows(spark, root)
    cols = ["event_id", "employee_id"] + [f"before_{a}" for a in ATTRIBUTES] + \
        [f"after_{a}" for a in ATTRIBUTES] + ["operation", "event_time", "offset"]
    return rows.select(*cols, F.current_timestamp().alias("processed_time"))


def erase_leavers(spark: SparkSession, root: str) -> DataFrame:
    """Write the employee feed anew without the names of people who have left, rebuild the history from it, and read the
    feed back as flat changes.

    Both tables go to a new folder. The old ones are left to their owner to delete, once the new ones are in use.
    """
    use_utc(spark)
    folder = fresh_dir(spark, "erased")
    messages = read_feed(spark, root, "employees")
    without_names(messages, leavers(employee_history(spark, root))).write.parquet(f"{folder}/feed")
    changed = flatten_changes(drop_replays(spark.read.parquet(f"{folder}/feed")), keep=("partition", "offset"))
    full_history(usable_changes(changed)).select(*DIMENSION_COLUMNS).write.parquet(f"{folder}/history")
    sides = [f"{side}_{a}" for side in ("before", "after") for a in ATTRIBUTES]
    return changed.select("partition", "offset", "event_id", "employee_id", *sides, "operation", "event_time")


def employment_check(spark: SparkSession, root: str) -> DataFrame:
    """Sales and expenses booked to people who weren't employed that day, with the nearest day on which they were
    hired or left and how far off it is."""
    def booked(facts: DataFrame, feed: str, key: str, amount: str) -> DataFrame:
        return facts.where("employee_id is not null and event_date is not null").select(
            F.lit(feed).alias("feed"), F.col(key).alias("fact_id"), "employee_id", "event_date", F.col(amount).alias("amount"))
    facts = booked(sales_facts(spark, root), "sales", "sales_id", "sales_amount").unionByName(
        booked(expense_facts(spark, root), "expenses", "expense_id", "expense_amount"))
    away = F.filter("gaps", lambda g: (g.left_on <= F.col("event_date")) & (g.back_on.isNull() | (F.col("event_date") < g.back_on)))
    off = (facts.join(employment(employee_history(spark, root)), "employee_id", "left")
           .withColumn("left_on", F.get(away, F.lit(0)).left_on)
           .withColumn("reason", F.expr("""case when hired is null then 'unknown' when event_date < hired then 'before_hire'
                                                when left_on is not null then 'after_exit' end"""))
           .where("reason is not null").withColumn("nearest_date", F.expr("if(reason = 'before_hire', hired, left_on)")))
    return off.select("feed", "fact_id", "employee_id", "event_date", "amount", "reason", "nearest_date",
                      F.abs(F.datediff("event_date", "nearest_date")).alias("days_off"))
