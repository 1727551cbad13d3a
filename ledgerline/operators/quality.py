"""Validation rules: split rows into valid facts and quarantined rows with failed rule names.

A rule that evaluates to null counts as failed, so a null amount is quarantined
instead of slipping through both filters. Valid and quarantined rows partition
the input exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.labels import normalize_label


def _positive(c: str) -> Column:
    return F.coalesce(F.col(c) > 0, F.lit(False))


# Rules as (name, failure condition), in reporting order.
def sales_rules():
    return [
        ("null_sales_id", F.col("sales_id").isNull()),
        ("null_employee_id", F.col("employee_id").isNull()),
        ("null_region_id", F.col("region_id").isNull()),
        ("non_positive_amount", ~_positive("sales_amount")),
    ]


def expense_rules():
    return [
        ("null_expense_id", F.col("expense_id").isNull()),
        ("null_region_id", F.col("region_id").isNull()),
        ("non_positive_amount", ~_positive("expense_amount")),
    ]


def failed_rules(rules) -> Column:
    """Array of the names of failed rules, in rule order (empty when valid)."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())


def passes(rules) -> Column:
    """True when no rule fails; never null."""
    ok = None
    for _, cond in rules:
        c = ~cond
        ok = c if ok is None else (ok & c)
    return ok


def valid_rows(df: DataFrame, rules) -> DataFrame:
    return df.filter(passes(rules))


def quarantined_rows(df: DataFrame, rules) -> DataFrame:
    return df.filter(~passes(rules)).withColumn("failed_rules", failed_rules(rules))


def normalize_expense_type(df: DataFrame) -> DataFrame:
    return df.withColumn("expense_type", normalize_label(F.col("expense_type")))


def expense_counters(df: DataFrame, group_cols=()) -> DataFrame:
    """Audit counters of parsed expense rows, in one pass."""
    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    aggs = [F.count(F.lit(1)).alias("incoming_records"),
            count_if(F.col("expense_id").isNull()).alias("null_expense_id"),
            count_if(F.col("region_id").isNull()).alias("null_region_id"),
            count_if(F.col("expense_amount").isNull()).alias("null_expense_amount"),
            count_if(F.col("expense_amount") < 0).alias("negative_expense_amount")]
    return df.groupBy(*group_cols).agg(*aggs) if group_cols else df.agg(*aggs)


def quality_counters(df: DataFrame, group_cols=(), extra=()) -> DataFrame:
    """Audit counters of parsed sales rows, in one pass: rows in, null ids, negative amounts
    (plus any ``extra`` aggregate columns)."""
    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    aggs = [F.count(F.lit(1)).alias("incoming_records"),
            count_if(F.col("sales_id").isNull()).alias("null_sales_id"),
            count_if(F.col("employee_id").isNull()).alias("null_employee_id"),
            count_if(F.col("region_id").isNull()).alias("null_region_id"),
            count_if(F.col("sales_amount") < 0).alias("negative_sales_amount"), *extra]
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)
