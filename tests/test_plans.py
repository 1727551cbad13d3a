import datetime as dt
import os
import tempfile

from ledgerline.plans import cleaning, summaries
from ledgerline.streaming.refresh import week_to_date_snapshot


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_joins_regions_by_broadcast_and_stays_in_the_jvm(spark, small):
    plan = _plan(summaries.hourly_profit_summary(spark, small))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_cleaning_scans_and_parses_the_feed_once(spark, small):
    plan = _plan(cleaning.clean_sales(spark, small))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("Exchange hashpartitioning") == 1


def test_week_to_date_reads_only_the_week_partitions(spark, small):
    work = tempfile.mkdtemp(prefix="wtd-", dir=os.environ.get("TMPDIR", "/tmp"))
    cleaning.clean_sales(spark, small).write.partitionBy("event_date").parquet(f"{work}/sales")
    cleaning.clean_expenses(spark, small).write.partitionBy("event_date").parquet(f"{work}/expenses")
    sales, expenses = spark.read.parquet(f"{work}/sales"), spark.read.parquet(f"{work}/expenses")
    df = week_to_date_snapshot(sales, expenses, cleaning.region_dimension(spark, small), dt.date(2026, 1, 14))
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "2026-01-12" in plan
    want = summaries.week_to_date_profit(spark, small, as_of=dt.date(2026, 1, 14))
    assert df.exceptAll(want).count() == 0 and want.exceptAll(df).count() == 0


def test_per_run_table_is_broadcast_at_run_time(spark, small):
    df = summaries.hourly_sales_by_run(spark, small)
    df.collect()  # adaptive execution settles the final plan while running
    plan = _plan(df)
    assert "isFinalPlan=true" in plan
    assert plan.count("BroadcastHashJoin") >= 2  # the per-run table and the region lookup
