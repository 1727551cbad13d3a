"""Summaries kept batch by batch, and the log of a run, through stops and failures."""

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import summaries
from ledgerline.plans.cleaning import expense_facts, region_dimension, sales_facts
from ledgerline.operators.rollups import ledger
from ledgerline.operators.runs import with_run_watermark
from ledgerline.sinks.tables import overwrite_partition
from ledgerline.streaming.control import start_batches
from ledgerline.streaming.run_log import RunLog, Step, read_log
from ledgerline.streaming.windows import HOURLY_PROFIT, HOURLY_SALES, WindowedSummary


def _play(job, facts, hours):
    """One single run, one backlog, a run that stops at each step in turn and is tried again, the rest, and a repeated batch."""
    cuts = [0, 1, len(hours) // 2, len(hours) // 2 + 1, len(hours)]
    for k, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
        for stop in ("after_late", "after_publish", "after_state", None) if k == 2 else (None, None) if k == 3 else (None,):
            job.fail_at = stop
            try:
                job(facts.where(F.col("run").isin(hours[start:end])), k)
            except RuntimeError:
                assert stop is not None


@pytest.mark.parametrize("kind", ["sales", "profit"])
def test_batches_and_stops_dont_change_what_is_published(spark, odd, tmp_path, kind):
    sales, expenses = sales_facts(spark, odd), expense_facts(spark, odd)
    facts = sales if kind == "sales" else ledger(sales, expenses, extra=("timestamp",))
    facts = facts.where("event_time is not null").withColumn("run", F.date_trunc("hour", "timestamp")).persist()
    hours = [r[0] for r in facts.select("run").distinct().orderBy("run").collect()]
    job = WindowedSummary(spark, str(tmp_path), HOURLY_SALES if kind == "sales" else HOURLY_PROFIT, region_dimension(spark, odd), "run")
    _play(job, facts, hours)
    want = summaries.hourly_sales_by_run(spark, odd) if kind == "sales" else summaries.hourly_profit_by_run(spark, odd)
    got = job.published().select(*want.columns)
    assert got.count() and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    if kind == "sales":
        late = summaries.late_sales_excluded(spark, odd).select("sales_id", "watermark", "behind_seconds")
        kept = job.late().select(*late.columns)
        assert late.count() and kept.exceptAll(late).count() == 0 and late.exceptAll(kept).count() == 0


def test_rows_of_a_large_run_stay_spread(spark):
    rows = spark.range(0, 1000, 1, 4).select(F.lit("backlog").alias("run"), F.timestamp_seconds("id").alias("event_time"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        marked = with_run_watermark(rows, "run", "2 hours").persist()
        assert marked.count() == 1000 and marked.select(F.spark_partition_id()).distinct().count() == 4
        marked.unpersist()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_a_large_partition_has_several_files(spark, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"  # merges parts as small as these
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        for n in (500, 1000):
            overwrite_partition(spark.range(n).withColumn("run", F.lit("0001")), str(tmp_path), "run", "0001")
    finally:
        spark.conf.set(setting, before)
    rows = spark.read.schema("id long, run string").parquet(str(tmp_path))
    assert rows.where("run = '0001'").count() == 1000 and rows.select(F.input_file_name()).distinct().count() > 1


def test_log_has_a_row_for_each_step_also_of_a_failed_run(spark, tmp_path):
    spark.range(7).write.parquet(f"{tmp_path}/in")
    log = RunLog(spark, f"{tmp_path}/log", "nightly")

    def step(task, handler):
        rows = spark.readStream.schema("id long").parquet(f"{tmp_path}/in")
        return Step(task, "in", task, lambda: start_batches(rows, handler, f"{tmp_path}/_checkpoints/{task}"))

    def fail(batch, batch_id):
        raise ValueError("no such disk")
    log.streams([step("good", lambda batch, batch_id: batch.count())], 120)
    with pytest.raises(Exception, match="no such disk"):
        log.streams([step("bad", fail)], 120)
    with pytest.raises(ZeroDivisionError):
        log.table("worse", "in", "out", lambda: 1 / 0)
    rows = {r.task: r for r in read_log(spark, f"{tmp_path}/log").collect()}
    assert {t: (r.job, r.status) for t, r in rows.items()} == {
        "good": ("nightly", "success"), "bad": ("nightly", "failed"), "worse": ("nightly", "failed")}
    assert rows["good"].rows_in == 7 and "no such disk" in rows["bad"].error and rows["good"].started_at <= rows["good"].ended_at
