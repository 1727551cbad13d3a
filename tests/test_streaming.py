import datetime as dt
import os
import tempfile

from helpers import T0, messages, sale
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.history import DIMENSION_COLUMNS
from ledgerline.plans import cleaning, employees, summaries
from ledgerline.sources.messages import FEEDS, read_feed, stream_feed, table_path
from ledgerline.streaming.cleaning import IncrementalCleaner, accepted_schema, read_facts, read_quarantine, start_cleaning
from ledgerline.streaming.control import await_all
from ledgerline.streaming.history import DimensionMerge, DimensionUpkeep
from ledgerline.streaming.landing import land_feeds, read_raw
from ledgerline.streaming.refresh import RefreshPipeline
from ledgerline.streaming.summaries import hourly_sales_stream, profit_stream, start_append


def _work(tag):
    return tempfile.mkdtemp(prefix=f"{tag}-", dir=os.environ.get("TMPDIR", "/tmp"))


def _split_by_month(spark, messages, folder):
    m = messages.withColumn("_m", F.date_trunc("month", "timestamp"))
    months = [r[0] for r in m.select("_m").distinct().orderBy("_m").collect()]
    for i, month in enumerate(months):
        m.filter(F.col("_m") == month).drop("_m").coalesce(1).write.parquet(f"{folder}/run_{i:03d}")
    return len(months)


def test_landing_resumes_without_loss_or_repeats(spark, small):
    work = _work("land")
    src = f"{work}/in"
    msgs = read_feed(spark, small, "sales")
    n = _split_by_month(spark, msgs, src)
    assert n >= 2
    for _ in range(2):  # the second run finds nothing new
        land_feeds(spark, {"sales": f"{src}/*"}, f"{work}/raw", f"{work}/chk", max_files_per_trigger=1)
    raw = read_raw(spark, f"{work}/raw/sales")
    assert raw.count() == msgs.count()
    assert raw.groupBy("topic", "partition", "offset").count().filter("count > 2").count() == 0


def test_cleaning_survives_stops_and_equals_batch(spark, small):
    work = _work("clean")
    _split_by_month(spark, read_feed(spark, small, "sales"), f"{work}/in")
    for stop in ["after_stage", "between_writes", "after_apply", None]:
        q = start_cleaning(spark, stream_feed(spark, f"{work}/in/*", 1), "sales", f"{work}/out", f"{work}/chk",
                           bucket_bits=8, fail_at=stop)
        try:
            await_all([q], 600)
            break
        except Exception:
            assert stop is not None
    got = read_facts(spark, f"{work}/out").drop("processed_time")
    want = cleaning.clean_sales(spark, small).drop("processed_time")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    gq = read_quarantine(spark, f"{work}/out").drop("processed_time")
    wq = cleaning.quarantine_sales(spark, small).drop("processed_time")
    assert gq.exceptAll(wq).count() == 0 and wq.exceptAll(gq).count() == 0
    audit = spark.read.parquet(f"{work}/out/audit")
    assert audit.count() == audit.select("run_id").distinct().count()


def test_dimension_upkeep_is_independent_of_batches(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = employees.change_rows(spark, root)
    upkeep = DimensionUpkeep(spark, _work("dim"), buckets=4)
    days = [r[0] for r in rows.select(F.to_date("timestamp").alias("d")).distinct().orderBy("d").collect()]
    cut = days[len(days) // 2]
    upkeep(rows.filter(F.to_date("timestamp") >= cut), 0)   # later changes first
    upkeep(rows.filter(F.to_date("timestamp") < cut), 1)
    upkeep(rows.filter(F.to_date("timestamp") < cut), 1)    # a replayed batch changes nothing
    got = upkeep.read()
    want = employees.employee_history(spark, root).select(*DIMENSION_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_refresh_end_to_end(spark, small):
    work = _work("refresh")
    sources = {feed: table_path(small, table) for feed, table in FEEDS.items()}
    tables = RefreshPipeline(spark, sources, work, bucket_bits=8, dimension_buckets=4).run()
    facts = read_facts(spark, f"{work}/clean/sales").drop("processed_time")
    want = cleaning.clean_sales(spark, small).drop("processed_time")
    assert facts.exceptAll(want.select(*facts.columns)).count() == 0 and facts.count() == want.count()
    hourly = spark.read.parquet(tables["hourly_profit"])
    batch = summaries.hourly_profit_summary(spark, small)
    assert hourly.select(*batch.columns).exceptAll(batch).count() == 0
    assert batch.exceptAll(hourly.select(*batch.columns)).count() == 0
    # a second call finds no new messages and publishes nothing twice
    RefreshPipeline(spark, sources, work, bucket_bits=8, dimension_buckets=4).run()
    assert spark.read.parquet(tables["hourly_profit"]).count() == hourly.count()


def test_corrections_in_later_runs_replace_earlier_copies(spark):
    # Made-up runs: sale 1 is corrected to a later day, sale 2 is later refunded, sale 3 is replayed.
    runs = [[sale(1, amount=100, event_time="2025-12-01 10:00:00"), sale(2, amount=200, event_time="2025-12-01 11:00:00"),
             sale(3, amount=300, event_time="2025-12-01 12:00:00")],
            [sale(1, amount=110, event_time="2025-12-02 09:00:00"), sale(3, amount=300, event_time="2025-12-01 12:00:00")],
            [sale(2, amount=-200, event_time="2025-12-01 11:30:00")]]
    work = _work("corrections")
    handler = IncrementalCleaner(spark, "sales", work, bucket_bits=1)
    offset, every = 0, []
    for i, run in enumerate(runs):
        batch = messages(spark, run, start=dt.datetime(2025, 12, 3, i))
        batch = batch.withColumn("offset", F.col("offset") + offset)
        offset += len(run)
        every.append(batch)
        handler(batch, i)
        handler(batch, i)  # a replayed run writes nothing twice
    got = read_facts(spark, work).drop("processed_time")
    assert sorted((r.sales_id, r.sales_amount, str(r.event_date)) for r in got.collect()) == \
        [(1, 110, "2025-12-02"), (3, 300, "2025-12-01")]
    bad = read_quarantine(spark, work).collect()
    assert [(r.sales_id, r.sales_amount, list(r.failed_rules)) for r in bad] == [(2, -200, ["non_positive_amount"])]
    union = every[0].unionByName(every[1]).unionByName(every[2])
    want = cleaning.sales_facts_from(cleaning.kept_sales_from(union)).select(*got.columns)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_watermark_bounded_dedup_state_stays_small(spark, small):
    from ledgerline.streaming.jobs import stream_run_metrics
    m = stream_run_metrics(spark, small)
    last = {r.stream: r for r in m.filter(F.col("state_operator").startswith("dedupe")).collect()
            if r.batch_id == m.filter(F.col("stream") == r.stream).agg(F.max("batch_id")).first()[0]}
    facts = cleaning.clean_sales(spark, small).count()
    assert last["hourly_sales"].state_rows == facts          # every id is kept
    assert last["hourly_sales_bounded_dedup"].state_rows < facts / 10  # old ids are evicted
    assert m.filter((F.col("stream") == "hourly_sales") & (F.col("batch_id") == 0)).first().input_rows == facts


def test_dimension_upkeep_loses_nothing_to_stops(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = employees.change_rows(spark, root)
    upkeep = DimensionUpkeep(spark, _work("dim-stops"), buckets=4)
    early = F.col("offset") % 2 == 0
    upkeep(rows.filter(early), 0)
    for stop in ("after_stage", "between_writes", None):
        upkeep.fail_at = stop
        try:
            upkeep(rows.filter(~early), 1)
        except RuntimeError:
            assert stop is not None
    got = upkeep.read()
    want = employees.employee_history(spark, root).select(*DIMENSION_COLUMNS)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_merging_batch_by_batch_with_stops_equals_the_merge_rule(spark, data_dir, table):
    root = f"{data_dir}/{table}"
    rows = employees.change_rows(spark, root).withColumn("hour", F.date_trunc("hour", "timestamp")).persist()
    hours = [r[0] for r in rows.select("hour").distinct().orderBy("hour").collect()]
    # single hours and backlogs of many; every other batch is stopped once and tried again, or sent twice
    cuts = [0, 1, 2, 3, len(hours) // 4, len(hours) // 2, len(hours) // 2 + 1, len(hours)]
    merge = DimensionMerge(spark, _work("merge"), buckets=2)
    for k, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
        batch = rows.where(F.col("hour").isin(hours[start:end])).drop("hour")
        for stop in ((None,), ("after_stage", None), ("between_writes", None), (None, None))[k % 4]:
            merge.fail_at = stop
            try:
                merge(batch, k)
            except RuntimeError:
                assert stop is not None
    want = employees.employee_history_by_run(spark, root).select(*DIMENSION_COLUMNS)
    got = merge.read()
    assert got.count() and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_messages_without_id_are_quarantined_once_across_runs(spark, tmp_path):
    # Made-up sales without an id; the second run brings the first two again.
    cleaner = IncrementalCleaner(spark, "sales", str(tmp_path), 4)
    cleaner(messages(spark, [sale(None, amount=10), sale(None, amount=20)]), 0)
    cleaner(messages(spark, [sale(None, amount=10), sale(None, amount=20), sale(None, amount=30)]), 1)
    assert sorted(r.offset for r in read_quarantine(spark, str(tmp_path)).collect()) == [0, 1, 2]


def test_streamed_summaries_follow_corrections_while_the_window_is_open(spark, tmp_path):
    # Made-up sales: the second run corrects sale 1 and refunds sale 2; sale 4 closes their window.
    regions = spark.createDataFrame([(1, "Aleppo")], "region_id int, city string")
    cleaner = IncrementalCleaner(spark, "sales", f"{tmp_path}/clean", 4)
    runs = [[sale(1, amount=100, quantity=3), sale(2, amount=50), sale(3, amount=7)],
            [sale(1, amount=110, quantity=2, event_time="2025-12-01 10:01:30"), sale(2, amount=-50, event_time="2025-12-01 10:01:30"),
             sale(4, event_time="2025-12-01 20:00:00")]]
    for i, run in enumerate(runs):
        cleaner(messages(spark, run, start=T0 + dt.timedelta(hours=i)), i)
        sales = spark.readStream.schema(accepted_schema(spark, "sales")).parquet(f"{tmp_path}/clean/accepted")
        expenses = spark.readStream.schema(accepted_schema(spark, "expenses")).parquet(f"{tmp_path}/clean/accepted").filter("false")
        await_all([start_append(hourly_sales_stream(sales, regions, dedupe="none"), f"{tmp_path}/sales", f"{tmp_path}/chk-sales"),
                   start_append(profit_stream(sales, expenses, regions), f"{tmp_path}/profit", f"{tmp_path}/chk-profit")], 600)
    rows = spark.read.parquet(f"{tmp_path}/sales").collect()
    assert [(r.total_orders, r.total_units_sold, r.total_revenue, r.aov, r.avg_uts_per_order) for r in rows] == [(2, 3, 117, 58.5, 1.5)]
    assert [r.total_revenue for r in spark.read.parquet(f"{tmp_path}/profit").collect()] == [117]


def test_a_correction_and_a_refund_leave_streamed_revenue_right(spark, tmp_path):
    # Made-up sales: the second run corrects sale 1 and refunds sale 2.
    cleaner = IncrementalCleaner(spark, "sales", str(tmp_path), 4, None)
    cleaner(messages(spark, [sale(1, amount=100), sale(2, amount=50), sale(3, amount=7)]), 0)
    later = [sale(1, amount=110, event_time="2025-12-01 10:01:30"), sale(2, amount=-50, event_time="2025-12-01 10:01:30")]
    cleaner(messages(spark, later, start=T0 + dt.timedelta(hours=1)), 1)
    total = lambda df: df.agg(F.sum("sales_amount")).first()[0]
    accepted = spark.read.schema(accepted_schema(spark, "sales")).parquet(f"{tmp_path}/accepted")
    assert total(accepted) == total(read_facts(spark, str(tmp_path), "sales")) == 117
