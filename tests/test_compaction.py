"""Merged files and rebuilt dates: what readers see before, during and after."""

import datetime as dt

import pytest
from helpers import messages, sale

from ledgerline.plans import cleaning
from ledgerline.streaming import backfill, compaction
from ledgerline.streaming.backfill import reprocess_dates
from ledgerline.streaming.cleaning import IncrementalCleaner, read_facts, stored_facts
from ledgerline.streaming.compaction import compact_sales, date_files, merge_small_files

# Made-up runs: sales of two days in each; the last run corrects sale 1 and refunds sale 12.
RUNS = [[sale(10 * r + i, amount=100 * i, event_time=f"2025-12-0{1 + i % 2} 1{r}:00:00") for i in range(1, 5)] for r in range(3)]
LAST = [sale(1, amount=7, event_time="2025-12-02 20:00:00"), sale(12, amount=-200, event_time="2025-12-01 20:00:00"), sale(99, amount=5, event_time="2025-12-01 21:00:00")]


def batches(spark):
    runs = [messages(spark, run, start=dt.datetime(2025, 12, 3, i)) for i, run in enumerate([*RUNS, LAST])]
    return [run.withColumn("offset", run["offset"] + 100 * i) for i, run in enumerate(runs)]


def rows(facts):
    return sorted((r.sales_id, r.sales_amount, str(r.event_date)) for r in facts.collect())


def expected(runs):
    union = runs[0]
    for run in runs[1:]:
        union = union.unionByName(run)
    return rows(cleaning.sales_facts_from(cleaning.kept_sales_from(union)))


def failing(*_):
    raise RuntimeError("stop")


def test_merged_files_hold_the_same_facts_and_can_be_corrected(spark, tmp_path, monkeypatch):
    work, runs = str(tmp_path), batches(spark)
    clean = IncrementalCleaner(spark, "sales", work, bucket_bits=4)
    for i in range(3):
        clean(runs[i], i)
    before, wanted = read_facts(spark, work), expected(runs[:3])

    with monkeypatch.context() as stopped:
        stopped.setattr(compaction, "publish", failing)
        with pytest.raises(RuntimeError, match="stop"):
            merge_small_files(spark, work)
    assert rows(read_facts(spark, work)) == wanted

    report = {str(r.event_date): (r.sales, r.revenue, r.files_before, r.files_after) for r in compact_sales(spark, work).collect()}
    assert report == {"2025-12-01": (6, 1800, 3, 1), "2025-12-02": (6, 1200, 3, 1)}
    assert rows(before) == rows(read_facts(spark, work)) == wanted  # also for a reader that began before
    files = stored_facts(spark, work).inputFiles()
    merge_small_files(spark, work)
    assert sorted(stored_facts(spark, work).inputFiles()) == sorted(files)

    clean.fail_at = "after_stage"
    with pytest.raises(RuntimeError):
        clean(runs[3], 3)
    with pytest.raises(RuntimeError, match="00000003"):
        merge_small_files(spark, work)
    clean(runs[3], 3)
    assert rows(read_facts(spark, work)) == expected(runs)
    merge_small_files(spark, work)
    assert rows(read_facts(spark, work)) == expected(runs)
    assert {r.files for r in date_files(stored_facts(spark, work)).collect()} == {1}


def test_large_dates_get_several_files(spark, tmp_path):
    work = str(tmp_path)
    for i in range(2):
        sales = [sale(1000 * i + n, amount=n * n + 1, event_time="2025-12-01 10:00:00") for n in range(1000)]
        IncrementalCleaner(spark, "sales", work)(messages(spark, sales), i)
    target = date_files(stored_facts(spark, work)).first().bytes / 4 / 2**20
    merge_small_files(spark, work, target_mb=target)
    after = date_files(stored_facts(spark, work)).first()
    assert after.files > 1 and after.bytes / after.files >= target * 2**20 / 2


def test_a_stopped_rebuild_is_finished_by_the_next_call(spark, tmp_path, monkeypatch):
    work, runs = str(tmp_path), batches(spark)
    clean = IncrementalCleaner(spark, "sales", work, bucket_bits=4)
    for i in range(3):
        clean(runs[i], i)
    merge_small_files(spark, work)
    feed = runs[0].unionByName(runs[1]).unionByName(runs[2])
    days = dt.date(2025, 12, 1), dt.date(2025, 12, 1)
    with monkeypatch.context() as stopped:
        stopped.setattr(backfill.editions, "publish", failing)
        with pytest.raises(RuntimeError, match="stop"):
            reprocess_dates(spark, feed, work, *days, bucket_bits=4)
    assert rows(read_facts(spark, work)) == expected(runs[:3])
    for _ in range(2):
        reprocess_dates(spark, feed, work, *days, bucket_bits=4)
        assert rows(read_facts(spark, work)) == expected(runs[:3])
    clean(runs[3], 3)
    assert rows(read_facts(spark, work)) == expected(runs)


def test_a_rebuild_writes_one_index_file_for_each_range_of_ids(spark, tmp_path):
    setting, day = "spark.sql.adaptive.coalescePartitions.enabled", dt.date(2025, 12, 1)  # merges parts as small as these
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        feed = messages(spark, [sale(i, event_time="2025-12-01 10:00:00") for i in range(160)])
        reprocess_dates(spark, feed, str(tmp_path), day, day, bucket_bits=4)
    finally:
        spark.conf.set(setting, before)
    files = list(tmp_path.glob("_staging/*/index/id_bucket=*/*.parquet"))
    assert len(files) == len({f.parent for f in files}) == 10
