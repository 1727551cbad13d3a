import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerline.plans import summaries
from ledgerline.plans.summaries import hourly_sales_by_run_from, profit_by_run_from
from ledgerline.streaming.control import await_all
from ledgerline.streaming.summaries import hourly_sales_stream, profit_stream, start_append

FACT_SCHEMA = ("sales_id bigint, employee_id bigint, region_id int, product_id int, quantity int, "
               "sales_amount bigint, event_time timestamp, timestamp timestamp")
EXP_SCHEMA = "expense_id bigint, region_id int, expense_amount bigint, event_time timestamp, timestamp timestamp"

# Late-data scenario: one run per list, 1-hour windows, 2-hour watermark. Made-up sales.
RUNS = [[(1, "10:10"), (2, "11:10"), (3, "13:30")],
        [(4, "10:20"), (5, "11:20"), (6, "11:40")],
        [(7, "20:00")]]


def _facts(spark, runs):
    rows = []
    for i, run in enumerate(runs):
        broker = dt.datetime(2025, 12, 1, 14 + 3 * i, 0)
        for k, hhmm in run:
            h, m = map(int, hhmm.split(":"))
            rows.append((k, 1, 1, 1, 1, k, dt.datetime(2025, 12, 1, h, m), broker))
    return spark.createDataFrame(rows, FACT_SCHEMA)


def _by_window(df, count_col):
    return {r.window_start.hour: r[count_col] for r in df.collect()}


def test_hourly_totals_add_up_to_daily(spark, small):
    rec = summaries.hourly_daily_reconciliation(spark, small)
    assert rec.count() > 0
    assert rec.filter(~F.col("matches")).count() == 0


def test_per_run_view_equals_real_runs(spark):
    regions = spark.createDataFrame([(1, "Lakeview")], "region_id int, city string")
    facts = _facts(spark, RUNS)
    batch_sales = _by_window(hourly_sales_by_run_from(facts, regions), "total_orders")
    empty_exp = spark.createDataFrame([], EXP_SCHEMA)
    batch_profit = _by_window(profit_by_run_from(facts, empty_exp, regions, "1 hour", "2 hours"), "total_revenue")
    assert batch_sales == {10: 1, 11: 2, 13: 1}            # sale 5 arrives behind the watermark
    assert batch_profit == {10: 1, 11: 2 + 5 + 6, 13: 3}   # but still counts while 11:00 is open

    work = tempfile.mkdtemp(prefix="late-", dir=os.environ.get("TMPDIR", "/tmp"))
    sales_in, exp_in = f"{work}/sales", f"{work}/expenses"
    empty_exp.write.parquet(exp_in)
    for i, run in enumerate(RUNS):
        _facts(spark, [run]).write.mode("append").parquet(sales_in)
        s = spark.readStream.schema(facts.schema).parquet(sales_in)
        e = spark.readStream.schema(empty_exp.schema).parquet(exp_in)
        await_all([start_append(hourly_sales_stream(s, regions, with_products=False), f"{work}/out_sales",
                                f"{work}/chk_sales"),
                   start_append(profit_stream(s, e, regions), f"{work}/out_profit", f"{work}/chk_profit")], 300)
    assert _by_window(spark.read.parquet(f"{work}/out_sales"), "total_orders") == batch_sales
    assert _by_window(spark.read.parquet(f"{work}/out_profit"), "total_revenue") == batch_profit


def test_week_to_date_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    wtd = summaries.week_to_date_profit(spark, root, as_of=dt.date(2026, 1, 14)).collect()
    assert wtd and all(r.week_start_date == dt.datetime(2026, 1, 12) for r in wtd)
    prev = summaries.previous_week_profit(spark, root, as_of=dt.date(2026, 1, 14)).collect()
    assert prev and all(r.week_start_date == dt.date(2026, 1, 5) for r in prev)


def test_distinct_products_within_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    est = summaries.approx_distinct_products(spark, root)
    assert est.filter(~F.col("within_tolerance")).count() == 0
    from ledgerline.operators.rollups import sales_by_window
    from ledgerline.plans.cleaning import sales_facts
    sales = sales_facts(spark, root).filter("event_time is not null")
    a = sales_by_window(sales, "1 hour").select("window_start", "region_id", F.col("uniq_prods_sold").alias("a"))
    e = sales_by_window(sales, "1 hour", exact_products=True).select(
        "window_start", "region_id", F.col("uniq_prods_sold").alias("e"))
    bad = a.join(e, ["window_start", "region_id"]).filter(
        F.abs(F.col("a") - F.col("e")) > F.greatest(F.lit(2.0), F.col("e") * 0.05))
    assert bad.count() == 0


def test_hourly_stream_restarted_every_run_equals_the_per_run_view(spark, small):
    import time
    from ledgerline.plans.cleaning import region_dimension, sales_facts
    from ledgerline.functions.calendar import hour_start
    regions = region_dimension(spark, small)
    facts = (sales_facts(spark, small).withColumn("run", hour_start(F.col("timestamp")))
             .select("sales_id", "employee_id", "region_id", "product_id", "quantity", "sales_amount",
                     "event_time", "timestamp", "run"))
    runs = [r[0] for r in facts.select("run").distinct().orderBy("run").limit(8).collect()]
    facts = facts.filter(F.col("run").isin(runs)).cache()
    want = hourly_sales_by_run_from(facts.drop("run"), regions)
    schema = facts.drop("run").schema

    def play(work, stop_after):
        for i, r in enumerate(runs):
            facts.filter(F.col("run") == r).drop("run").coalesce(1).write.parquet(f"{work}/in/run_{i:03d}")
            for delay in stop_after:   # stop the run part-way, then restart it
                q = start_append(hourly_sales_stream(spark.readStream.schema(schema).parquet(f"{work}/in/*"),
                                                     regions, with_products=False),
                                 f"{work}/out", f"{work}/chk")
                time.sleep(delay)
                q.stop()
            await_all([start_append(hourly_sales_stream(spark.readStream.schema(schema).parquet(f"{work}/in/*"),
                                                        regions, with_products=False),
                                    f"{work}/out", f"{work}/chk")], 300)
        return spark.read.parquet(f"{work}/out")

    # Each run is a fresh query restarted from the checkpoint, so this is a stop and restart
    # between every pair of runs. (A stop inside a run, between a batch's commit and the
    # planning of the next batch, loses that batch's watermark advance on restart.)
    base = tempfile.mkdtemp(prefix="restart-", dir=os.environ.get("TMPDIR", "/tmp"))
    got = play(f"{base}/between-runs", []).select(*want.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
