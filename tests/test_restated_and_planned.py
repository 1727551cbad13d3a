"""Restated profit, planning queries and payload fields against plain Python, and product profit against SQL."""

import datetime as dt
from collections import defaultdict

import duckdb
import pytest
from brute import load
from pyspark.sql import functions as F

from ledgerline.operators.known import known_by_month
from ledgerline.plans import closing, planning, summaries
from ledgerline.plans.cleaning import sales_facts
from ledgerline.plans.duckdb_sql import PRODUCT_PROFIT_SQL


def test_copies_in_force_at_each_month_end(spark):
    # id 1 is corrected a month later, id 2 comes late, a replayed older copy changes nothing
    rows = [(1, 10, "2025-11-05", "2025-11-05", 0), (1, 12, "2025-11-06", "2025-12-01", 1), (1, 10, "2025-11-05", "2026-01-02", 2),
            (2, 7, "2025-11-30", "2025-12-03", 3), (None, 5, "2025-11-30", "2025-12-03", 4)]
    parsed = spark.createDataFrame(rows, "id long, amount long, event_time string, timestamp string, offset long").selectExpr(
        "id", "amount", "to_timestamp(event_time) as event_time", "to_timestamp(timestamp) as timestamp", "offset", "0 as partition")
    got = {tuple(r) for r in known_by_month(parsed, "id").selectExpr(
        "id", "amount", "string(known_from)", "string(known_until)", "string(first_seen)").collect()}
    assert got == {(1, 10, "2025-11-01", "2025-12-01", "2025-11-01"), (1, 12, "2025-12-01", "2026-01-01", "2025-11-01"),
                   (1, 12, "2026-01-01", None, "2025-11-01"), (2, 7, "2025-12-01", None, "2025-12-01")}


def test_restated_rows_turn_the_published_table_into_the_full_one(spark, odd):
    key = lambda r: (r.window_start, r.city)
    totals = lambda r: (r.total_revenue, r.total_expenses, r.profit, r.profit_margin)
    published = {key(r): totals(r) for r in summaries.hourly_profit_by_run(spark, odd).collect()}
    full = {key(r): totals(r) for r in summaries.hourly_profit_summary(spark, odd).collect()}
    changes = closing.profit_restatement(spark, odd).collect()
    for r in changes:
        assert (r.published_revenue, r.published_expenses) == published.get(key(r), (None, None))[:2]
        assert totals(r) != published.get(key(r))
        published[key(r)] = totals(r)
    assert changes and published == full


def test_forecast_beats_repeating_last_week_and_ignores_later_sales(spark, small, odd):
    day = lambda n: planning.FORECAST_FROM + dt.timedelta(days=n)
    for root in (small, odd):
        sold = sales_facts(spark, root).where("event_date is not null").groupBy("region_id", "event_date").agg(F.sum("sales_amount").alias("revenue")).persist()
        daily = {(r.region_id, r.event_date): r.revenue for r in sold.collect()}
        rows = planning.revenue_forecast(spark, root).collect()
        regions = {region for region, date in daily if date <= day(0)}
        assert {(r.region_id, r.forecast_date) for r in rows} == {(region, day(n)) for region in regions for n in range(1, 8)}
        assert all(r.expected_revenue >= 0 and r.actual_revenue == daily.get((r.region_id, r.forecast_date), 0) for r in rows)
        repeated = sum(abs(daily.get((r.region_id, r.forecast_date - dt.timedelta(days=7)), 0) - r.actual_revenue) for r in rows)
        assert sum(abs(r.expected_revenue - r.actual_revenue) for r in rows) < repeated
        changed = sold.withColumn("revenue", F.when(F.col("event_date") > day(0), F.col("revenue") * 9 + 5).otherwise(F.col("revenue")))
        again = {(r.region_id, r.forecast_date): r.expected_revenue for r in planning.forecast_revenue(changed, day(0)).collect()}
        assert again == pytest.approx({(r.region_id, r.forecast_date): r.expected_revenue for r in rows})


def test_forecast_without_recent_sales_is_zero(spark):
    daily = spark.createDataFrame([(1, dt.date(2025, 1, 1), 100)], "region_id int, event_date date, revenue long")
    rows = planning.forecast_revenue(daily, dt.date(2026, 1, 11)).collect()
    assert len(rows) == 7 and all(r.expected_revenue == 0 for r in rows)


def test_watermark_tradeoff_matches_replayed_runs(spark, odd):
    hour = dt.timedelta(hours=1)
    start = lambda t: t.replace(minute=0, second=0, microsecond=0)
    runs = defaultdict(list)
    for r in sales_facts(spark, odd).where("event_time is not null").select("timestamp", "event_time", "sales_amount").collect():
        runs[start(r.timestamp)].append((r.event_time, r.sales_amount))
    got = {r.delay_hours: r for r in planning.watermark_tradeoff(spark, odd).collect()}
    assert sorted(got) == list(planning.DELAYS)
    for delay in planning.DELAYS:
        highest, waiting, waits, dropped = None, set(), [], []
        for run in sorted(runs):
            mark = highest and highest - delay * hour
            dropped += [amount for t, amount in runs[run] if mark and t < mark]
            waiting |= {start(t) + hour for t, _ in runs[run] if not (mark and t < mark)}
            highest = max([t for t, _ in runs[run]] + ([highest] if highest else []))
            ended = {end for end in waiting if end <= highest - delay * hour}
            waits += [(run + hour - end) / hour for end in ended]
            waiting -= ended
        r = got[delay]
        assert (r.dropped_sales, r.dropped_revenue, r.published_windows, r.open_windows) == (len(dropped), sum(dropped), len(waits), len(waiting))
        assert r.mean_wait_hours == (pytest.approx(sum(waits) / len(waits)) if waits else None)
    late = summaries.late_sales_excluded(spark, odd).agg(F.count("*"), F.sum("sales_amount")).first()
    assert (got[2].dropped_sales, got[2].dropped_revenue) == (late[0], late[1] or 0)


def test_product_profit_matches_sql(spark, odd):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("sales_messages", "expense_messages", "product_catalog"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    want = {row[:2]: row[2:] for row in con.execute(PRODUCT_PROFIT_SQL).fetchall()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in planning.product_profit(spark, odd).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        assert got[key][:3] == row[:3] and got[key][3:] == pytest.approx(row[3:])
