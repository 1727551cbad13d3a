import datetime as dt
import hashlib
from fractions import Fraction

from pyspark.sql import functions as F

from ledgerline.functions.calendar import (day_name, expense_weight, hour_weight, is_payroll_day, previous_week_start,
                                           sales_weight, season_weight, week_of_month, week_of_month_legacy)
from ledgerline.functions.keys import surrogate_key
from ledgerline.functions.labels import expense_category, normalize_label, regional_multiplier_text, salary_band
from ledgerline.functions.money import profit, profit_margin, scale_truncate


def test_profit(spark):
    df = spark.createDataFrame([(2000, 1000), (1000, 1500)], "r bigint, e bigint")
    assert [r[0] for r in df.select(profit(F.col("r"), F.col("e"))).collect()] == [1000, -500]


def test_profit_margin_cases(spark):
    df = spark.createDataFrame([(2000, 1000), (1000, -500), (0, -500)], "r bigint, p bigint")
    assert [r[0] for r in df.select(profit_margin(F.col("r"), F.col("p"))).collect()] == [50.0, -50.0, 0.0]


def half_away(r, p):
    q = Fraction(100 * p, r)
    sign = -1 if q < 0 else 1
    cents = (abs(q) * 100 + Fraction(1, 2)).__floor__()
    return sign * cents / 100


def test_profit_margin_is_exact_at_halves(spark):
    pairs = [(r, p) for r in (1, 3, 7, 8, 200, 1600, 99999) for p in range(-40, 41)] + [(2000, 201), (20000, 201)]
    df = spark.createDataFrame(pairs, "r bigint, p bigint")
    got = [r[0] for r in df.select(profit_margin(F.col("r"), F.col("p"))).collect()]
    assert got == [float(half_away(r, p)) for r, p in pairs]


def test_calendar_known_dates(spark):
    df = spark.createDataFrame([(dt.date(2026, 5, 10),), (dt.date(2026, 6, 9),), (dt.date(2024, 1, 15),),
                                (dt.date(2024, 12, 30),)], "d date")
    rows = df.select(week_of_month(F.col("d")), week_of_month_legacy(F.col("d")), day_name(F.col("d")),
                     previous_week_start(F.col("d"))).collect()
    assert [r[0] for r in rows] == [2, 2, 3, 6]
    assert [r[1] for r in rows][1:] == [3, -48, -46]
    assert rows[1][2] == "Tuesday"
    assert rows[1][3] == dt.date(2026, 6, 1)


def test_trading_weights(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 12, 6, 9, 0),), (dt.datetime(2025, 12, 2, 3, 0),),
                                (dt.datetime(2025, 11, 30, 19, 0),)], "t timestamp")
    rows = df.select(hour_weight(F.col("t")), sales_weight(F.col("t")), expense_weight(F.col("t")),
                     is_payroll_day(F.col("t"))).collect()
    assert rows[0][0] == 0.8 and abs(rows[0][1] - 0.8 * 1.3) < 1e-12 and rows[0][2] == 0.9
    assert rows[1][0] == 0.2 and abs(rows[1][1] - 0.2 * 1.4) < 1e-12 and rows[1][2] == 0.5
    assert rows[2][0] == 0.9 and rows[2][3] is True


def test_season_weights(spark):
    df = spark.createDataFrame([(dt.date(2025, 10, 15),), (dt.date(2026, 1, 1),), (dt.date(2026, 1, 6),),
                                (dt.date(2025, 9, 20),), (dt.date(2025, 10, 12),)], "d date")
    rows = df.select(season_weight(F.col("d"), "demand"), season_weight(F.col("d"), "logistics")).collect()
    assert [tuple(r) for r in rows] == [(2.5, 2.2), (2.2, 1.9), (1.0, 1.0), (2.3, 2.0), (1.0, 1.0)]


def test_labels_and_bands(spark):
    df = spark.createDataFrame([(" customer  support ", "Senior Account Executive", 2, 100),
                                ("bonus", "Sales Team Lead", 1, 999), (None, None, None, 50)],
                               "t string, role string, region int, amount bigint")
    rows = df.select(normalize_label(F.col("t")).alias("n"), salary_band(F.col("role"), "min"),
                     salary_band(F.col("role"), "max"),
                     scale_truncate(F.col("amount"), regional_multiplier_text(F.col("region")))).collect()
    assert [r[0] for r in rows] == ["Customer  Support", "Bonus", None]
    assert [(r[1], r[2]) for r in rows] == [(110000, 160000), (110000, 160000), (60000, 100000)]
    assert [r[3] for r in rows] == [115, 849, 50]
    cats = df.select(expense_category(normalize_label(F.col("t")))).collect()
    assert [r[0] for r in cats] == ["Customer  Support", "Commission", None]


def test_surrogate_key(spark):
    df = spark.createDataFrame([(1001, dt.datetime(2025, 11, 24, 9, 0, 0, 33100), "U"),
                                (7, dt.datetime(2025, 11, 24, 9, 0, 0), "I")], "id bigint, t timestamp, op string")
    got = [r[0] for r in df.select(surrogate_key(F.col("id"), F.col("t"), F.col("op"))).collect()]
    want = [hashlib.sha256(b"1001||2025-11-24 09:00:00.0331||U").hexdigest(),
            hashlib.sha256(b"7||2025-11-24 09:00:00||I").hexdigest()]
    assert got == want


def test_run_parameter_casts(spark):
    from ledgerline.functions.calendar import epoch_ms_to_timestamp
    from ledgerline.functions.keys import id_from_text
    df = spark.createDataFrame([("1764547200999", " 42 "), ("0", "x1")], "ms string, rid string")
    rows = df.select(epoch_ms_to_timestamp(F.col("ms")), id_from_text(F.col("rid"))).collect()
    assert rows[0][0] == dt.datetime(2025, 12, 1, 0, 0, 0) and rows[0][1] == 42
    assert rows[1][0] == dt.datetime(1970, 1, 1) and rows[1][1] is None


def test_preview_is_repeatable(spark):
    from ledgerline.operators.preview import preview
    df = spark.range(100).repartition(7)
    assert [r.id for r in preview(df, 5, "id").collect()] == [0, 1, 2, 3, 4]
