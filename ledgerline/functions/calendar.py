"""Calendar columns: event date, weekday name, week of month, week starts, trading flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp (the session runs in UTC)."""
    return F.to_date(ts)


def day_name(d: Column) -> Column:
    """Full English weekday name."""
    return F.date_format(d, "EEEE")


def week_of_month(d: Column) -> Column:
    """Week of month, 1 to 6: weeks start on Monday and week 1 holds the 1st."""
    first_weekday = F.weekday(F.trunc(d, "month"))  # Monday = 0
    return (F.floor((F.dayofmonth(d) - 1 + first_weekday) / 7) + 1).cast("int")


def week_of_month_legacy(d: Column) -> Column:
    """Earlier rule kept for comparison: ISO week of the date minus the ISO week of
    two days before the 1st of its month, plus 1. Off by one for months starting on
    Monday or Tuesday and negative across an ISO year boundary."""
    return (F.weekofyear(d) - F.weekofyear(F.date_sub(d, F.dayofmonth(d) + 1)) + 1).cast("int")


def week_start(d: Column) -> Column:
    """Monday on or before the date."""
    return F.date_sub(d, F.weekday(d))


def previous_week_start(d: Column) -> Column:
    """Monday of the week before the date's week."""
    return F.date_sub(week_start(d), 7)


def day_start(d: Column) -> Column:
    """Midnight UTC of a date, as a timestamp."""
    return F.to_timestamp(d)


def hour_start(ts: Column) -> Column:
    """Start of the UTC clock hour holding the timestamp."""
    return F.date_trunc("hour", ts)


def with_calendar(df, ts_col: str = "event_time"):
    """Add event_date, day and week_of_month; all null when the timestamp is null."""
    d = event_date(F.col(ts_col))
    return (df.withColumn("event_date", d)
              .withColumn("day", day_name(F.col("event_date")))
              .withColumn("week_of_month", week_of_month(F.col("event_date"))))


# Trading-calendar rules used to weigh volume by hour and day.
DAYTIME_HOURS = (9, 17)          # inclusive
SALARY_PERIOD_DAYS = (1, 5)      # inclusive
PAYROLL_DAY = 30
# hour weight: 1.0 for 10-15, 0.8 for 9, 16 and 17, 0.9 for 18-21, otherwise 0.2
HOUR_WEIGHTS = [((10, 15), 1.0), ((9, 9), 0.8), ((16, 17), 0.8), ((18, 21), 0.9)]
OTHER_HOUR_WEIGHT = 0.2
WEEKEND_SALES_FACTOR = 1.3
SALARY_PERIOD_SALES_FACTOR = 1.4
NIGHT_EXPENSE_FACTOR = 0.5
WEEKEND_EXPENSE_FACTOR = 0.9


def is_daytime(ts: Column) -> Column:
    return F.hour(ts).between(*DAYTIME_HOURS)


def is_weekend(ts: Column) -> Column:
    return F.weekday(ts) >= 5


def is_salary_period(ts: Column) -> Column:
    return F.dayofmonth(ts).between(*SALARY_PERIOD_DAYS)


def is_payroll_day(ts: Column) -> Column:
    return F.dayofmonth(ts) == PAYROLL_DAY


def hour_weight(ts: Column) -> Column:
    h = F.hour(ts)
    out = None
    for (lo, hi), w in HOUR_WEIGHTS:
        cond = h.between(lo, hi)
        out = F.when(cond, F.lit(w)) if out is None else out.when(cond, F.lit(w))
    return out.otherwise(F.lit(OTHER_HOUR_WEIGHT))


def sales_weight(ts: Column) -> Column:
    return (hour_weight(ts)
            * F.when(is_weekend(ts), F.lit(WEEKEND_SALES_FACTOR)).otherwise(F.lit(1.0))
            * F.when(is_salary_period(ts), F.lit(SALARY_PERIOD_SALES_FACTOR)).otherwise(F.lit(1.0)))


def expense_weight(ts: Column) -> Column:
    return (F.when(is_daytime(ts), F.lit(1.0)).otherwise(F.lit(NIGHT_EXPENSE_FACTOR))
            * F.when(is_weekend(ts), F.lit(WEEKEND_EXPENSE_FACTOR)).otherwise(F.lit(1.0)))


# Seasonal weights (demand, logistics) by inclusive month/day range, ignoring the year.
SEASONS = [
    ((10, 15), (11, 15), 2.5, 2.2),
    ((12, 26), (1, 5), 2.2, 1.9),
    ((1, 23), (1, 26), 1.8, 1.0),
    ((3, 10), (3, 15), 1.6, 1.0),
    ((8, 13), (8, 15), 2.0, 1.6),
    ((9, 20), (10, 10), 2.3, 2.0),
]
OFF_SEASON = (1.0, 1.0)


def _in_season(md: Column, start, end) -> Column:
    lo, hi = start[0] * 100 + start[1], end[0] * 100 + end[1]
    if lo <= hi:
        return md.between(lo, hi)
    return (md >= lo) | (md <= hi)  # range wraps over the new year


def season_weight(d: Column, which: str) -> Column:
    """Demand (``which='demand'``) or logistics weight of a date; first matching range wins."""
    md = F.month(d) * 100 + F.dayofmonth(d)
    idx = 2 if which == "demand" else 3
    out = None
    for s in SEASONS:
        cond = _in_season(md, s[0], s[1])
        out = F.when(cond, F.lit(s[idx])) if out is None else out.when(cond, F.lit(s[idx]))
    return out.otherwise(F.lit(OFF_SEASON[0 if which == "demand" else 1]))


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds (number or numeric text) to a whole-second timestamp."""
    return F.timestamp_seconds(F.floor(ms.cast("decimal(20,0)") / 1000).cast("long"))
