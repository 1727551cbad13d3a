"""Type-2 employee dimension from the append-only change log.

Two ways to apply changes:

* ``full_history``: every change counts. Per key, changes are ordered by event time
  (then offset); each insert or update opens a version, and the key's next change of
  any kind closes it. The result does not depend on how the log was batched, so late
  changes and replays need no special case.
* ``history_by_run``: the batch-at-a-time merge rule. While the dimension is empty a
  batch contributes each key's earliest insert; later batches contribute each key's
  latest change, which expires the key's current rows (update, delete) and/or adds
  a new current row (insert, update).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.keys import surrogate_key
from ledgerline.operators.dedup import earliest_first, latest_first, one_per_key
from ledgerline.operators.sequence import with_next

ATTRIBUTES = ["employee_name", "role", "department", "region_id", "joining_date", "salary"]
DIMENSION_COLUMNS = ["surrogate_key", "employee_id"] + ATTRIBUTES + ["start_date", "end_date", "is_curr", "is_del"]
OPERATIONS = ("I", "U", "D")


def usable_changes(changes: DataFrame) -> DataFrame:
    """Changes with an id, an event time and a known operation; a change sent more than
    once (same id, event time and operation) counts once, from its lowest offset."""
    ok = changes.filter(F.col("employee_id").isNotNull() & F.col("event_time").isNotNull()
                        & F.col("operation").isin(*OPERATIONS))
    return one_per_key(ok, ["employee_id", "event_time", "operation"],
                       F.struct(F.col("offset"), F.col("partition")), pick="min")


def _version(c: DataFrame, end_time: Column, end_op: Column) -> DataFrame:
    return c.select(
        surrogate_key(F.col("employee_id"), F.col("event_time"), F.col("operation")).alias("surrogate_key"),
        "employee_id",
        *[F.col("after_" + a).alias(a) for a in ATTRIBUTES],
        F.to_date("event_time").alias("start_date"),
        F.to_date(end_time).alias("end_date"),
        end_time.isNull().alias("is_curr"),
        F.coalesce(end_op == "D", F.lit(False)).alias("is_del"),
    )


def full_history(changes: DataFrame) -> DataFrame:
    """One row per version; independent of batch boundaries. ``changes`` from ``usable_changes``."""
    nxt = with_next(changes, ["employee_id"], ["event_time", "offset"], F.to_date("event_time"),
                    ["event_time", "operation"])
    opens = nxt.filter(F.col("operation").isin("I", "U"))
    return _version(opens, F.col("next_event_time"), F.col("next_operation"))


def history_by_run(changes: DataFrame, batch_col: str = "batch") -> DataFrame:
    """Dimension after applying each batch in order by the merge rule.

    The outcome is computed in closed form: each key contributes at most one effective
    change per batch, so ordering a key's effective changes stays small.
    """
    return _versions_by_run(_first_inserts_then_latest(changes, batch_col), batch_col)


def merge_changes(stored: DataFrame, changes: DataFrame, batch_col: str = "batch") -> DataFrame:
    """A dimension that isn't empty after the next batches by the merge rule: each key's current rows are
    expired by its first update or delete, and inserts and updates add their rows, all in one step.

    ``changes`` are new ones from ``usable_changes``, of one batch or of several that follow each other.
    """
    latest = _latest_per_run(changes, batch_col)
    end = F.min_by(F.struct("event_time", "operation"), batch_col)
    ends = latest.where(F.col("operation").isin("U", "D")).groupBy("employee_id").agg(end.alias("_end"))
    ended = F.col("is_curr") & F.col("_end").isNotNull()
    kept = stored.join(ends, "employee_id", "left").withColumns({
        "end_date": F.when(ended, F.to_date("_end.event_time")).otherwise(F.col("end_date")),
        "is_del": F.when(ended, F.col("_end.operation") == "D").otherwise(F.col("is_del")),
        "is_curr": F.col("is_curr") & ~ended})
    return kept.select(*DIMENSION_COLUMNS).unionByName(_versions_by_run(latest, batch_col))


def _latest_per_run(changes: DataFrame, batch_col: str) -> DataFrame:
    return one_per_key(changes, ["employee_id", batch_col], latest_first("event_time", ("offset", "partition")), pick="max")


def _first_inserts_then_latest(changes: DataFrame, batch_col: str) -> DataFrame:
    """What counts for an empty dimension: the earliest inserts of the first batch that has any, then each key's latest changes."""
    first_batch = changes.filter(F.col("operation") == "I").agg(F.min(batch_col)).scalar()
    boot = one_per_key(changes.filter((F.col(batch_col) == first_batch) & (F.col("operation") == "I")),
                       ["employee_id"], earliest_first("event_time", ("offset", "partition")), pick="min")
    return boot.unionByName(_latest_per_run(changes.filter(F.col(batch_col) > first_batch), batch_col))


def _versions_by_run(effective: DataFrame, batch_col: str) -> DataFrame:
    following = Window.partitionBy("employee_id").orderBy(batch_col).rowsBetween(1, Window.unboundedFollowing)
    expiring = F.when(F.col("operation").isin("U", "D"), F.struct(F.col("event_time"), F.col("operation")))
    marked = effective.withColumn("_end", F.first(expiring, ignorenulls=True).over(following))
    opens = marked.filter(F.col("operation").isin("I", "U"))
    return _version(opens, F.col("_end.event_time"), F.col("_end.operation"))


def valid_on(dim: DataFrame, day: Column) -> DataFrame:
    """Versions in force on a date: start_date <= day < end_date (open end counts)."""
    return dim.filter((F.col("start_date") <= day) & (F.col("end_date").isNull() | (day < F.col("end_date"))))


def current(dim: DataFrame, department: str | None = None) -> DataFrame:
    """Active employees (current, not deleted), optionally one department ignoring case."""
    out = dim.filter(F.col("is_curr") & ~F.col("is_del"))
    if department is not None:
        out = out.filter(F.lower(F.trim(F.col("department"))) == department.strip().lower())
    return out


def employment(dim: DataFrame) -> DataFrame:
    """One row per employee: ``hired`` is the first start date, ``gaps`` the spans without a version in force
    after it, each from an exit to the next start (null: never back).

    Starts and ends are counted per day first, so an employee has at most one row a day to put in order.
    """
    starts = dim.select("employee_id", F.col("start_date").alias("day"), F.lit(1).alias("change"))
    ends = dim.where("end_date is not null").select("employee_id", F.col("end_date").alias("day"), F.lit(-1).alias("change"))
    days = starts.unionByName(ends).groupBy("employee_id", "day").agg(F.sum("change").alias("change"))
    in_turn = Window.partitionBy("employee_id").orderBy("day")
    days = days.withColumns({"in_force": F.sum("change").over(in_turn), "next_day": F.lead("day").over(in_turn)})
    gap = F.when(F.col("in_force") == 0, F.struct(F.col("day").alias("left_on"), F.col("next_day").alias("back_on")))
    return days.groupBy("employee_id").agg(F.min("day").alias("hired"), F.collect_list(gap).alias("gaps"))
