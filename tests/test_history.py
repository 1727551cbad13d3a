import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import messages

from ledgerline.functions.calendar import hour_start
from ledgerline.operators.erasure import leavers, without_names
from ledgerline.operators.history import full_history, history_by_run, usable_changes
from ledgerline.plans import employees

SCHEMA = ("event_id string, employee_id bigint, before_employee_name string, before_role string, "
          "before_department string, before_region_id int, before_joining_date date, before_salary bigint, "
          "after_employee_name string, after_role string, after_department string, after_region_id int, "
          "after_joining_date date, after_salary bigint, operation string, event_time timestamp, "
          "partition int, offset bigint, timestamp timestamp")


def changes(spark, rows):
    """rows: (employee_id, operation, event day, batch hour, salary). Made-up change log."""
    out = []
    for i, (eid, op, day, batch, salary) in enumerate(rows):
        t = dt.datetime(2025, 12, day, 9, 0)
        after = None if op == "D" else ("N", "Associate", "Sales", 1, dt.date(2025, 12, 1), salary)
        out.append((f"e{i}", eid, *([None] * 6), *(after or [None] * 6), op, t, 0, i,
                    dt.datetime(2025, 12, 20, batch, 0)))
    df = spark.createDataFrame(out, SCHEMA)
    return usable_changes(df).withColumn("batch", hour_start(F.col("timestamp")))


def versions(df):
    return sorted((r.employee_id, r.salary, r.start_date.day, r.end_date.day if r.end_date else None, r.is_curr,
                   r.is_del) for r in df.collect())


@pytest.mark.parametrize("rows, full, by_run", [
    # I and U in the first batch: every change counts, but the first batch keeps only the insert.
    ([(1, "I", 1, 0, 10), (1, "U", 2, 0, 20)],
     [(1, 10, 1, 2, False, False), (1, 20, 2, None, True, False)],
     [(1, 10, 1, None, True, False)]),
    # U, U in a later batch: two versions versus the latest change only.
    ([(9, "I", 1, 0, 1), (1, "I", 1, 1, 10), (1, "U", 3, 2, 20), (1, "U", 4, 2, 30)],
     [(1, 10, 1, 3, False, False), (1, 20, 3, 4, False, False), (1, 30, 4, None, True, False),
      (9, 1, 1, None, True, False)],
     [(1, 10, 1, 4, False, False), (1, 30, 4, None, True, False), (9, 1, 1, None, True, False)]),
    # I then D for a new key in a later batch: closed and deleted versus never seen.
    ([(9, "I", 1, 0, 1), (1, "I", 3, 1, 10), (1, "D", 4, 1, None)],
     [(1, 10, 3, 4, False, True), (9, 1, 1, None, True, False)],
     [(9, 1, 1, None, True, False)]),
    # A second insert for a current key: one current row versus two.
    ([(1, "I", 1, 0, 10), (1, "I", 3, 1, 20)],
     [(1, 10, 1, 3, False, False), (1, 20, 3, None, True, False)],
     [(1, 10, 1, None, True, False), (1, 20, 3, None, True, False)]),
    # An update older than the current version arrives late: slotted in versus made current.
    ([(1, "I", 1, 0, 10), (1, "U", 5, 1, 30), (1, "U", 3, 2, 20)],
     [(1, 10, 1, 3, False, False), (1, 20, 3, 5, False, False), (1, 30, 5, None, True, False)],
     [(1, 10, 1, 5, False, False), (1, 20, 3, None, True, False), (1, 30, 5, 3, False, False)]),
    # A delete of a current key closes and flags the row; nothing is added.
    ([(1, "I", 1, 0, 10), (1, "D", 4, 1, None)],
     [(1, 10, 1, 4, False, True)],
     [(1, 10, 1, 4, False, True)]),
])
def test_history_rules(spark, rows, full, by_run):
    c = changes(spark, rows)
    assert versions(full_history(c)) == sorted(full)
    assert versions(history_by_run(c, "batch")) == sorted(by_run)


def test_one_current_row_per_key_and_no_overlap(spark, data_dir):
    dim = employees.employee_history(spark, f"{data_dir}/sf0.01")
    assert dim.filter("is_curr").groupBy("employee_id").count().filter("count > 1").count() == 0
    a, b = dim.alias("a"), dim.alias("b")
    overlap = a.join(b, (F.col("a.employee_id") == F.col("b.employee_id"))
                     & (F.col("a.surrogate_key") < F.col("b.surrogate_key"))
                     & (F.col("a.start_date") < F.coalesce(F.col("b.end_date"), F.lit(dt.date(9999, 1, 1))))
                     & (F.col("b.start_date") < F.coalesce(F.col("a.end_date"), F.lit(dt.date(9999, 1, 1))))
                     & (F.col("a.start_date") < F.col("a.end_date")) & (F.col("b.start_date") < F.col("b.end_date")))
    assert overlap.count() == 0


def test_history_matches_brute_force(spark, small):
    want = sorted(changes_brute(small), key=str)
    got = sorted(((r.employee_id, r.start_date, r.end_date, r.is_curr, r.is_del, r.salary)
                  for r in employees.employee_history(spark, small).collect()), key=str)
    assert got == want


def changes_brute(root):
    """Full history computed row by row from the message table."""
    import brute
    seen, uniq = set(), []
    for m in brute.load(root, "employee_messages"):
        ident = (m["topic"], m["partition"], m["offset"])
        if ident in seen:
            continue
        seen.add(ident)
        d = brute.doc_of(m["value"])
        if d is None or not any(k in d for k in ("event_id", "employee_id", "before", "after", "operation",
                                                  "event_time", "ingestion_time")):
            continue
        eid, op, t = brute.get(d, "employee_id", "bigint"), brute.get(d, "operation", "string"), \
            brute.get(d, "event_time", "timestamp")
        if eid is None or t is None or op not in ("I", "U", "D"):
            continue
        after = d.get("after") if isinstance(d.get("after"), dict) else {}
        uniq.append((eid, t, op, m["offset"], brute.get(after, "salary", "bigint")))
    best = {}
    for eid, t, op, off, sal in uniq:
        k = (eid, t, op)
        if k not in best or off < best[k][3]:
            best[k] = (eid, t, op, off, sal)
    by_key = {}
    for v in best.values():
        by_key.setdefault(v[0], []).append(v)
    for eid, rows in by_key.items():
        rows.sort(key=lambda r: (r[1], r[3]))
        for i, (eid, t, op, off, sal) in enumerate(rows):
            if op == "D":
                continue
            nxt = rows[i + 1] if i + 1 < len(rows) else None
            yield (eid, t.date(), nxt[1].date() if nxt else None, nxt is None, bool(nxt and nxt[2] == "D"), sal)


def test_names_of_leavers_are_erased_and_nothing_else(spark, odd, small):
    for root in (odd, small):
        got = employees.erase_leavers(spark, root)
        gone = {r.employee_id for r in leavers(employees.employee_history(spark, root)).collect()}
        want = employees.change_rows(spark, root)
        name = lambda side: F.when(~F.coalesce(F.col("employee_id").isin(*gone), F.lit(False)), F.col(f"{side}_employee_name"))
        want = want.withColumns({f"{side}_employee_name": name(side) for side in ("before", "after")}).select(*got.columns)
        assert gone and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_erasing_keeps_the_rest_of_the_payload(spark):
    # Made-up people: employee 1 has left, employee 2 stays.
    payloads = ['{"employee_id": 1, "before": {"employee_name" : "A \\"B\\" C", "salary": 1.50}, "after": null, "x": "employee_name"}',
                '{"employee_id": 2, "after": {"employee_name": "D"}}', '{"employee_id": 1, "after": {"employee_na', None]
    feed = messages(spark, payloads, "employee_events").withColumn("key", F.lit("1").cast("binary"))
    left = spark.createDataFrame([(1,)], "employee_id long")
    once = without_names(feed, left)
    for got in (once, without_names(once, left)):
        values = [r.value for r in got.select("offset", F.col("value").cast("string").alias("value")).orderBy("offset").collect()]
        assert values == [payloads[0].replace('"A \\"B\\" C"', "null"), payloads[1], None, None]
