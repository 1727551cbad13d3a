"""Plain-Python versions of the parsing and cleaning rules, for checking the Spark plans
on small tables. Written independently of the library, row by row."""

from __future__ import annotations

import datetime as dt
import json
import re

import pyarrow.parquet as pq

TS = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def load(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def doc_of(value):
    if value is None:
        return None
    try:
        text = bytes(value).decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def get(obj, name, kind):
    if not isinstance(obj, dict) or name not in obj:
        return None
    v = obj[name]
    if kind == "string":
        return v if isinstance(v, str) else None
    if kind in ("bigint", "int"):
        if isinstance(v, bool) or not isinstance(v, int):
            return None
        lo, hi = INT32 if kind == "int" else INT64
        return v if lo <= v <= hi else None
    if kind == "timestamp":
        if not isinstance(v, str) or not TS.match(v):
            return None
        try:
            fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in v else "%Y-%m-%d %H:%M:%S"
            return dt.datetime.strptime(v, fmt)
        except ValueError:
            return None
    if kind == "date":
        if not isinstance(v, str) or not re.match(r"^\d{4}-\d{2}-\d{2}$", v):
            return None
        try:
            return dt.date.fromisoformat(v)
        except ValueError:
            return None
    raise ValueError(kind)


SALES = [("event_id", "string"), ("sales_id", "bigint"), ("employee_id", "bigint"), ("region_id", "int"),
         ("product_id", "int"), ("quantity", "int"), ("sales_amount", "bigint"),
         ("event_time", "timestamp"), ("ingestion_time", "timestamp")]
EXPENSES = [("event_id", "string"), ("expense_id", "bigint"), ("employee_id", "bigint"), ("region_id", "int"),
            ("expense_type", "string"), ("expense_amount", "bigint"),
            ("event_time", "timestamp"), ("ingestion_time", "timestamp")]


def parse(root, table, fields):
    out = []
    for m in load(root, table):
        d = doc_of(m["value"])
        row = {n: get(d, n, k) for n, k in fields}
        row.update(topic=m["topic"], partition=m["partition"], offset=m["offset"],
                   timestamp=m["timestamp"])
        out.append(row)
    return out


def dedupe(rows, key):
    seen, unique = set(), []
    for r in rows:
        ident = (r["topic"], r["partition"], r["offset"])
        if ident not in seen:
            seen.add(ident)
            unique.append(r)
    best, nulls = {}, []
    for r in unique:
        if r[key] is None:
            nulls.append(r)
            continue
        rank = (r["event_time"] is not None, r["event_time"] or dt.datetime.min, r["offset"], r["partition"])
        cur = best.get(r[key])
        if cur is None or rank > cur[0]:
            best[r[key]] = (rank, r)
    return [v[1] for v in best.values()] + nulls


def title(s):
    if s is None:
        return None
    return " ".join(w[:1].upper() + w[1:].lower() for w in s.split(" "))


def week_of_month(d):
    first = d.replace(day=1)
    return (d.day - 1 + first.weekday()) // 7 + 1


def sales_split(root):
    kept = dedupe(parse(root, "sales_messages", SALES), "sales_id")
    good, bad = [], []
    for r in kept:
        rules = []
        if r["sales_id"] is None:
            rules.append("null_sales_id")
        if r["employee_id"] is None:
            rules.append("null_employee_id")
        if r["region_id"] is None:
            rules.append("null_region_id")
        if r["sales_amount"] is None or r["sales_amount"] <= 0:
            rules.append("non_positive_amount")
        (bad if rules else good).append(dict(r, failed_rules=rules))
    return good, bad


def expense_split(root):
    kept = dedupe(parse(root, "expense_messages", EXPENSES), "expense_id")
    good, bad = [], []
    for r in kept:
        r = dict(r, expense_type=title(r["expense_type"].strip(" ")) if r["expense_type"] is not None else None)
        rules = []
        if r["expense_id"] is None:
            rules.append("null_expense_id")
        if r["region_id"] is None:
            rules.append("null_region_id")
        if r["expense_amount"] is None or r["expense_amount"] <= 0:
            rules.append("non_positive_amount")
        (bad if rules else good).append(dict(r, failed_rules=rules))
    return good, bad
