import datetime as dt

from helpers import messages, sale

from ledgerline.operators.parse import flatten_changes, malformed, parse_sales


def test_fields_of_wrong_type_are_null_alone(spark):
    # Made-up sales payloads with deliberately wrong field types.
    rows = [sale(1, employee_id="10"), sale(2, amount=8400.5), sale(3, region_id=3_000_000_000),
            sale(2 ** 63, event_time="2025-12-01T10:00:00"), sale(5, quantity=True),
            sale(6, event_time="2025-12-01 10:00:00.1234567", ingestion_time="2025-12-01 10:00:00")]
    out = {r.event_id: r for r in parse_sales(messages(spark, rows)).collect()}
    assert out["e-1"].employee_id is None and out["e-1"].sales_amount == 100
    assert out["e-2"].sales_amount is None and out["e-2"].sales_id == 2
    assert out["e-3"].region_id is None and out["e-3"].product_id == 1
    assert out[f"e-{2 ** 63}"].sales_id is None and out[f"e-{2 ** 63}"].event_time is None
    assert out["e-5"].quantity is None
    assert out["e-6"].event_time is None and out["e-6"].ingestion_time == dt.datetime(2025, 12, 1, 10)


def test_unreadable_payloads_give_all_null_rows(spark):
    # Made-up broken payloads: trailing text, truncated JSON, invalid UTF-8, array, heartbeat, null.
    raw = [sale(1), '{"sales_id": 2} trailing', '{"sales_id": 3', b'\xff\xfe{"sales_id": 4}', "[1, 2]",
           {"heartbeat": True}, None, '{"sales_id": 5, "note": "café"}']
    rows = parse_sales(messages(spark, raw)).orderBy("offset").collect()
    assert len(rows) == len(raw)
    assert [r.sales_id for r in rows] == [1, None, None, None, None, None, None, 5]


def test_malformed_reasons(spark):
    # Made-up payloads, one per reason, plus a well-formed object with a wrong-typed field.
    raw = [None, b'\xff\xfe"x"', '{"sales_id": 3', '[1]', {"heartbeat": True}, sale(1, amount="x")]
    rows = malformed(messages(spark, raw), "sales").orderBy("offset").collect()
    assert [(r.offset, r.reason) for r in rows] == [(0, "null_value"), (1, "bad_encoding"), (2, "bad_json"),
                                                     (3, "bad_json"), (4, "no_fields")]
    assert rows[1].raw_text == '��"x"' and rows[0].raw_text is None


def test_flatten_changes(spark):
    # Made-up employee change envelopes.
    image = {"employee_name": "Ana", "role": "Associate", "department": "Sales", "region_id": 2,
             "joining_date": "2025-11-24", "salary": 60000}
    raw = [{"event_id": "a", "employee_id": 1, "before": None, "after": image, "operation": "I",
            "event_time": "2025-11-24 09:00:00"},
           {"event_id": "b", "employee_id": 1, "before": image, "after": dict(image, salary="lots"),
            "operation": "U", "event_time": "2025-11-25 09:00:00"},
           {"heartbeat": True}, "not json"]
    rows = flatten_changes(messages(spark, raw, topic="employee_events")).orderBy("offset").collect()
    assert len(rows) == 2  # neither the heartbeat nor the non-JSON value gives a row
    assert rows[0].before_employee_name is None and rows[0].after_joining_date == dt.date(2025, 11, 24)
    assert rows[1].after_salary is None and rows[1].before_salary == 60000
