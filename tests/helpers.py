"""Builders of small message tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.messages import MESSAGE_SCHEMA

T0 = dt.datetime(2025, 12, 1, 10, 0, 0)


def messages(spark: SparkSession, payloads, topic: str = "sales_events", start: dt.datetime = T0) -> DataFrame:
    """One message per payload: a dict (sent as JSON), raw bytes, or None. Offsets 0, 1, 2, ..."""
    rows = []
    for i, p in enumerate(payloads):
        if isinstance(p, dict):
            value = json.dumps(p).encode()
        elif isinstance(p, str):
            value = p.encode()
        else:
            value = p
        rows.append((None, bytearray(value) if value is not None else None, topic, 0, i,
                     start + dt.timedelta(seconds=i), 0))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def sale(sales_id=1, employee_id=10, region_id=1, product_id=1, quantity=1, amount=100,
         event_time="2025-12-01 10:00:00", **extra):
    d = {"event_id": f"e-{sales_id}", "sales_id": sales_id, "employee_id": employee_id, "region_id": region_id,
         "product_id": product_id, "quantity": quantity, "sales_amount": amount, "event_time": event_time,
         "ingestion_time": event_time}
    d.update(extra)
    return d
