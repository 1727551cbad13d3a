"""Surrogate keys for dimension versions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` plus ``.fraction`` without trailing zeros when non-zero (UTC session)."""
    return ts.cast("string")


def surrogate_key(employee_id: Column, event_time: Column, operation: Column) -> Column:
    """Lower-case hex SHA-256 of ``id||event_time||operation``."""
    return F.sha2(F.concat_ws("||", employee_id.cast("string"), timestamp_text(event_time), operation), 256)


def id_from_text(text: Column) -> Column:
    """Run and job ids arrive as text; null when the text is not a whole number."""
    return F.when(F.trim(text).rlike(r"^-?\d+$"), F.trim(text).try_cast("long"))
