"""What was known when: the copy of each business row that a table held at the end of every month.

Corrections and late messages change past months. To compare a month as it was closed with what is
known now, one would clean the feed once for every month. Here a single pass keeps, for each id, the
best copy among the messages of each month; a running maximum then gives the copy in force from any
month on. An id has at most one row for each month, however often it was sent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.dedup import latest_first


def month_of(moment):
    return F.trunc(F.to_date(moment), "month")


def known_by_month(parsed: DataFrame, key: str, received: str = "timestamp") -> DataFrame:
    """The kept copy of each id over time: ``parsed`` columns with ``known_from`` and ``known_until``.

    A copy counts in closes of the months from ``known_from`` to before ``known_until``, which is null
    for what is known now. ``first_seen`` is the month of the id's first message. Rows without an id have
    no copies.
    """
    order = latest_first("event_time", ("offset", "partition"))
    copy = F.struct(order.alias("order"), F.struct(*parsed.columns).alias("row"))
    months = parsed.groupBy(key, month_of(F.col(received)).alias("known_from")).agg(F.max(copy).alias("best"))
    in_turn = Window.partitionBy(key).orderBy("known_from")
    return (months.withColumns({"best": F.max("best").over(in_turn), "known_until": F.lead("known_from").over(in_turn),
                                "first_seen": F.first("known_from").over(in_turn)})
            .where(F.col(key).isNotNull()).select("best.row.*", "known_from", "known_until", "first_seen"))
