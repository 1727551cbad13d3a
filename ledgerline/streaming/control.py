"""Starting, waiting for and stopping streaming queries."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class RunTimeout(RuntimeError):
    """A drain-and-stop run did not finish in time."""


def await_all(queries: list[StreamingQuery], timeout_s: float) -> None:
    """Wait until every query has drained its backlog and stopped.

    Fails on the first query error (re-raised as is) or when the time limit passes,
    stopping the remaining queries in both cases.
    """
    deadline = time.monotonic() + timeout_s
    try:
        for q in queries:
            left = max(0.0, deadline - time.monotonic())
            done = q.awaitTermination(left)
            if not done:
                raise RunTimeout(f"query {q.name or q.id} still running after {timeout_s}s")
            err = q.exception()
            if err is not None:
                raise err
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def start_batches(rows: DataFrame, handler, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Start a query that hands its batches to ``handler`` until its input is drained, then stops."""
    writer = rows.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    return (writer.queryName(name) if name else writer).start()
