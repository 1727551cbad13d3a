"""A log of what each run of a job did: one row per step, or per batch of a step that took several.

A step is entered as ``running`` when it begins and as ``success``, ``failed`` or ``stopped`` when it
ends, so a run whose process died still shows how far it came. ``read_log`` gives each step's last entry.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from ledgerline.sinks.tables import read_or_empty
from ledgerline.streaming.control import await_all

LOG_SCHEMA = ("job string, run_id string, task string, batch_id long, source_tables string, target_table string, "
              "started_at timestamp, ended_at timestamp, rows_in long, rows_out long, status string, error string")
WRITTEN = "written"


@dataclass(frozen=True)
class Step:
    """One streaming query of a job. ``handler``, if it has one, keeps the rows read and written per batch in ``counts``."""
    task: str
    sources: str
    target: str
    start: Callable[[], StreamingQuery]
    handler: object = None


def counted(rows: DataFrame) -> DataFrame:
    """Rows that are counted as they pass to a streaming sink."""
    return rows.observe(WRITTEN, F.count(F.lit(1)).alias("rows"))


class _Batches(StreamingQueryListener):
    """Every batch of every query, as Spark reports them; a query itself remembers only its last hundred."""

    def __init__(self):
        self.seen = defaultdict(list)
        self.ended = defaultdict(threading.Event)

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        p = event.progress
        written = p.observedMetrics.get(WRITTEN)
        if p.numInputRows or written:
            self.seen[str(p.runId)].append((p.batchId, p.numInputRows, written["rows"] if written else None))

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.ended[str(event.runId)].set()


class RunLog:
    def __init__(self, spark: SparkSession, path: str, job: str):
        self.spark, self.path, self.job = spark, path, job
        self.run_id = f"{_now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def streams(self, steps: list[Step], timeout_s: float) -> None:
        """Run the steps' queries side by side until all have drained their input; fails as ``await_all`` does."""
        batches, started = _Batches(), _now()
        self.spark.streams.addListener(batches)
        queries: list[StreamingQuery] = []
        self._write([self._row(s, started, status="running") for s in steps])
        try:
            for step in steps:
                queries.append(step.start())
            await_all(queries, timeout_s)
        except Exception as error:
            self._write(self._ended(steps, queries, batches, started, error))
            raise
        else:
            self._write(self._ended(steps, queries, batches, started, None))
        finally:
            for query in queries:
                if query.isActive:
                    query.stop()
            self.spark.streams.removeListener(batches)

    def table(self, task: str, sources: str, target: str, write: Callable[[], str]) -> None:
        """Write a table in one go; ``write`` returns its folder."""
        step, started = Step(task, sources, target, lambda: None), _now()
        self._write([self._row(step, started, status="running")])
        try:
            rows = self.spark.read.parquet(write()).count()
        except Exception as error:
            self._write([self._row(step, started, status="failed", error=str(error))])
            raise
        self._write([self._row(step, started, rows_out=rows)])

    def _ended(self, steps, queries, batches: _Batches, started, error) -> list[tuple]:
        rows = []
        for i, step in enumerate(steps):
            if i >= len(queries):
                rows.append(self._row(step, started, status="failed" if i == len(queries) else "stopped", error=str(error) if i == len(queries) else None))
                continue
            query = queries[i]
            failure = query.exception()
            batches.ended[str(query.runId)].wait(0 if query.isActive else 60)
            status = "failed" if failure else "success" if error is None or not query.isActive else "stopped"
            counts = {b: (n, out) for b, n, out in list(batches.seen[str(query.runId)])}
            counts.update(getattr(step.handler, "counts", {}) if step.handler else {})
            for batch_id, (rows_in, rows_out) in sorted(counts.items()) or [(None, (0, 0))]:
                rows.append(self._row(step, started, batch_id=batch_id, rows_in=rows_in, rows_out=rows_out))
            if status != "success":
                rows.append(self._row(step, started, status=status, error=str(failure) if failure else None))
        return rows

    def _row(self, step: Step, started, batch_id=None, rows_in=None, rows_out=None, status="success", error=None) -> tuple:
        ended = None if status == "running" else _now()
        return (self.job, self.run_id, step.task, batch_id, step.sources, step.target, started, ended, rows_in, rows_out, status, error)

    def _write(self, rows: list[tuple]) -> None:
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The last entry of each step or batch; ``running`` only if nothing came after it."""
    log = read_or_empty(spark, path, spark.createDataFrame([], LOG_SCHEMA).schema)
    over = log.where("status <> 'running'")
    open_steps = log.where("status = 'running'").join(over.select("run_id", "task"), ["run_id", "task"], "left_anti")
    return over.unionByName(open_steps)
