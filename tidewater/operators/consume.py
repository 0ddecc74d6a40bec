"""Change-feed consumers with a durable offset.

A consumer owns a folder with its table, its runs and the changes that each run
applied. A run stores its net changes, records them as the new offset and then merges
them. If it dies in between, the next consumer on that folder merges the last recorded
changes again before anything else, which leaves rows that already have them as they are.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import ntz
from . import history as H
from .merge import KeyedTable, change_clauses
from .runs import RunTable

RUN_COLUMNS = "run_at timestamp_ntz, from_version bigint, to_version bigint, changes string, inserts bigint, updates bigint, deletes bigint"


class DimensionSync:
    """Keep a type 1 dimension in step with a history by merging net changes.

    ``seed`` writes the table at the start version; ``run`` applies the net
    changes from the recorded offset up to a version.
    """

    def __init__(self, spark: SparkSession, folder: str, key: str, payload: Sequence[str], partitions: int = 16):
        self.spark, self.folder, self.key, self.payload, self.partitions = spark, folder.rstrip("/"), key, list(payload), partitions
        self.runs = RunTable(spark, f"{self.folder}/runs", RUN_COLUMNS)
        self._dimension: KeyedTable | None = None
        self._last: Row | None = None

    def last(self) -> Row | None:
        """The newest run, whose changes are in the table; None before seeding.

        Read from storage once and then kept, as a consumer has one writer.
        """
        if self._last is None:
            last = self.runs.last()
            if last is not None:
                self._apply(last.changes)
                self._last = last
        return self._last

    def _apply(self, changes: str) -> None:
        rows = self.spark.read.parquet(changes)
        if self._dimension is None:
            schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in [self.key, *self.payload])
            self._dimension = KeyedTable(self.spark, f"{self.folder}/dimension", self.key, schema, self.partitions)
        # The old row of an update fires no clause; without it, keys are mostly unique.
        self._dimension.merge(rows.where("action <> 'DELETE' or not is_update"), change_clauses())

    def _record(self, changes: DataFrame, run_at, start, end) -> None:
        path = f"{self.folder}/changes/version={end}"
        changes.write.mode("overwrite").parquet(path)
        updated, action = F.col("is_update"), F.col("action")
        counts = self.spark.read.parquet(path).agg(
            F.count_if((action == "INSERT") & ~updated).alias("inserts"),
            F.count_if((action == "INSERT") & updated).alias("updates"),
            F.count_if((action == "DELETE") & ~updated).alias("deletes"),
        ).first()
        row = self.runs.add(run_at=run_at, from_version=start, to_version=end, changes=path, **counts.asDict())
        self._apply(path)
        self._last = row

    def seed(self, history: DataFrame, version, run_at=None) -> None:
        """Write the table at ``version`` unless it was seeded before."""
        if self.last() is None:
            rows = H.snapshot(history, version, self.key, self.payload)
            self._record(rows.select("*", F.lit("INSERT").alias("action"), F.lit(False).alias("is_update")), run_at, None, version)

    def table(self) -> DataFrame:
        """The dimension as of the last run."""
        if self.last() is None:
            raise RuntimeError("dimension is not seeded")
        return self._dimension.table()

    def run(self, history: DataFrame, to_version, run_at=None) -> bool:
        """Apply changes up to ``to_version``; False when nothing is pending."""
        last = self.last()
        if last is None:
            raise RuntimeError("dimension is not seeded")
        start = last.to_version
        if to_version is None or to_version <= start:
            return False
        touched = H.changed_since(history, start, to_version, self.key)
        self._record(H.net_changes(touched, start, to_version, self.key, self.payload), run_at, start, to_version)
        return True


def catch_up(sync: DimensionSync, history: DataFrame, runs: Sequence[tuple]) -> bool:
    """Apply scheduled runs ``(run_at, newest_version)`` in time order.

    Each run merges its own changes and records its own offset, so a backlog
    that stops halfway goes on from the last applied run. Runs that find no new
    version do nothing. Returns whether any run was applied.
    """
    return any([sync.run(history, newest, run_at) for run_at, newest in runs])


def run_records(sync: DimensionSync) -> DataFrame:
    """One row per applied run: its versions and what it merged."""
    runs = sync.runs.entries().where("from_version is not null")
    return runs.select("run_at", "from_version", "to_version", "inserts", "updates", "deletes")


def newest_versions(
    history: DataFrame, run_times: Sequence[dt.datetime], committed: str = "committed_at", version: str = "version"
) -> list[tuple]:
    """``(run_at, newest version committed before run_at)`` per run time.

    Versions are counted by the run that first sees them, so the driver gets one row a run.
    """
    times = sorted(run_times)
    seen_by = F.size(F.filter(F.array(*[ntz(t) for t in times]), lambda t: t <= F.col(committed))) if times else F.lit(0)
    newest = dict(history.groupBy(seen_by.alias("i")).agg(F.max(version)).collect())
    out, top = [], None
    for i, at in enumerate(times):
        found = newest.get(i)
        top = found if top is None or (found is not None and found > top) else top
        out.append((at, top))
    return out
