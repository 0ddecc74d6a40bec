"""A stored history with a horizon: what was folded away can't be read any more.

Folding replaces old versions by one base version and keeps the horizon beside the rows.
Every reader checks it, so a read that needs a folded version fails instead of returning
a table that looks whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from . import history as H
from .runs import RunTable


class StoredHistory:
    """The history of one table in a folder; ``horizon`` is its oldest readable version."""

    def __init__(self, spark: SparkSession, folder: str, key: str, payload: Sequence[str]):
        self.spark, self.folder, self.key, self.payload = spark, folder.rstrip("/"), key, list(payload)
        self.states = RunTable(spark, f"{self.folder}/states", "horizon bigint, rows string")

    def _store(self, rows: DataFrame, horizon: int) -> None:
        last = self.states.last()
        path = f"{self.folder}/rows/state={last.run + 1 if last else 1}"
        rows.select(self.key, "version", "op", *self.payload).write.mode("overwrite").parquet(path)
        self.states.add(horizon=horizon, rows=path)

    def write(self, history: DataFrame) -> None:
        """Store a whole history, readable from its first version."""
        self._store(history, 0)

    def fold(self, version: int) -> None:
        """Fold all versions up to ``version`` into it."""
        self._store(H.fold_history(self.rows(version), version, self.key, self.payload), version)

    @property
    def horizon(self) -> int:
        return self.states.last().horizon

    def rows(self, oldest: int | None = None) -> DataFrame:
        """The stored changes; an error if a read needs the table at a version before the horizon."""
        if oldest is not None and oldest < self.horizon:
            raise ValueError(f"version {oldest} is no longer kept; the oldest is {self.horizon}")
        return self.spark.read.parquet(self.states.last().rows)

    def snapshot(self, version: int, inclusive: bool = True) -> DataFrame:
        """The table at ``version``, or just before it."""
        return H.snapshot(self.rows(version if inclusive else version - 1), version, self.key, self.payload, inclusive=inclusive)

    def net_changes(self, start: int, end: int) -> DataFrame:
        """Net changes after version ``start`` up to ``end``; an error for an offset that is too old."""
        return H.net_changes(self.rows(start), start, end, self.key, self.payload)
