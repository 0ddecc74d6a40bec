"""Applying a change log to a type 1 dimension as the log streams in.

Log rows arrive in capture order: late by days, out of version order and
sometimes twice. Each micro-batch adds its rows to the pending set (each
change id once). A version is sealed once the newest capture time seen is
more than ``lateness`` past the version's commit; the sealed versions are
applied in one merge, in version order: per key, the change with the greatest
version wins. The dimension state keeps each key's version and a tombstone
for deleted keys, so a change that still arrives after its version was
applied can never overwrite a newer one. ``flush`` applies every pending
version once the input is known to be complete.

State (dimension and pending rows) is written per batch id and recorded after
both are written, so a replayed batch rewrites the same folders and a restart
resumes from the last recorded batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from ..functions.timestamps import ntz
from ..operators.runs import RunTable

class ChangeApplyStream:
    """A streaming change log kept applied to a type 1 dimension."""

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        key: str,
        payload: Sequence[str],
        lateness: dt.timedelta = dt.timedelta(days=7),
        change_id: str = "change_id",
    ):
        self.spark, self.out, self.key, self.payload = spark, out.rstrip("/"), key, list(payload)
        self.lateness, self.change_id = lateness, change_id
        self.batches = RunTable(spark, f"{self.out}/batches", "batch_id bigint, state string, pending string, applied_version bigint")

    # -- recorded state ----------------------------------------------------

    def _state(self, last, like: DataFrame) -> DataFrame:
        if last is None:
            return like.select(
                self.key, F.col("version").alias("_version"), F.col("op").alias("_op"), *self.payload
            ).limit(0)
        return self.spark.read.parquet(last.state)

    def _pending(self, last, schema_of: DataFrame) -> DataFrame:
        if last is None:
            return schema_of.limit(0)
        return self.spark.read.parquet(last.pending)

    # -- applying ----------------------------------------------------------

    def _apply(self, state: DataFrame, changes: DataFrame) -> DataFrame:
        """Per key, keep whichever is newer: the state row or the newest change."""
        incoming = changes.groupBy(self.key).agg(
            F.max_by(F.struct(F.col("version").alias("_version"), F.col("op").alias("_op"), *self.payload), "version").alias("_c")
        ).select(self.key, "_c._version", "_c._op", *[f"_c.{c}" for c in self.payload])
        both = state.unionByName(incoming, allowMissingColumns=False)
        return both.groupBy(self.key).agg(
            F.max_by(F.struct("_version", "_op", *self.payload), "_version").alias("_s")
        ).select(self.key, "_s._version", "_s._op", *[f"_s.{c}" for c in self.payload])

    def _step(self, batch: DataFrame, batch_id: int) -> None:
        last = self.batches.last()
        if last is not None and last.batch_id >= batch_id:
            return
        pending = self._pending(last, batch).unionByName(batch).dropDuplicates([self.change_id])
        pend_path = f"{self.out}/_pending_in/batch={batch_id}"
        pending.write.mode("overwrite").parquet(pend_path)
        pending = self.spark.read.parquet(pend_path)
        applied = last.applied_version if last is not None else 0
        horizon = pending.agg(F.max("captured_at")).first()[0]
        frontier = None
        if horizon is not None:
            frontier = pending.where(F.col("committed_at") < ntz(horizon - self.lateness)).agg(F.max("version")).first()[0]
        frontier = max(frontier or 0, applied or 0)
        sealed = pending.where(F.col("version") <= frontier)
        state = self._apply(self._state(last, batch), sealed)
        state_path = f"{self.out}/state/batch={batch_id}"
        state.write.mode("overwrite").parquet(state_path)
        left_path = f"{self.out}/pending/batch={batch_id}"
        pending.where(F.col("version") > frontier).write.mode("overwrite").parquet(left_path)
        self.batches.add(batch_id=batch_id, state=state_path, pending=left_path, applied_version=frontier)

    def run(self, source: DataFrame, checkpoint: str) -> StreamingQuery:
        """Consume ``source`` (a streaming change log) until caught up."""
        return (
            source.writeStream.foreachBatch(self._step)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )

    def flush(self) -> DataFrame:
        """The dimension with every pending version applied, for when the
        input is known to be complete. Written to ``<out>/final``; the
        committed stream state is left as it is, so the stream can resume."""
        last = self.batches.last()
        if last is None:
            raise RuntimeError("nothing has been consumed")
        pending = self.spark.read.parquet(last.pending)
        state = self._apply(self.spark.read.parquet(last.state), pending)
        path = f"{self.out}/final"
        state.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path).where(F.col("_op") != "DELETE").select(self.key, *self.payload)

    def dimension(self) -> DataFrame:
        """Rows of the committed state: keys whose newest change is not a delete."""
        state = self.spark.read.parquet(self.batches.last().state)
        return state.where(F.col("_op") != "DELETE").select(self.key, *self.payload)
