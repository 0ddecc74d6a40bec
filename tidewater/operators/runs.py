"""The runs of a job, kept as rows of a small table.

A run writes its output first and then adds its row, which makes the output count.
The row is one file written by one task, so it is there as a whole or not at all; a
run that dies before leaves output that nobody reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import ntz
from ..sources.stage import exists


class RunTable:
    """Runs in order, one row each; one writer at a time, which reads the newest run once."""

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = f"run bigint, {columns}"
        self._last: Row | None = None

    def entries(self) -> DataFrame:
        """Every run recorded so far."""
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def last(self) -> Row | None:
        """The newest run, or None."""
        if self._last is None and exists(self.spark, self.path):
            self._last = self.entries().orderBy(F.desc("run")).first()
        return self._last

    def add(self, **values) -> Row:
        """Record a run after its output is written."""
        last = self.last()
        values["run"] = last.run + 1 if last else 1
        types = dict(c.split() for c in self.schema.split(", "))
        row = {name: values.get(name) for name in types}
        literal = lambda v: ntz(v) if isinstance(v, dt.datetime) else F.lit(v)
        one = self.spark.range(1, numPartitions=1).select(*[literal(row[n]).cast(t).alias(n) for n, t in types.items()])
        one.write.mode("append").parquet(self.path)
        self._last = Row(**row)
        return self._last
