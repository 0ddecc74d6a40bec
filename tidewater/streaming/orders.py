"""Streaming deduplication of raw order rows and running units per shop.

Two rows repeat each other when equal in the business columns (NULL equal to
NULL), whatever their load time and file. The stream keeps, per business row,
the earliest load time and the smallest file among rows loaded then, as a
streaming aggregation whose state lives in the checkpoint: a restarted query
resumes with that state and does not emit a row again. Rows stream in load
order, so a business row's kept value never changes after its first batch;
emitted rows are appended to folders named for the batch id, which makes a
replayed batch overwrite its own output.

Exact deduplication keeps one state entry per distinct row. State is held in
RocksDB, on the executors' disks with a bounded share of their memory, so it may
outgrow memory. Where repeats are known to arrive within a bounded delay, ``within`` puts a watermark on
the load time so that state older than the delay is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..session import settings

BUSINESS = ["order_id", "order_date", "product_id", "quantity", "shop_id"]

_STORE = "spark.sql.streaming.stateStore."
STATE_ON_DISK = {
    f"{_STORE}providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STORE}rocksdb.boundedMemoryUsage": "true",
    f"{_STORE}rocksdb.trackTotalNumberOfRows": "false",
}


def first_arrivals(stream: DataFrame, keys: Sequence[str] = BUSINESS, within: str | None = None) -> DataFrame:
    """Per business row, its earliest load time and smallest file then.

    Rows carry their micro-batch's timestamp (fixed per batch, and the same
    when a batch is replayed); ``_new`` marks rows first seen in the batch
    that emits them, since update mode also re-emits keys a batch touches
    without changing them.
    """
    src = stream.withWatermark("loaded_at", within) if within else stream
    src = src.withColumn("_seen", F.current_timestamp())
    first = F.min(F.struct("loaded_at", "file_name")).alias("_first")
    return src.groupBy(*keys).agg(first, F.min("_seen").alias("_a"), F.max("_seen").alias("_b")).select(
        *keys, "_first.loaded_at", "_first.file_name", (F.col("_a") == F.col("_b")).alias("_new")
    )


class OrderDedupStream:
    """Deduplicated order rows, and optionally running units per shop."""

    def __init__(self, spark: SparkSession, out: str, units_by_shop: bool = False):
        self.spark, self.out, self.units_by_shop = spark, out.rstrip("/"), units_by_shop

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        path = f"{self.out}/orders/batch={batch_id}"
        batch.where("_new").drop("_new").write.mode("overwrite").parquet(path)
        if not self.units_by_shop:
            return
        emitted = self.spark.read.parquet(path)
        delta = emitted.groupBy("shop_id").agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("order_rows"))
        delta.write.mode("overwrite").parquet(f"{self.out}/units_delta/batch={batch_id}")

    def run(self, source: DataFrame, checkpoint: str, within: str | None = None) -> StreamingQuery:
        """Consume ``source`` until caught up; state lives in ``checkpoint``."""
        writer = (
            first_arrivals(source, within=within)
            .writeStream.outputMode("update")
            .foreachBatch(self._batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
        )
        with settings(self.spark, STATE_ON_DISK):
            return writer.start()

    def orders(self) -> DataFrame:
        """Every first arrival emitted so far."""
        return self.spark.read.parquet(f"{self.out}/orders").select(*BUSINESS, "loaded_at", "file_name")

    def units(self) -> DataFrame:
        """Running units and row counts per shop: the per-batch deltas summed."""
        deltas = self.spark.read.parquet(f"{self.out}/units_delta")
        return deltas.groupBy("shop_id").agg(
            F.sum("units").alias("units"), F.sum("order_rows").cast("bigint").alias("order_rows")
        )
