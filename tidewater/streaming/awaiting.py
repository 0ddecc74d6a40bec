"""Orders that wait until their product and shop are known.

Three streams store what arrives: order rows, and when each product and each shop was
first loaded. A release run then moves waiting orders whose product and shop are both
known to the fact table. What waits is a table of its own, so orders can wait through
any number of restarts, and each run reads only those and the newly arrived ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import maybe_broadcast
from ..operators.runs import RunTable
from ..plans.staged import ORDER_COLUMNS
from ..session import write_table
from ..sources.stage import exists

COLUMNS = [*ORDER_COLUMNS, "loaded_at"]
DIMENSIONS = {"products": "product_id", "shops": "shop_id"}


class AwaitingOrders:
    """Waiting and released orders of one folder."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark, self.out = spark, out.rstrip("/")
        self.runs = RunTable(spark, f"{self.out}/runs", "batch_id bigint, released string, waiting string, keyless string")

    def consume(self, orders: DataFrame, products: DataFrame, shops: DataFrame) -> None:
        """Store what the three streams hold by now; their checkpoints are kept here too.

        A repeated batch overwrites its own folder.
        """

        def store(name: str):
            def batch(rows: DataFrame, batch_id: int) -> None:
                if name in DIMENSIONS:
                    rows = rows.groupBy(DIMENSIONS[name]).agg(F.min("loaded_at").alias("loaded_at"))
                else:
                    rows = rows.select(*COLUMNS)
                rows.write.mode("overwrite").parquet(f"{self.out}/{name}/batch={batch_id}")

            return batch

        queries = [
            stream.writeStream.foreachBatch(store(name))
            .option("checkpointLocation", f"{self.out}/checkpoints/{name}")
            .trigger(availableNow=True)
            .start()
            for name, stream in {"orders": orders, "products": products, "shops": shops}.items()
        ]
        for query in queries:
            query.awaitTermination()

    def _first_loaded(self, name: str) -> DataFrame:
        """When each product or shop was first loaded, as ``<key>`` and ``<name>_at``."""
        key, path = DIMENSIONS[name], f"{self.out}/{name}"
        if not exists(self.spark, path):
            return self.spark.createDataFrame([], f"{key} bigint, {name}_at timestamp_ntz")
        stored = self.spark.read.parquet(path).where(F.col(key).isNotNull())
        return maybe_broadcast(stored.groupBy(key).agg(F.min("loaded_at").alias(f"{name}_at")))

    def _with_times(self, orders: DataFrame, how: str) -> DataFrame:
        for name, key in DIMENSIONS.items():
            orders = orders.join(self._first_loaded(name), key, how)
        return orders

    def release(self) -> None:
        """Move orders whose product and shop are known by now to the released ones."""
        last = self.runs.last()
        if not exists(self.spark, f"{self.out}/orders"):
            return
        arrived = self.spark.read.parquet(f"{self.out}/orders")
        newest = arrived.agg(F.max("batch")).first()[0]
        arrived = arrived.where(F.col("batch") > (last.batch_id if last else -1)).select(*COLUMNS)
        path = f"{self.out}/released/run={last.run + 1 if last else 1}"
        no_key = F.col("product_id").isNull() | F.col("shop_id").isNull()
        # Without a product or shop id an order never leaves; it isn't looked up again.
        arrived.where(no_key).write.mode("overwrite").parquet(f"{path}/keyless")
        open_orders = arrived.where(~no_key)
        if last:
            open_orders = open_orders.unionByName(self.spark.read.parquet(last.waiting))
        known = F.col("products_at").isNotNull() & F.col("shops_at").isNotNull()
        looked_up = write_table(self._with_times(open_orders, "left").select(*COLUMNS, known.alias("known")), f"{path}/looked_up")
        looked_up.where("known").select(*COLUMNS).write.mode("overwrite").parquet(f"{path}/facts")
        looked_up.where("not known").select(*COLUMNS).write.mode("overwrite").parquet(f"{path}/waiting")
        self.runs.add(batch_id=newest, released=f"{path}/facts", waiting=f"{path}/waiting", keyless=f"{path}/keyless")

    def facts(self) -> DataFrame:
        """Every released order row, once."""
        paths = [r.released for r in self.runs.entries().select("released").collect()]
        return self.spark.read.parquet(*paths) if paths else self.spark.createDataFrame([], self._schema())

    def waiting(self) -> DataFrame:
        """Every order row that still waits."""
        runs = self.runs.entries().select("run", "waiting", "keyless").collect()
        paths = [r.keyless for r in runs] + [max(runs).waiting] if runs else []
        return self.spark.read.parquet(*paths) if paths else self.spark.createDataFrame([], self._schema())

    def _schema(self) -> str:
        return "order_id bigint, order_date date, product_id bigint, quantity decimal(38,0), shop_id bigint, loaded_at timestamp_ntz"

    def orders(self) -> DataFrame:
        """Every order row with ``released_at``: when its product, its shop and itself were all loaded.

        The time comes from the earliest rows known by now, whatever the order they came in.
        """
        released = self._with_times(self.facts(), "inner").select(*COLUMNS, F.greatest("loaded_at", "products_at", "shops_at").alias("released_at"))
        return released.unionByName(self.waiting().select(*COLUMNS, F.lit(None).cast("timestamp_ntz").alias("released_at")))
