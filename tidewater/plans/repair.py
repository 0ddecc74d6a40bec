"""Finding and mending fact rows that an append-only refresh left wrong.

The refresh never changes a fact, so corrections of an order don't arrive and repeats
within one batch are kept. Facts are compared with the newest version of every order
as multisets of whole rows, and only partitions with a difference are rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.merge import KeyedTable
from ..session import read_table, run_folder, write_table
from .star import ORDERS, latest_rows, refreshed

FACTS = "order_id bigint, order_date date, product_id bigint, quantity decimal(38,0), shop_id bigint"


def row_differences(facts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose number of copies differs, NULL equal to NULL, with ``fact_copies`` and ``wanted_copies``."""
    columns = facts.columns
    tagged = facts.select("*", F.lit(1).alias("fact"), F.lit(0).alias("want")).unionAll(
        wanted.select(*columns, F.lit(0).alias("fact"), F.lit(1).alias("want"))
    )
    copies = tagged.groupBy(*columns).agg(F.sum("fact").alias("fact_copies"), F.sum("want").alias("wanted_copies"))
    return copies.where("fact_copies <> wanted_copies")


def apply_differences(facts: KeyedTable, differences: DataFrame, held: DataFrame | None = None) -> list[int]:
    """Give every differing row its wanted number of copies; returns the partitions rewritten.

    Copies are set, not added, so a repair that died halfway can be applied again.
    ``held`` may be the facts by key, which are then not shuffled again.
    """
    if held is not None:
        differences = facts.shuffled(differences)
    columns = facts.columns.names

    def repaired(rows: DataFrame) -> DataFrame:
        both = rows.select(*columns, F.lit(None).cast("bigint").alias("wanted")).unionAll(differences.select(*columns, "wanted_copies"))
        copies = both.groupBy(*columns).agg(F.coalesce(F.max("wanted"), F.count(F.lit(1))).alias("n"))
        return copies.where("n > 0").select(*columns, F.explode(F.sequence(F.lit(1), "n"))).select(*columns)

    return facts.rewrite(differences.select(facts.key), repaired, held)


class FactRepair:
    """The order facts in a folder, mended against the raw orders."""

    def __init__(self, spark: SparkSession, out: str):
        self.spark = spark
        self.facts = KeyedTable(spark, out, ORDERS.key, FACTS)

    def run(self, orders: DataFrame) -> DataFrame:
        """Write the differences, apply them and return them."""
        wanted = latest_rows(orders.select(*ORDERS.columns, "loaded_at"), ORDERS.key).select(*ORDERS.columns)
        facts = self.facts.by_key()
        try:
            # Both sides lie by order, so comparing whole rows moves none of them again.
            found = write_table(row_differences(facts, wanted), run_folder(self.spark, "fact_differences"))
            apply_differences(self.facts, found, facts)
        finally:
            facts.unpersist()
        return found


def fct_orders_repair(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The fact rows that a repair removed or added, after refreshing the facts and mending them.

    ``state`` is the folder that keeps the mended facts.
    """
    job = FactRepair(spark, state or run_folder(spark, "fct_orders"))
    if not job.facts.is_stored():
        job.facts.fill(refreshed(spark, folder, ORDERS))
    return job.run(read_table(spark, folder, ORDERS.raw))
