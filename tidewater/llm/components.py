"""Connected components of a graph of links, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.session import run_folder, write_table


def _to_smallest(pairs: DataFrame, name: str) -> DataFrame:
    """``pairs`` (u, v) with ``m``, the smallest of ``u`` and all its ``v``.

    The minima are stored first, so the join has two plain inputs and a node with
    very many links can be split over tasks.
    """
    least = pairs.groupBy(F.col("u").alias("of")).agg(F.min("v").alias("least"))
    stored = write_table(least, run_folder(pairs.sparkSession, name))
    return pairs.join(stored, F.col("u") == F.col("of")).select("u", "v", F.least("u", "least").alias("m"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node of ``edges`` (u, v) either hangs on one other or has others hang on it."""
    ends = edges.select(F.col("u").alias("node"), F.col("v").alias("on")).unionAll(edges.select(F.col("v").alias("node"), F.lit(None).alias("on")))
    ends = ends.groupBy("node").agg(F.min("on").alias("first"), F.max("on").alias("last"), F.count_if(F.col("on").isNull()).alias("below"))
    return ends.where("first < last or first is not null and below > 0").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node of ``links`` (a, b).

    Large-star and small-star steps in turn hang every node on smaller ones,
    until each component is a star around its smallest node. A hundred million
    links in a chain take some tens of steps; near-duplicate groups take two or three.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = write_table(edges, run_folder(spark, "components"))
    while not _are_stars(edges):
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_smallest(both, "components-large").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = write_table(large.distinct(), run_folder(spark, "components"))
        small = _to_smallest(large, "components-small")
        hung = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(small.select("u", F.col("m").alias("v")))
        edges = write_table(hung.where("u <> v").distinct(), run_folder(spark, "components"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    )
