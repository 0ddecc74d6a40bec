"""One record per rider from two staged sources: tour documents and race results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_folder, write_table
from .documents import tour_winners_flatten
from .staged import race_results_load


def records_by_rider(winners: DataFrame, results: DataFrame) -> DataFrame:
    """Top-ten places, stages won, results and best rank of each name found in either source.

    Both sources are put below each other and summed up per name, which needs one shuffle
    of partial sums and no join. Names are compared exactly; rows without one are left out.
    """
    won = winners.select(F.col("name").alias("rider"), F.lit(1).alias("places"), F.lit(0).alias("results"), "stages_won", F.lit(None).cast("bigint").alias("rank"))
    raced = results.select("rider", F.lit(0).alias("places"), F.lit(1).alias("results"), F.lit(None).cast("bigint").alias("stages_won"), "rank")
    return (
        won.unionByName(raced)
        .where("rider is not null")
        .groupBy("rider")
        .agg(
            F.sum("places").alias("top_ten_places"),
            F.sum("stages_won").alias("stages_won"),
            F.sum("results").alias("race_results"),
            F.min("rank").alias("best_rank"),
        )
    )


def rider_records(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Riders of the tour documents in ``folder`` and of the race result files of the stage ``root``."""
    records = records_by_rider(tour_winners_flatten(spark, folder), race_results_load(spark, root))
    return write_table(records, f"{run_folder(spark, 'rider_records')}/riders")
