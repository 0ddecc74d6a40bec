"""A profile of raw tables, column by column, before they are typed and cleaned."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import read_table
from .star import RAW_TABLES


def column_values(table: DataFrame, name: str) -> DataFrame:
    """The different values of each column, each with its number of rows ``n``.

    A column is read and counted by itself, in its own type, so only that column is
    decoded and equal values are counted before they are shuffled. ``text`` holds
    the value of a text column.
    """
    parts = []
    for f in table.schema:
        is_text, value = isinstance(f.dataType, T.StringType), F.col("value")
        counted = table.groupBy(F.col(f"`{f.name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            counted.select(
                F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"), F.lit(is_text).alias("is_text"),
                value.isNull().alias("is_null"), (value if is_text else F.lit(None).cast("string")).alias("text"), "n",
            )
        )
    return reduce(DataFrame.unionAll, parts)


def profile_columns(values: DataFrame) -> DataFrame:
    """Missing, distinct and padded values and the longest text of every column of :func:`column_values`."""
    text, is_text = F.col("text"), F.col("is_text")
    padded = text.startswith(" ") | text.endswith(" ")
    return values.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("is_null"), F.col("n")).otherwise(0)).alias("null_count"),
        F.count(F.when(~F.col("is_null"), 1)).alias("distinct_count"),
        F.sum(F.when(padded, F.col("n")).when(is_text, 0)).alias("padded_count"),
        F.max(F.length(text)).cast("bigint").alias("max_length"),
    )


def raw_column_profile(spark: SparkSession, folder: str, tables: Sequence[str] = RAW_TABLES) -> DataFrame:
    """Every column of the raw tables: rows, NULLs, distinct values, stray spaces and longest text."""
    values = [column_values(read_table(spark, folder, t), t) for t in tables]
    every = values[0]
    for more in values[1:]:
        every = every.unionByName(more)
    return profile_columns(every)
