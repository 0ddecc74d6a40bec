"""Staged Parquet files whose fields change over time, read row by row as one value.

Exports of one table rarely keep their field names and types. A row is therefore read
as a variant record under the names of its own file; a load then finds each target
column by name, whatever the case, or by one of its former names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from .stage import relative_path


def _scan(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    # Price as text and price as a number are two fields here, so files of both kinds can be read together.
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone"))
    session.conf.set("spark.sql.caseSensitive", "true")
    return session.read.option("mergeSchema", "true").option("recursiveFileLookup", "true").parquet(f"{root.rstrip('/')}/{prefix}")


def staged_records(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """``file_path`` and ``record`` (a variant) of every row, queried in place; fields that a file lacks are null."""
    rows = _scan(spark, root, prefix)
    return rows.select(relative_path(F.col("_metadata.file_path"), root).alias("file_path"), J.record(*rows.columns).alias("record"))


def named_fields(spark: SparkSession, root: str, prefix: str, columns: Sequence[str], former: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """``file_path`` and ``columns`` as text from :func:`staged_records`.

    ``former`` lists other names that a column had. Names match without regard to case.
    """
    fields = _scan(spark, root, prefix).columns
    found = []
    for column in columns:
        names = {n.lower() for n in (column, *(former or {}).get(column, ()))}
        values = [J.text(J.get(F.col("record"), f"$['{f}']")) for f in fields if f.lower() in names]
        found.append(F.coalesce(*values, F.lit(None).cast("string")).alias(column))
    return staged_records(spark, root, prefix).select("file_path", *found)
