"""Flattening variant arrays and objects into rows.

``flatten`` adds ``key``, ``index`` and ``value`` columns beside the parent's
columns: arrays give one row per element (``index`` from 0, ``key`` NULL),
objects one row per member (``key`` set, ``index`` NULL). Scalars, empty
containers, JSON null and SQL NULL give no rows, or a single row of NULLs
with ``outer=True``. The rows come from one generator in a projection, so
flattening never shuffles, and flattening a flattened value chains
generators in the same stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ENTRY = "struct<key: string, index: bigint, value: variant>"


def members(value: Column, mode: str = "both") -> Column:
    """Array of ``(key, index, value)`` structs for one variant.

    ``mode`` is ``both``, ``array`` or ``object``; the wrong shape gives NULL.
    """
    arr = F.try_variant_get(value, "$", "array<variant>")
    obj = F.try_variant_get(value, "$", "map<string,variant>")
    from_array = F.transform(
        arr,
        lambda x, i: F.struct(F.lit(None).cast("string").alias("key"), i.cast("bigint").alias("index"), x.alias("value")),
    )
    from_object = F.transform(
        F.map_entries(obj),
        lambda e: F.struct(e["key"].alias("key"), F.lit(None).cast("bigint").alias("index"), e["value"].alias("value")),
    )
    if mode == "array":
        return from_array
    if mode == "object":
        return from_object
    if mode != "both":
        raise ValueError(f"mode must be both, array or object, not {mode!r}")
    return F.coalesce(from_array, from_object)


def flatten(df: DataFrame, value: Column | str, mode: str = "both", outer: bool = False, prefix: str = "") -> DataFrame:
    """Add ``key``, ``index`` and ``value`` rows for each member of ``value``.

    ``prefix`` names the new columns (``f_key`` with ``prefix='f_'``), so a
    flattened value can be flattened again.
    """
    col = F.col(value) if isinstance(value, str) else value
    gen = F.explode_outer if outer else F.explode
    entry = f"{prefix}entry"
    return df.select("*", gen(members(col, mode)).alias(entry)).select(
        *[c for c in df.columns],
        F.col(f"{entry}.key").alias(f"{prefix}key"),
        F.col(f"{entry}.index").alias(f"{prefix}index"),
        F.col(f"{entry}.value").alias(f"{prefix}value"),
    )
