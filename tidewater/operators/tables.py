"""Writing rows into declared tables: by position, typed, with defaults.

A declared table is a list of ``(name, type)`` columns, some with a default
expression. Rows are matched to columns by position (an insert of a query
result), or by name with missing columns taking their default or NULL.
Values are converted to the declared type; a value that does not convert,
or text longer than a declared ``varchar(n)``, fails the write instead of
silently becoming NULL. The checks are column expressions evaluated in the
write's own tasks.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.convert import to_boolean, to_decimal

_VARCHAR = re.compile(r"^varchar\((\d+)\)$", re.IGNORECASE)


def _converted(value: Column, target: str) -> Column:
    """``value`` as ``target``: numbers round half away from zero, also from text."""
    kind = target.replace(" ", "").lower()
    if kind in ("tinyint", "smallint", "int", "bigint"):
        return to_decimal(value.cast("string")).try_cast(kind)
    if kind.startswith("decimal"):
        return to_decimal(value.cast("string"), kind)
    return to_boolean(value.cast("string")) if kind == "boolean" else value.try_cast(target)


def _conform(value: Column, name: str, type_: str) -> Column:
    m = _VARCHAR.match(type_.replace(" ", ""))
    target = "string" if m else type_
    cast = _converted(value, target)
    bad = value.isNotNull() & cast.isNull()
    checked = F.when(bad, F.raise_error(F.concat(F.lit(f"value does not fit {type_} in column {name}: "), value.cast("string"))))
    if m:
        too_long = F.length(cast) > int(m.group(1))
        checked = checked.when(too_long, F.raise_error(F.lit(f"value longer than {m.group(1)} in column {name}")))
    return checked.otherwise(cast).cast(target)


def conform(
    df: DataFrame,
    columns: Sequence[tuple[str, str]],
    *,
    by_position: bool = True,
    defaults: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Rows of ``df`` shaped as the declared ``columns``.

    By position, the i-th column of ``df`` fills the i-th declared column.
    By name, declared columns missing from ``df`` take their default (or NULL).
    """
    defaults = defaults or {}
    if by_position:
        if len(df.columns) > len(columns):
            raise ValueError(f"{len(df.columns)} values for {len(columns)} columns")
        sources = {name: F.col(f"`{src}`") for (name, _), src in zip(columns, df.columns)}
    else:
        lower = {c.lower(): c for c in df.columns}
        sources = {name: F.col(f"`{lower[name.lower()]}`") for name, _ in columns if name.lower() in lower}
    out = []
    for name, type_ in columns:
        value = sources.get(name, defaults.get(name, F.lit(None)))
        out.append(_conform(value, name, type_).alias(name))
    return df.select(*out)


def insert_into(df: DataFrame, path: str, columns: Sequence[tuple[str, str]], **kw) -> None:
    """Append ``df`` to the Parquet table at ``path`` after ``conform``."""
    conform(df, columns, **kw).write.mode("append").parquet(path)
