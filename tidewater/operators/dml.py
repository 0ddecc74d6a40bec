"""Set-based row changes as DataFrame transformations.

``update_where`` and ``delete_where`` return the new table and the changed
rows, so a caller can record those rows as one new version of a history.
A predicate that is NULL for a row neither updates nor deletes it.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.timestamps import ntz


def _holds(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> tuple[DataFrame, DataFrame]:
    """Rewrite ``assignments`` in rows where ``predicate`` holds.

    Returns the whole table after the update and the updated rows as written.
    One projection; no join.
    """
    hit = _holds(predicate)
    updated = df.select(
        *[(F.when(hit, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c) for c in df.columns]
    )
    changed = df.where(hit).select(*[(assignments[c] if c in assignments else F.col(c)).alias(c) for c in df.columns])
    return updated, changed


def delete_where(df: DataFrame, predicate: Column) -> tuple[DataFrame, DataFrame]:
    """Remove rows where ``predicate`` holds; unknown predicates keep the row."""
    hit = _holds(predicate)
    return df.where(~hit), df.where(hit)


def as_version(
    rows: DataFrame,
    version: int,
    op: str,
    key: str,
    payload: Sequence[str],
    statement_id: str | None = None,
    committed_at: _dt.datetime | None = None,
) -> DataFrame:
    """Stamp changed rows as one new version of a history."""
    stmt = statement_id or str(uuid.uuid4())
    when = committed_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    return rows.select(
        F.lit(version).cast("bigint").alias("version"),
        F.lit(stmt).alias("statement_id"),
        ntz(when).alias("committed_at"),
        F.lit(op).alias("op"),
        key,
        *payload,
    )
