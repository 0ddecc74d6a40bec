"""Merging source rows into a target table by clauses that the caller lists.

``merge`` joins source rows ``s`` to target rows ``t`` on a key and applies, to each
pair or unmatched row, the first clause whose condition holds. Conditions and values
are expressions over ``t.<column>`` and ``s.<column>``:

    merge(products, lines, "product_id", [
        delete_matched(F.col("s.discontinued")),
        update_matched(F.expr("s.changed_at > t.changed_at")),
        insert_unmatched(),
    ])

NULL keys never match. Two source rows that both change one target row are an error,
raised while the merge runs; source rows that fire no clause have no effect.

``change_clauses()`` are the three clauses a change-feed consumer uses:

============  ==========  ============  ===========================
key matched?  action      is_update     effect
============  ==========  ============  ===========================
yes           DELETE      false         delete the target row
yes           INSERT      true          overwrite every non-key column
no            INSERT      false         insert
either        other                     ignored
============  ==========  ============  ===========================

This is not an upsert: a plain insert of a key already present is ignored,
deleting and re-inserting a key in one batch removes it, and two inserts of
one new key both land.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import settings
from ..sources.stage import exists

# Parts that rows without a key are spread over; they match nothing anyway.
_SPREAD = 1024


@dataclass(frozen=True)
class Clause:
    """What happens to a matched or an unmatched row when ``condition`` holds.

    ``values`` maps target columns to expressions; columns left out keep their value on
    an update and are NULL on an insert. None takes all source columns of the same name.
    """

    action: str
    condition: Column | None = None
    values: Mapping[str, Column] | None = None


def update_matched(condition: Column | None = None, values: Mapping[str, Column] | None = None) -> Clause:
    return Clause("update", condition, values)


def delete_matched(condition: Column | None = None) -> Clause:
    return Clause("delete", condition)


def insert_unmatched(condition: Column | None = None, values: Mapping[str, Column] | None = None) -> Clause:
    return Clause("insert", condition, values)


def merge(
    target: DataFrame, source: DataFrame, on: str | Sequence[str], clauses: Sequence[Clause], source_repeats: bool = True
) -> DataFrame:
    """``target`` after merging ``source`` into it; one join, whatever the number of clauses.

    ``source_repeats`` may be False if no two source rows share a key: rows then need
    not be compared after the join, which spares a shuffle.
    """
    keys = [on] if isinstance(on, str) else list(on)
    names = [f"_k{i}" for i in range(len(keys))] + ["_part"]

    def side(df: DataFrame, name: str) -> DataFrame:
        no_key = F.lit(False)
        for k in keys:
            no_key = no_key | F.col(k).isNull()
        plain = [f.name for f in df.schema if not isinstance(f.dataType, (T.MapType, T.VariantType))]
        spread = F.when(no_key, F.pmod(F.xxhash64(*plain), F.lit(_SPREAD))).otherwise(0)
        return df.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], spread.alias("_part"), F.struct(*df.columns).alias(name))

    rows = side(target, "t")
    if source_repeats:
        # Target rows may share a key too, so they are numbered within it.
        rows = rows.withColumn("_row", F.row_number().over(Window.partitionBy(*names).orderBy("_part")))
    pairs = rows.join(side(source, "s"), names, "full")

    t, s = F.col("t").isNotNull(), F.col("s").isNotNull()
    fires = [
        F.when((~t if c.action == "insert" else t & s) & (F.lit(True) if c.condition is None else c.condition), i)
        for i, c in enumerate(clauses)
    ]
    pairs = pairs.withColumn("_clause", F.coalesce(*fires, F.lit(None).cast("int")))
    if source_repeats:
        pairs = _one_change_each(pairs, names)

    deletes = [i for i, c in enumerate(clauses) if c.action == "delete"]
    stays = t & ~F.coalesce(F.col("_clause").isin(deletes), F.lit(False))
    kept = pairs.where(stays | (~t & F.col("_clause").isNotNull()))
    return kept.select(*[_value(name, target, source, clauses) for name in target.columns])


def _one_change_each(pairs: DataFrame, names: Sequence[str]) -> DataFrame:
    """Of a target row's pairs with source rows, the one that fires a clause; an error if several do."""
    own = Window.partitionBy(*names, "_row").orderBy(F.col("_clause").asc_nulls_last())
    whole = own.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pairs = pairs.select("*", F.count("_clause").over(whole).alias("_fired"), F.row_number().over(own).alias("_place"))
    matched = F.col("t").isNotNull()
    text = F.concat_ws(", ", *[F.col(n).cast("string") for n in names[:-1]])
    error = F.raise_error(F.concat(F.lit("merge: several change rows for key "), text)).cast("int")
    return pairs.where(~matched | (F.col("_place") == 1)).withColumn(
        "_clause", F.when(matched & (F.col("_fired") > 1), error).otherwise(F.col("_clause"))
    )


def _value(name: str, target: DataFrame, source: DataFrame, clauses: Sequence[Clause]) -> Column:
    """A target column after the merge."""
    out = F.when(F.lit(False), F.col(f"t.`{name}`"))
    for i, c in enumerate(clauses):
        if c.action == "delete":
            continue
        new = c.values.get(name) if c.values is not None else F.col(f"s.`{name}`") if name in source.columns else None
        if new is not None:
            out = out.when(F.col("_clause") == i, new.cast(target.schema[name].dataType))
    return out.otherwise(F.col(f"t.`{name}`")).alias(name)


def change_clauses() -> list[Clause]:
    """The clauses of a change-feed consumer; see the module notes."""
    action, update = F.col("s.action"), F.col("s.is_update")
    return [
        delete_matched((action == "DELETE") & ~update),
        update_matched((action == "INSERT") & update),
        insert_unmatched((action == "INSERT") & ~update),
    ]


def merge_changes(target: DataFrame, changes: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Apply net change rows (``action``, ``is_update``) to ``target``, or to its ``key`` and ``columns``."""
    return merge(target if columns is None else target.select(key, *columns), changes, key, change_clauses())


def new_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The rows that an append-only merge adds: those whose key is not in ``target``.

    Every batch row is a plain insert, so only the third clause can fire.
    Several rows of one new key in a batch are all added.
    """
    return batch.join(target.select(key), key, "left_anti")


class KeyedTable:
    """A Parquet table partitioned by a hash of its key, changed by merges.

    A merge reads and rewrites only the partitions that hold keys of its source rows.
    Partitions are replaced one after the other, so a merge that died halfway must be
    repeated with the same rows; this is harmless for clauses that do nothing or the
    same when applied again, such as upserts and the net changes of a feed.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, schema: str, partitions: int = 16):
        self.spark, self.path, self.key, self.partitions = spark, path.rstrip("/"), key, partitions
        self.columns = spark.createDataFrame([], schema).schema
        self._stored = f"{schema}, no_row boolean, part int"

    def _parts(self) -> DataFrame:
        if not exists(self.spark, self.path):
            return self.spark.createDataFrame([], self._stored)
        return self.spark.read.schema(self._stored).parquet(self.path)

    def is_stored(self) -> bool:
        """Whether the table was written before."""
        return exists(self.spark, self.path)

    def table(self) -> DataFrame:
        """The rows as of the last merge."""
        return self._parts().where("no_row is null").select(*self.columns.names)

    def _part(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.partitions)).alias("part")

    def _rows_in(self, parts: Sequence[int]) -> DataFrame:
        return self._parts().where(F.col("part").isin(list(parts)) & F.col("no_row").isNull()).select(*self.columns.names)

    def _replace(self, parts: Sequence[int], rows: DataFrame, gather: bool = True) -> None:
        """Make ``rows`` the content of ``parts``.

        They are gathered by partition first, which gives few files. Otherwise each task
        writes a file per partition of its rows, and no row moves.
        """
        rows = rows.select("*", F.lit(None).cast("boolean").alias("no_row"), self._part())
        # A partition without rows would be left as it was, so each gets a mark as well.
        marks = self.spark.range(1).select(F.explode(F.array(*map(F.lit, parts))).alias("part"), F.lit(True).alias("no_row"))
        every = rows.unionByName(marks, allowMissingColumns=True)
        if gather:
            # Unlike a plain repartition, a rebalance may split a large partition over several tasks.
            every = every.hint("rebalance", "part")
        with settings(self.spark, {"spark.sql.maxConcurrentOutputFileWriters": str(self.partitions)}):  # else tasks sort their rows
            every.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(self.path, compression="zstd")

    def fill(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table; keys may repeat."""
        self._replace(range(self.partitions), rows.select(*self.columns.names), gather=False)

    def shuffled(self, rows: DataFrame) -> DataFrame:
        """``rows`` dealt over tasks by key, as any other shuffle by key deals them, so that none is repeated."""
        return rows.repartition(int(self.spark.conf.get("spark.sql.shuffle.partitions")), self.key)

    def by_key(self) -> DataFrame:
        """The rows as of the last merge, shuffled by key once and kept on the executors' disks until unpersisted."""
        return self.shuffled(self.table()).persist(StorageLevel.DISK_ONLY)

    def rewrite(self, keys: DataFrame, change: Callable[[DataFrame], DataFrame], rows: DataFrame | None = None) -> list[int]:
        """Replace the partitions that hold ``keys`` by ``change`` of their rows; returns those partitions.

        ``change`` may only add rows with one of the ``keys``. ``rows`` may be what
        ``by_key`` returned, if the table is as it was then.
        """
        parts = sorted(r.part for r in keys.select(self._part()).distinct().collect())  # at most ``partitions`` rows
        if parts:
            held = self._rows_in(parts) if rows is None else rows.where(self._part().isin(parts))
            self._replace(parts, change(held), gather=rows is None)
        return parts

    def merge(self, source: DataFrame, clauses: Sequence[Clause]) -> list[int]:
        """Merge ``source`` and return the partitions that were rewritten."""
        per_key = source.groupBy(self.key).count().groupBy(self._part()).agg(F.max(F.when(F.col(self.key).isNotNull(), F.col("count"))).alias("most"))
        found = dict(per_key.collect())
        touched, repeats = sorted(found), any(n is not None and n > 1 for n in found.values())
        if touched:
            self._replace(touched, merge(self._rows_in(touched), source, self.key, clauses, repeats))
        return touched
