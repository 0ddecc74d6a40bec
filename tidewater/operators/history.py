"""Table history: a change log read as versions of a table.

A history is a DataFrame of captured row changes. Each row carries the row
key, the table version made by one statement (``version``, ``statement_id``,
``committed_at``), the operation (``op``: INSERT, UPDATE or DELETE) and the
row payload: INSERT and UPDATE carry the row as written, DELETE the row as it
was. A key changes at most once per version.

Every function here is a declarative plan over the whole history. A snapshot
is one partial-then-final aggregation per key (``max_by`` over the version),
so a key with many changes is combined map-side before the shuffle; version
metadata is aggregated to one row per version before it is ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timestamps import ntz
from .joins import maybe_broadcast

OPS = ("INSERT", "UPDATE", "DELETE")


def distinct_changes(log: DataFrame, change_id: str = "change_id") -> DataFrame:
    """One row per captured change: copies delivered twice are identical."""
    return log.dropDuplicates([change_id])


def check_change_log(
    log: DataFrame,
    key: str = "bike_id",
    change_id: str = "change_id",
    version: str = "version",
    statement: str = "statement_id",
    committed: str = "committed_at",
    op: str = "op",
) -> tuple[DataFrame, DataFrame]:
    """Split a deduplicated change log into clean history and a quarantine.

    Rules: at most one change per (key, version); each version has exactly one
    statement id and one commit time; commit time does not fall as the version
    rises; ``op`` is one of INSERT, UPDATE, DELETE. The quarantine carries the
    offending rows with a ``violation`` text.
    """
    changes = distinct_changes(log, change_id)
    per_version = changes.groupBy(version).agg(
        F.countDistinct(statement).alias("_n_stmt"),
        F.countDistinct(committed).alias("_n_commit"),
        F.min(committed).alias("_first_commit"),
        F.max(committed).alias("_last_commit"),
    )
    # One row per version: ordering them is metadata work, not data rows.
    running = Window.orderBy(version).rowsBetween(Window.unboundedPreceding, -1)
    per_version = per_version.withColumn(
        "_version_violation",
        F.when((F.col("_n_stmt") != 1) | (F.col("_n_commit") != 1), F.lit("version has several statements or commit times"))
        .when(F.col("_first_commit") < F.max("_last_commit").over(running), F.lit("commit time falls as version rises")),
    ).select(version, "_version_violation")
    # Keys changed more than once in a version: a partial aggregation, so a
    # hot key is counted map-side; the (normally empty) result is joined back.
    repeated = (
        changes.groupBy(key, version).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(
            key, version, F.lit("several changes of one key in one version").alias("_key_violation")
        )
    )
    checked = (
        changes.join(per_version, version, "left")
        .join(maybe_broadcast(repeated), [key, version], "left")
        .withColumn(
            "violation",
            F.coalesce(
                F.when(~F.col(op).isin(*OPS) | F.col(op).isNull(), F.lit("unknown op")),
                F.col("_key_violation"),
                F.col("_version_violation"),
            ),
        )
        .drop("_version_violation", "_key_violation")
    )
    clean = checked.where(F.col("violation").isNull()).select(*log.columns)
    quarantine = checked.where(F.col("violation").isNotNull()).select(*log.columns, "violation")
    return clean, quarantine


def versions(
    history: DataFrame,
    version: str = "version",
    statement: str = "statement_id",
    committed: str = "committed_at",
) -> DataFrame:
    """One row per version with its statement and commit time."""
    return history.groupBy(version).agg(F.min(statement).alias(statement), F.min(committed).alias(committed))


def version_at(history: DataFrame, at, version: str = "version", committed: str = "committed_at"):
    """Greatest version committed at or before ``at``; None before the first."""
    row = history.where(F.col(committed) <= ntz(at)).agg(F.max(version)).first()
    return row[0]


def latest_version(history: DataFrame, version: str = "version"):
    """Greatest version in the history."""
    return history.agg(F.max(version)).first()[0]


def version_of_statement(history: DataFrame, statement_id: str, version: str = "version", statement: str = "statement_id"):
    """The version a statement made; an unknown statement id is an error."""
    row = history.where(F.col(statement) == F.lit(statement_id)).agg(F.min(version)).first()
    if row[0] is None:
        raise ValueError(f"unknown statement id: {statement_id!r}")
    return row[0]


def _latest_state(history: DataFrame, key: str, payload: Sequence[str], version: str, op: str, upto: Column | None) -> DataFrame:
    state = F.struct(F.col(op).alias("op"), *[F.col(c) for c in payload])
    rows = history if upto is None else history.where(upto)
    return rows.groupBy(key).agg(F.max_by(state, F.col(version)).alias("_s"))


def snapshot(
    history: DataFrame,
    at_version,
    key: str,
    payload: Sequence[str],
    version: str = "version",
    op: str = "op",
    inclusive: bool = True,
) -> DataFrame:
    """The table as it stood at ``at_version`` (including it, or just before).

    Per key, the change with the greatest version not above (or below) the
    bound; the key is present unless that change is a DELETE.
    """
    bound = F.col(version) <= F.lit(at_version) if inclusive else F.col(version) < F.lit(at_version)
    latest = _latest_state(history, key, payload, version, op, bound)
    return latest.where(F.col("_s.op") != "DELETE").select(key, *[F.col(f"_s.{c}").alias(c) for c in payload])


def undo_version(
    history: DataFrame, undone: int | None, key: str, payload: Sequence[str], version: str = "version", op: str = "op"
) -> DataFrame:
    """The latest table with the changes of version ``undone`` taken back.

    A key last changed by that version returns to its state before it, which may
    be absence; keys changed again later stay as they are. ``restored`` marks the
    former. Both states come out of one aggregation. Without a version, nothing is undone.
    """
    v = F.col(version)
    at = F.lit(undone).cast("bigint")
    state = F.struct(F.col(op).alias("op"), *[F.col(c) for c in payload])
    per_key = history.groupBy(key).agg(
        F.max(v).alias("_last"),
        F.max_by(F.when(v < at, state), F.when(v < at, v)).alias("_before"),
        F.max_by(state, v).alias("_latest"),
    )
    back = F.coalesce(F.col("_last") == at, F.lit(False))
    chosen = per_key.select(key, F.when(back, F.col("_before")).otherwise(F.col("_latest")).alias("_s"), back.alias("restored"))
    return chosen.where(F.col("_s.op") != "DELETE").select(key, *[F.col(f"_s.{c}").alias(c) for c in payload], "restored")


def _same(payload: Sequence[str], a: str, b: str) -> Column:
    cond = F.lit(True)
    for c in payload:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def changed_since(history: DataFrame, from_version, to_version, key: str, version: str = "version") -> DataFrame:
    """Rows of the keys changed in (from_version, to_version], up to
    to_version.

    A consumer that runs often sees few changed keys: the semi-join keeps
    only those keys' rows, so the shuffle that follows carries them instead
    of the whole history, and adaptive execution broadcasts the key set
    when it is small.
    """
    window = (F.col(version) > F.lit(from_version)) & (F.col(version) <= F.lit(to_version))
    keys = history.where(window).select(key).distinct()
    return history.where(F.col(version) <= F.lit(to_version)).join(keys, key, "left_semi")


def net_changes(
    history: DataFrame,
    from_version,
    to_version,
    key: str,
    payload: Sequence[str],
    version: str = "version",
    op: str = "op",
) -> DataFrame:
    """Net changes between two versions, as INSERT and DELETE rows.

    Compares the table at ``from_version`` with the table at ``to_version``
    per key: only after gives an insert, only before a delete, both with a
    different payload (NULL equal to NULL) a delete of the old row and an
    insert of the new one, both flagged ``is_update``. Only keys changed after
    ``from_version`` are compared, and both states come out of one
    aggregation, so no join of two snapshots is needed.
    """
    state = F.struct(F.col(op).alias("op"), *[F.col(c) for c in payload])
    before = F.col(version) <= F.lit(from_version)
    agg = (
        history.where(F.col(version) <= F.lit(to_version))
        .groupBy(key)
        .agg(
            F.max(version).alias("_last"),
            F.max_by(F.when(before, state), F.when(before, F.col(version))).alias("_a"),
            F.max_by(state, F.col(version)).alias("_b"),
        )
        .where(F.col("_last") > F.lit(from_version))
    )
    a_in = F.col("_a").isNotNull() & (F.col("_a.op") != "DELETE")
    b_in = F.col("_b").isNotNull() & (F.col("_b.op") != "DELETE")
    both = a_in & b_in
    differ = both & ~_same(payload, "_a", "_b")

    def row(side: str, action: str, upd: Column) -> Column:
        return F.struct(
            *[F.col(f"{side}.{c}").alias(c) for c in payload],
            F.lit(action).alias("action"),
            upd.alias("is_update"),
        )

    rows = F.array(
        F.when(a_in & (~b_in | differ), row("_a", "DELETE", differ)),
        F.when(b_in & (~a_in | differ), row("_b", "INSERT", differ)),
    )
    return agg.select(key, F.inline(F.filter(rows, lambda r: r.isNotNull())))


def append_only_changes(
    history: DataFrame,
    from_version,
    key: str,
    payload: Sequence[str],
    version: str = "version",
    op: str = "op",
) -> DataFrame:
    """Rows inserted after ``from_version``, as first inserted.

    An append-only feed is a filter on the history: no snapshot is needed.
    """
    return history.where((F.col(version) > F.lit(from_version)) & (F.col(op) == "INSERT")).select(
        key, version, *payload, F.lit("INSERT").alias("action"), F.lit(False).alias("is_update")
    )


def net_change_counts(
    history: DataFrame,
    boundaries: Sequence[int],
    key: str,
    payload: Sequence[str],
    version: str = "version",
    op: str = "op",
) -> DataFrame:
    """Net change counts of consecutive version ranges, in one pass.

    ``boundaries`` b0 < b1 < ... < bn define ranges (b0, b1], (b1, b2], ...;
    the result has one row per range k = 1..n that changed anything:
    ``segment``, ``inserts``, ``updates``, ``deletes``, counted as
    ``classify_changes`` counts the net changes of that range. Each key's
    last state per range comes from a partial aggregation, and the state
    before a range is the previous range's state of the same key (a window
    over a key's few ranges), so every range is classified without reading
    the history once per range.
    """
    bounds = [int(b) for b in boundaries]
    v = F.col(version)
    seg = F.lit(0)
    for k, b in enumerate(bounds[:-1], start=1):
        seg = F.when(v > F.lit(b), F.lit(k)).otherwise(seg)
    rows = history.where(v <= F.lit(bounds[-1])).withColumn("_seg", seg)
    state = F.struct(F.col(op).alias("op"), *[F.col(c) for c in payload])
    last = rows.groupBy(key, "_seg").agg(F.max_by(state, v).alias("_b"))
    prev = last.withColumn("_a", F.lag("_b").over(Window.partitionBy(key).orderBy("_seg"))).where(F.col("_seg") > 0)
    a_in = F.col("_a").isNotNull() & (F.col("_a.op") != "DELETE")
    b_in = F.col("_b.op") != "DELETE"
    differ = a_in & b_in & ~_same(payload, "_a", "_b")
    return prev.groupBy(F.col("_seg").alias("segment")).agg(
        F.count_if(~a_in & b_in).cast("bigint").alias("inserts"),
        F.count_if(differ).cast("bigint").alias("updates"),
        F.count_if(a_in & ~b_in).cast("bigint").alias("deletes"),
    )


def net_change_counts_by_offset(
    history: DataFrame,
    offsets: dict[str, int],
    to_version,
    key: str,
    payload: Sequence[str],
    version: str = "version",
    op: str = "op",
) -> DataFrame:
    """Net change counts from several consumers' offsets to one version.

    One aggregation per key yields the state at ``to_version`` and the state
    at every offset, so each consumer's inserts, updates and deletes (as
    ``classify_changes`` counts them) come from a single pass over the
    history. Rows: ``consumer``, ``change_kind``, ``bikes``.
    """
    v = F.col(version)
    state = F.struct(F.col(op).alias("op"), *[F.col(c) for c in payload])
    names = list(offsets)
    aggs = [F.max_by(state, v).alias("_b")]
    for i, name in enumerate(names):
        before = v <= F.lit(offsets[name])
        aggs.append(F.max_by(F.when(before, state), F.when(before, v)).alias(f"_a{i}"))
    per_key = history.where(v <= F.lit(to_version)).groupBy(key).agg(*aggs)
    b_in = F.col("_b").isNotNull() & (F.col("_b.op") != "DELETE")
    counts = []
    for i in range(len(names)):
        a = f"_a{i}"
        a_in = F.col(a).isNotNull() & (F.col(f"{a}.op") != "DELETE")
        differ = a_in & b_in & ~_same(payload, a, "_b")
        counts += [
            F.count_if(~a_in & b_in).alias(f"i{i}"),
            F.count_if(differ).alias(f"u{i}"),
            F.count_if(a_in & ~b_in).alias(f"d{i}"),
        ]
    one = per_key.agg(*counts)
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("consumer"), F.lit(kind).alias("change_kind"), F.col(f"{c}{i}").cast("bigint").alias("bikes"))
            for i, n in enumerate(names)
            for kind, c in (("insert", "i"), ("update", "u"), ("delete", "d"))
        ]
    )
    return one.select(F.inline(rows))


def classify_changes(net: DataFrame) -> DataFrame:
    """Count net changes by kind; three rows, zeros included.

    An update is a DELETE and INSERT pair flagged ``is_update`` and counts once.
    One aggregation gives the three counts, ``stack`` turns them into rows.
    """
    ins = (F.col("action") == "INSERT") & ~F.col("is_update")
    dele = (F.col("action") == "DELETE") & ~F.col("is_update")
    upd = (F.col("action") == "INSERT") & F.col("is_update")
    counts = net.agg(
        F.count_if(ins).alias("insert"), F.count_if(upd).alias("update"), F.count_if(dele).alias("delete")
    )
    return counts.select(
        F.expr("stack(3, 'insert', `insert`, 'update', `update`, 'delete', `delete`) as (change_kind, bikes)")
    ).select("change_kind", F.col("bikes").cast("bigint"))


def version_summary(
    history: DataFrame,
    version: str = "version",
    statement: str = "statement_id",
    committed: str = "committed_at",
    op: str = "op",
) -> DataFrame:
    """Per version: its statement, commit time and changes by operation."""
    return history.groupBy(version).agg(
        F.min(statement).alias(statement),
        F.min(committed).alias(committed),
        F.count_if(F.col(op) == "INSERT").cast("bigint").alias("inserts"),
        F.count_if(F.col(op) == "UPDATE").cast("bigint").alias("updates"),
        F.count_if(F.col(op) == "DELETE").cast("bigint").alias("deletes"),
    )


def fold_history(
    history: DataFrame,
    horizon_version,
    key: str,
    payload: Sequence[str],
    version: str = "version",
    op: str = "op",
) -> DataFrame:
    """Fold history up to ``horizon_version`` into one base version.

    The base holds the table at the horizon as INSERT rows stamped with the
    horizon version; every later change is kept as it was. Snapshots at the
    horizon or later are unchanged; earlier ones can no longer be read.
    """
    base = snapshot(history, horizon_version, key, payload, version, op).select(
        key, F.lit(horizon_version).cast("bigint").alias(version), F.lit("INSERT").alias(op), *payload
    )
    later = history.where(F.col(version) > F.lit(horizon_version)).select(key, version, op, *payload)
    return base.unionByName(later)


def retention_horizon(now, retention, oldest_offset_at=None, max_extension=None):
    """Oldest readable time: ``now - retention``, reached back to the oldest
    pending offset but never beyond ``now - max_extension``."""
    horizon = now - retention
    if oldest_offset_at is not None and max_extension is not None:
        horizon = min(horizon, max(oldest_offset_at, now - max_extension))
    return horizon


def validity_intervals(
    history: DataFrame,
    key: str,
    value: str,
    version: str = "version",
    op: str = "op",
) -> DataFrame:
    """Intervals of versions during which a key is present with one value.

    An interval starts where the key appears or its value changes (NULL equal
    to NULL) and ends, exclusively, at the next such event or at the version
    that deletes the key; it stays open (NULL end) at the latest version.
    Both windows share one partitioning by key.
    """
    w = Window.partitionBy(key).orderBy(version)
    present = F.col(op) != "DELETE"
    marked = history.select(key, version, value, present.alias("_in")).withColumn(
        "_prev_in", F.coalesce(F.lag("_in").over(w), F.lit(False))
    ).withColumn("_prev_value", F.lag(value).over(w))
    events = marked.where(
        (F.col("_in") != F.col("_prev_in")) | (F.col("_in") & ~F.col(value).eqNullSafe(F.col("_prev_value")))
    )
    return (
        events.withColumn("valid_to", F.lead(version).over(w))
        .where(F.col("_in"))
        .select(key, F.col(version).alias("valid_from"), "valid_to", value)
    )
