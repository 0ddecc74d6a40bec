"""Jobs over the tracked bike table's change log.

The log (``bike_changes``) holds one row per captured row change, possibly
delivered twice and out of version order. These jobs clean it, read the table
as of a statement, compute net and append-only change feeds for consumers,
keep a type 1 dimension in step, fold old history and report on versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timestamps import ntz
from ..operators import consume as C
from ..operators import dml
from ..operators import history as H
from ..operators.runs import RunTable
from ..operators.stored_history import StoredHistory
from ..session import read_table, run_folder, write_table

KEY = "bike_id"
PAYLOAD = ["brand", "model", "frame", "frame_size", "wheel_size", "number_of_gears", "price"]
TABLE_COLUMNS = [KEY, *PAYLOAD]

# Offsets and statements used by the reports, named by the time they stand for.
CONSUMER_OFFSET_AT = dt.datetime(2025, 3, 1)
STATEMENT_AT = dt.datetime(2025, 4, 1)
MISTAKE_BEFORE = dt.datetime(2025, 5, 1)


def history(spark: SparkSession, folder: str) -> DataFrame:
    """The bike history: the change log with each change once."""
    return H.distinct_changes(read_table(spark, folder, "bike_changes"))


def _snapshot(hist: DataFrame, version, inclusive: bool = True) -> DataFrame:
    return H.snapshot(hist, version, KEY, PAYLOAD, inclusive=inclusive)


def change_log_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean history with integrity checks; breaking rows go to a quarantine."""
    clean, quarantine = H.check_change_log(read_table(spark, folder, "bike_changes"), key=KEY)
    out = run_folder(spark, "change_log_clean")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return write_table(clean, f"{out}/history")


def bike_changes_net(spark: SparkSession, folder: str) -> DataFrame:
    """Net changes from the consumer offset to the latest version."""
    hist = history(spark, folder)
    start, end = H.version_at(hist, CONSUMER_OFFSET_AT), H.latest_version(hist)
    return H.net_changes(hist, start if start is not None else 0, end, KEY, PAYLOAD)


def bike_changes_append_only(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inserted after the consumer offset, as first inserted."""
    hist = history(spark, folder)
    start = H.version_at(hist, CONSUMER_OFFSET_AT)
    return H.append_only_changes(hist, start if start is not None else 0, KEY, PAYLOAD)


def bike_changes_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Pending net changes counted as inserted, updated and deleted bikes.

    Counted straight from the per-key states, without building the change rows.
    """
    hist = history(spark, folder)
    start, end = H.version_at(hist, CONSUMER_OFFSET_AT), H.latest_version(hist)
    counts = H.net_change_counts_by_offset(hist, {"pending": start if start is not None else 0}, end, KEY, PAYLOAD)
    return counts.select("change_kind", "bikes")


def bike_dim_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1 bike dimension: seeded at version 1, then merged run by run.

    A run falls on the first of every month within the commit span; a last run
    takes the dimension to the latest version, so nothing is left pending. The
    result equals the table at the latest version whatever the run boundaries are.
    """
    out = run_folder(spark, "bike_dim_sync")
    hist = write_table(history(spark, folder), f"{out}/history")
    sync = C.DimensionSync(spark, out, KEY, PAYLOAD)
    sync.seed(hist, 1)
    span = hist.agg(F.min("committed_at"), F.max("committed_at")).first()
    C.catch_up(sync, hist, C.newest_versions(hist, monthly_runs(*span)))
    sync.run(hist, H.latest_version(hist))
    return sync.table()


def monthly_runs(first: dt.datetime, until: dt.datetime) -> list[dt.datetime]:
    """The first of every month after ``first``, up to ``until``."""
    months = range(first.year * 12 + first.month, until.year * 12 + until.month)
    return [dt.datetime(m // 12, m % 12 + 1, 1) for m in months]


def weekly_runs(first: dt.datetime, until: dt.datetime) -> list[dt.datetime]:
    """Run times one week apart from ``first`` up to ``until``."""
    out, cur = [], first
    while cur <= until:
        out.append(cur)
        cur += dt.timedelta(weeks=1)
    return out


def _weekly_consumer(spark: SparkSession, folder: str) -> C.DimensionSync:
    """The weekly consumer after its last run.

    Every run that finds new versions merges them and commits its offset.
    """
    out = run_folder(spark, "bike_changes_consume")
    hist = write_table(history(spark, folder), f"{out}/history")
    sync = C.DimensionSync(spark, out, KEY, PAYLOAD)
    sync.seed(hist, 1)
    runs = weekly_runs(dt.datetime(2025, 1, 8), dt.datetime(2025, 7, 6))
    C.catch_up(sync, hist, C.newest_versions(hist, runs))
    return sync


def bike_changes_consume(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly consumer runs: what each applied run merged into the dimension."""
    return C.run_records(_weekly_consumer(spark, folder))


def bike_changes_consume_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension as the weekly consumer's last run leaves it."""
    return _weekly_consumer(spark, folder).table()


def bike_changes_multi_consumer(spark: SparkSession, folder: str) -> DataFrame:
    """Two consumers, each with its own offset, reading to the latest version.

    Each consumer keeps its own offset record; reading never moves either
    offset. Both consumers' counts come from one pass over the history.
    """
    hist = history(spark, folder)
    end = H.latest_version(hist)
    times = {"early": dt.datetime(2025, 2, 1), "late": dt.datetime(2025, 5, 1)}
    out = run_folder(spark, "bike_changes_multi_consumer")
    offsets = {}
    for name, at in times.items():
        start = H.version_at(hist, at)
        RunTable(spark, f"{out}/{name}", C.RUN_COLUMNS).add(run_at=at, to_version=start)
        offsets[name] = start if start is not None else 0
    return H.net_change_counts_by_offset(hist, offsets, end, KEY, PAYLOAD)


def _statement_version(hist: DataFrame) -> int:
    at = H.version_at(hist, STATEMENT_AT)
    stmt = hist.where(F.col("version") == at).agg(F.min("statement_id")).first()[0]
    return H.version_of_statement(hist, stmt)


def bike_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The table including the effect of the chosen statement."""
    hist = history(spark, folder)
    return _snapshot(hist, _statement_version(hist))


def bike_snapshot_before(spark: SparkSession, folder: str) -> DataFrame:
    """The table just before the chosen statement ran."""
    hist = history(spark, folder)
    return _snapshot(hist, _statement_version(hist), inclusive=False)


def bike_history_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions with their statement and changes by operation."""
    return H.version_summary(history(spark, folder))


def history_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Fold history older than one day before the newest commit.

    The folded history replaces the stored one, which can then not be read
    before its horizon.
    """
    hist = history(spark, folder)
    now = hist.agg(F.max("committed_at")).first()[0]
    horizon = H.retention_horizon(now, dt.timedelta(days=1))
    base = H.version_at(hist, horizon) or 1
    stored = StoredHistory(spark, run_folder(spark, "history_retention"), KEY, PAYLOAD)
    stored.write(hist)
    stored.fold(base)
    return stored.rows()


def change_offset_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Consumers whose offset fell outside retained history.

    One aggregation finds, per consumer, the greatest version committed at or
    before its offset time and that version's commit time (commit times rise
    with the version), together with the newest commit.
    """
    hist = history(spark, folder)
    consumers = {
        "c1": dt.datetime(2025, 1, 15),
        "c2": dt.datetime(2025, 3, 1),
        "c3": dt.datetime(2025, 6, 20),
        "c4": dt.datetime(2025, 6, 29),
    }
    aggs = [F.max("committed_at").alias("now")]
    for name, at in consumers.items():
        hit = F.col("committed_at") <= ntz(at)
        aggs += [F.max(F.when(hit, F.col("version"))).alias(f"{name}_v"), F.max(F.when(hit, F.col("committed_at"))).alias(f"{name}_t")]
    one = hist.agg(*aggs)
    oldest = F.least(*[F.col(f"{n}_t") for n in consumers])
    horizon = F.least(
        F.col("now") - F.expr("INTERVAL 1 DAY"),
        F.greatest(oldest, F.col("now") - F.expr("INTERVAL 14 DAYS")),
    )
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("consumer"), F.col(f"{n}_v").alias("offset_version"), F.col(f"{n}_t").alias("offset_at"))
            for n in consumers
        ]
    )
    return one.select(horizon.alias("_h"), F.inline(rows)).select(
        "consumer", "offset_version", "offset_at", (F.col("offset_at") < F.col("_h")).alias("stale")
    )


def bike_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Price validity intervals per bike, by version."""
    return H.validity_intervals(history(spark, folder), KEY, "price")


def bike_clone_before_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Clone the table before the chosen statement, then change the clone only."""
    hist = history(spark, folder)
    out = run_folder(spark, "bike_clone")
    clone = write_table(_snapshot(hist, _statement_version(hist), inclusive=False), f"{out}/clone/v0")
    changed, _ = dml.update_where(clone, F.col("brand") == "Tarrow", {"frame": F.lit("Steel")})
    return write_table(changed, f"{out}/clone/v1")


def bike_undo_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Undo the statement with the most updates before May, keeping later changes.

    The restored table is written beside the history, which stays readable.
    """
    hist = history(spark, folder)
    updates = H.version_summary(hist).where((F.col("version") > 1) & (F.col("committed_at") < ntz(MISTAKE_BEFORE)) & (F.col("updates") > 0))
    worst = updates.orderBy(F.desc("updates"), "version").select("version").first()
    restored = H.undo_version(hist, worst["version"] if worst else None, KEY, PAYLOAD)
    return write_table(restored, f"{run_folder(spark, 'bike_undo')}/bikes")


def bike_update_where(spark: SparkSession, folder: str) -> DataFrame:
    """Set the frame of every current Brannock bike; record it as a version."""
    hist = history(spark, folder)
    latest = H.latest_version(hist)
    current = _snapshot(hist, latest)
    updated, changed = dml.update_where(current, F.col("brand") == "Brannock", {"frame": F.lit("Aluminum")})
    out = run_folder(spark, "bike_update_where")
    dml.as_version(changed, latest + 1, "UPDATE", KEY, PAYLOAD).write.mode("append").parquet(f"{out}/history_changes")
    return updated


def bike_delete_where(spark: SparkSession, folder: str) -> DataFrame:
    """Delete current bikes priced above 5000; NULL prices stay."""
    hist = history(spark, folder)
    latest = H.latest_version(hist)
    kept, deleted = dml.delete_where(_snapshot(hist, latest), F.col("price") > 5000)
    out = run_folder(spark, "bike_delete_where")
    dml.as_version(deleted, latest + 1, "DELETE", KEY, PAYLOAD).write.mode("append").parquet(f"{out}/history_changes")
    return kept


def change_capture_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How late each version's changes reached the change log.

    A consumer that applies whole versions must wait for a version's last
    change; this reports, per version, its distinct changes, how many were
    captured more than an hour after the commit, and the largest delay in
    seconds. One partial aggregation per version.
    """
    hist = history(spark, folder)
    lag = F.timestamp_diff("SECOND", F.col("committed_at"), F.col("captured_at"))
    return hist.groupBy("version").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("captured_at") > F.col("committed_at") + F.expr("INTERVAL 1 HOUR")).cast("bigint").alias("captured_late"),
        F.max(lag).cast("bigint").alias("max_lag_seconds"),
    )
