"""Bulk loading of staged CSV files under an error policy.

``load`` reads the chosen files once: lines are split and typed as they are read, and
stored with their errors, and with their text only where they have any. Accepted rows,
rejects and the per-file report all come from these rows and always agree.

Policies:

* ``continue``: append good rows, skip bad ones.
* ``abort``: each file is all or nothing; a file with any bad row adds no
  row and is reported ``LOAD_FAILED``.
* ``validate``: a dry run, which writes nothing at all.

Each load has a folder of its own in the target. With a ledger, its rows count from the
moment the ledger holds the load's files (path, size, modification time): a load that
died before leaves nothing behind that ``loaded_rows`` returns, and can simply be run
again. A repeated load skips files in the ledger unless ``force`` is set.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import maybe_broadcast
from ..session import run_folder, write_table
from . import csv, stage

LEDGER_SCHEMA = (
    "file_path string, size bigint, modified timestamp_ntz, status string, rows_parsed bigint, "
    "rows_loaded bigint, errors_seen bigint, first_error string, load_id string"
)
REPORT_COLUMNS = ["file_path", "status", "rows_parsed", "rows_loaded", "errors_seen", "first_error"]
# Rows that a dry run groups at most, so that a group's errors fit in memory: two to this power.
_GROUP_BITS = 16


class Ledger:
    """Files loaded into one target, appended after each load."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def entries(self) -> DataFrame:
        """Every ledger row."""
        if not stage.exists(self.spark, self.path):
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(self.path)

    def record(self, report: DataFrame, files: DataFrame, load_id: str) -> None:
        """Append one ledger row per reported file.

        One file holds them all, so that the load counts as a whole or not at all.
        """
        rows = report.join(files.select("file_path", "size", "modified"), "file_path").select(
            "file_path", "size", "modified", *REPORT_COLUMNS[1:], F.lit(load_id).alias("load_id")
        )
        rows.coalesce(1).write.mode("append").parquet(self.path)


@dataclass
class LoadOutcome:
    """What a load read, accepted, rejected and reported."""

    files: DataFrame
    accepted: DataFrame
    rejects: DataFrame
    report: DataFrame

    def purgeable(self) -> DataFrame:
        """Files that loaded fully (status LOADED), with their URIs."""
        return self.report.where(F.col("status") == "LOADED").join(self.files.select("file_path", "uri"), "file_path")


def loaded_rows(spark: SparkSession, target: str, ledger: Ledger | None = None) -> DataFrame:
    """The rows of a target: of all loads, or of those in ``ledger``."""
    rows = spark.read.parquet(target)
    if ledger is not None:
        loads = ledger.entries().select(F.col("load_id").alias("load")).distinct()
        rows = rows.withColumn("load", F.col("load").cast("string")).join(maybe_broadcast(loads), "load", "left_semi")
    return rows.drop("load")


def parse_lines(scan: DataFrame, columns: Sequence[csv.Field], width: int | None, sep: str = ",", more: Sequence[Column] = ()) -> DataFrame:
    """Lines of a text scan with typed columns, ``errors``, and ``record`` where there are any."""
    rows = scan.select("uri", "block_start", F.regexp_replace("line", r"\r$", "").alias("record"), csv.fields(F.col("line"), sep).alias("fields"))
    typed = csv.typed_rows(rows, columns, width)
    return typed.select(
        "uri", "block_start", *[c.name for c in columns], "errors", F.when(F.size("errors") > 0, F.col("record")).alias("record"), *more
    )


def after_header(rows: DataFrame, skip_header: int) -> DataFrame:
    """Numbered rows without the header lines, numbered from 1 after them."""
    return rows.where(F.col("line_no") > skip_header).withColumn("file_row_number", F.col("line_no") - skip_header)


def error_rows(rows: DataFrame) -> DataFrame:
    """One row for each error of each bad row."""
    return rows.where(F.size("errors") > 0).select(
        "file_path", "file_row_number", F.inline("errors"), F.col("record").alias("rejected_record")
    )


def _counts(rows: DataFrame) -> DataFrame:
    bad = F.size("errors") > 0
    return rows.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("rows_parsed"),
        F.count_if(bad).alias("errors_seen"),
        F.min_by(F.when(bad, F.col("errors")[0]["error"]), F.when(bad, F.col("file_row_number"))).alias("first_error"),
    )


def file_report(counts: DataFrame, files: DataFrame, policy: str) -> DataFrame:
    """One row per selected file: counts, status and the first error."""
    r = files.select("file_path").join(counts, "file_path", "left").fillna(0, ["rows_parsed", "errors_seen"])
    clean, good = F.col("errors_seen") == 0, F.col("rows_parsed") - F.col("errors_seen")
    if policy == "abort":
        loaded = F.when(clean, good).otherwise(0)
        status = F.when(clean, "LOADED").otherwise("LOAD_FAILED")
    else:
        loaded = good if policy == "continue" else F.lit(0)
        status = F.when(clean, "LOADED").when(good == 0, "LOAD_FAILED").otherwise("PARTIALLY_LOADED")
    return r.select(
        "file_path", status.alias("status"), F.col("rows_parsed").cast("bigint"), loaded.cast("bigint").alias("rows_loaded"),
        F.col("errors_seen").cast("bigint"), "first_error",
    )


def load_report(rows: DataFrame, files: DataFrame, policy: str = "continue") -> DataFrame:
    """The report of ``files`` from their numbered rows."""
    return file_report(_counts(rows), files, policy)


def _placed(rows: DataFrame, root: str, skip_header: int, chosen: Column, columns: Sequence[str]) -> DataFrame:
    """The ``chosen`` parsed lines with their numbers, from one scan and without storing any.

    Groups of neighbouring lines are counted and keep only the chosen ones; running
    totals over a file's groups then give these their numbers. Returns one row per
    group: file_path, ``n`` lines and ``lines``.
    """
    groups = (
        rows.withColumn("_id", F.monotonically_increasing_id())
        .groupBy("uri", "block_start", F.shiftright("_id", _GROUP_BITS).alias("_group"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("_id").alias("first"), F.collect_list(F.when(chosen, F.struct("_id", *columns))).alias("lines"))
    )
    earlier = Window.partitionBy("uri").orderBy("block_start", "first").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("before") - F.col("first") + 1 - skip_header
    numbered = F.transform("lines", lambda x: F.struct((offset + x["_id"]).alias("file_row_number"), *[x[c].alias(c) for c in columns]))
    return groups.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).select(
        stage.relative_path(F.col("uri"), root).alias("file_path"), "n",
        F.array_sort(F.filter(numbered, lambda x: x["file_row_number"] > 0)).alias("lines"),
    )


def _dry_run(rows: DataFrame, root: str, skip_header: int, columns: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rows that a load would accept, errors, and counts per file; each reads the text once, when asked for."""
    good = F.size("errors") == 0
    accepted = _placed(rows, root, skip_header, good, columns).select("file_path", F.inline("lines"))
    bad = _placed(rows, root, skip_header, ~good, ["record", "errors"])
    first = F.get("lines", F.lit(0))
    counts = bad.groupBy("file_path").agg(
        F.greatest(F.sum("n") - skip_header, F.lit(0)).alias("rows_parsed"),
        F.sum(F.size("lines")).alias("errors_seen"),
        F.min_by(first["errors"][0]["error"], first["file_row_number"]).alias("first_error"),
    )
    return accepted, error_rows(bad.select("file_path", F.inline("lines"))), counts


def load(
    spark: SparkSession,
    root: str,
    columns: Sequence[csv.Field],
    *,
    prefix: str | None = None,
    pattern: str | None = None,
    width: int | None = None,
    sep: str | None = None,
    skip_header: int | None = None,
    policy: str = "continue",
    distinct: bool = False,
    target: str | None = None,
    rejects_path: str | None = None,
    ledger: Ledger | None = None,
    force: bool = False,
    load_id: str | None = None,
    scratch: str | None = None,
    keep: Sequence[str] = ("file_path", "file_row_number"),
) -> LoadOutcome:
    """Load staged files into ``target`` under ``policy``.

    ``sep`` and ``skip_header`` outrank the format kept with the stage.
    """
    if policy not in ("continue", "abort", "validate"):
        raise ValueError(f"unknown policy {policy!r}")
    kept_format = stage.stage_format(spark, root)
    sep = kept_format.sep if sep is None else sep
    skip_header = kept_format.skip_header if skip_header is None else skip_header
    load_id, scratch = load_id or uuid.uuid4().hex, scratch or run_folder(spark, "load")
    files = stage.select_files(stage.list_files(spark, root), prefix, pattern)
    if ledger is not None and not force:
        seen = ledger.entries()
        if policy == "abort":  # a file that failed as a whole is tried again
            seen = seen.where("status <> 'LOAD_FAILED'")
        files = files.join(seen.select("file_path", "size", "modified"), ["file_path", "size", "modified"], "left_anti")
    files = files.select("file_path", "folder", "size", "modified", "uri")

    # Records equal in their first n field texts (NULL equal to NULL) are one record.
    texts = [F.try_element_at("fields", F.lit(i + 1)).alias(f"_f{i}") for i in range(max(c.position for c in columns) if distinct else 0)]
    if policy == "validate":
        lines = parse_lines(stage.scan_files(spark, root, files), columns, width, sep)
        names = [c.name for c in columns]
        accepted, errors, counts = _dry_run(lines, root, skip_header, names)
        return LoadOutcome(files, accepted.select(*keep, *names), errors, file_report(counts, files, policy))

    files = write_table(files, f"{scratch}/files")
    lines = parse_lines(stage.scan_files(spark, root, files), columns, width, sep, texts)
    rows = after_header(stage.numbered(lines, root, f"{scratch}/lines"), skip_header)
    if distinct:
        rows = write_table(rows.dropDuplicates([f"_f{i}" for i in range(len(texts))]), f"{scratch}/distinct")
    report = write_table(load_report(rows, files, policy), f"{scratch}/report")
    good = rows.where(F.size("errors") == 0)
    if policy == "abort":
        good = good.join(report.where(F.col("status") == "LOAD_FAILED").select("file_path"), "file_path", "left_anti")
    accepted, rejected = good.select(*keep, *[c.name for c in columns]), error_rows(rows)
    if target is not None:
        accepted = write_table(accepted, f"{target}/load={load_id}")
    if rejects_path is not None:
        rejected = write_table(rejected, f"{rejects_path}/load={load_id}")
    if ledger is not None:
        ledger.record(report, files, load_id)
    return LoadOutcome(files, accepted, rejected, report)
