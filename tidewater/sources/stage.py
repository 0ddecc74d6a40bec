"""Stages: folders of staged files, listed and read as tables.

A stage is a folder URI. Files are addressed by their path relative to it;
the text before the first slash is the file's folder. Listing uses the
binary-file source with only metadata columns selected, so no file content
is read. Text is read once, whatever is done with it: lines are numbered within
their file, also when a large file is split across tasks (see ``numbered``).
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timestamps import ntz
from ..operators.joins import maybe_broadcast
from ..session import run_folder, write_table


@dataclass(frozen=True)
class FileFormat:
    """How the fields of a stage's files are written."""

    sep: str = ","
    skip_header: int = 1


def _root_path(root: str) -> str:
    parsed = urlparse(root)
    return (parsed.path if parsed.scheme else root).rstrip("/")


def relative_path(uri: Column, root: str) -> Column:
    """Stage-relative path of a file URI under ``root``."""
    return F.regexp_extract(uri, re.escape(_root_path(root)) + "/(.*)$", 1)


def folder_of(path: Column) -> Column:
    """The text before the first slash of a stage-relative path."""
    return F.substring_index(path, "/", 1)


def zone_free(ts: Column) -> Column:
    """A zoned file timestamp as ``timestamp_ntz`` wall time in UTC,
    whatever the session time zone."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def set_format(spark: SparkSession, root: str, file_format: FileFormat) -> None:
    """Keep a format with the stage; every load uses it unless told otherwise."""
    spark.createDataFrame([asdict(file_format)], "sep string, skip_header int").coalesce(1).write.mode("overwrite").parquet(_format_path(root))


def stage_format(spark: SparkSession, root: str) -> FileFormat:
    """The format kept with the stage, or commas and one header line."""
    if not exists(spark, _format_path(root)):
        return FileFormat()
    return FileFormat(**spark.read.parquet(_format_path(root)).first().asDict())


def _format_path(root: str) -> str:
    # Readers of the stage pass over names that start with an underscore.
    return root.rstrip("/") + "/_format"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, recursively: file_path, folder, size, modified."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    rel = relative_path(F.col("path"), root)
    return files.select(
        rel.alias("file_path"),
        folder_of(rel).alias("folder"),
        F.col("length").alias("size"),
        zone_free(F.col("modificationTime")).alias("modified"),
        F.col("path").alias("uri"),
    )


def select_files(files: DataFrame, prefix: str | None = None, pattern: str | None = None) -> DataFrame:
    """Files whose relative path starts with ``prefix`` and, when given,
    whose whole path matches the regular expression ``pattern``."""
    out = files
    if prefix:
        out = out.where(F.col("file_path").startswith(prefix))
    if pattern:
        out = out.where(F.col("file_path").rlike(f"^(?:{pattern})$"))
    return out


def text_scan(spark: SparkSession, paths: str | Sequence[str], whole_text: bool = False) -> DataFrame:
    """Lines (or whole files) of text files with their file metadata.

    Compressed files are decompressed by extension. Columns: ``line``,
    ``uri``, ``block_start``.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if whole_text:
        reader = reader.option("wholetext", "true")
    df = reader.text(paths if isinstance(paths, str) else list(paths))
    return scan_columns(df)


def scan_columns(df: DataFrame) -> DataFrame:
    """A text scan's line with its file URI and split start."""
    return df.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("block_start"),
    )


def numbered(rows: DataFrame, root: str, store: str | None = None) -> DataFrame:
    """``rows`` of a text scan, one a line, with ``file_path`` and ``line_no`` from 1.

    Each task reads whole splits of files in order, so a line's place in its split is its
    row id minus the split's first. The rows are stored once, with these ids; how many
    lines a file has before each split is then summed up from three narrow columns.
    ``rows`` must hold every line, with ``uri`` and ``block_start``, and any other columns.
    """
    spark = rows.sparkSession
    stored = write_table(rows.withColumn("_id", F.monotonically_increasing_id()), store or run_folder(spark, "lines"))
    splits = stored.groupBy("uri", "block_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first"))
    earlier = Window.partitionBy("uri").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("uri", "block_start", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset"))
    joined = stored.join(maybe_broadcast(offsets), ["uri", "block_start"])
    rest = [c for c in rows.columns if c not in ("uri", "block_start")]
    return joined.select(
        relative_path(F.col("uri"), root).alias("file_path"), (F.col("_offset") + F.col("_id")).alias("line_no"), *rest, "uri"
    )


def numbered_lines(scan: DataFrame, root: str) -> DataFrame:
    """Every line of a text scan with its number: file_path, line_no, line, uri."""
    return numbered(scan, root)


def without_first_line(scan: DataFrame) -> DataFrame:
    """A text scan without the first line of each file.

    Lines of a split come in order, and the first split holds the first line, so
    every task drops it as lines pass by; nothing is numbered, stored or shuffled.
    """

    def drop(batches):
        last = None
        for batch in batches:
            runs = pc.run_end_encode(batch.column("uri"))
            keep, at = [], 0
            for uri, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                starts = uri != last and batch.column("block_start")[at].as_py() == 0
                keep += [not starts, *[True] * (end - at - 1)]
                last, at = uri, end
            yield batch.filter(pa.array(keep, pa.bool_()))

    return scan.mapInArrow(drop, scan.schema)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists (one metadata call from the driver)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def scan_folder(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    """Text scan of the stage's files, all or those under the folder ``prefix``; maybe without lines."""
    path = root.rstrip("/") + ("/" + prefix.strip("/") if prefix else "")
    if not exists(spark, path):
        return spark.createDataFrame([], "line string, uri string, block_start bigint")
    return text_scan(spark, path)


def scan_files(spark: SparkSession, root: str, files: DataFrame, whole_text: bool = False) -> DataFrame:
    """Text scan of the listed ``files``, by line or as whole texts.

    Their addresses stay in Spark: files older than the oldest listed one are left out
    when the scan is planned, and other files by a join.
    """
    oldest = files.agg(F.min("modified")).first()[0]
    if oldest is None:
        return spark.createDataFrame([], "line string, uri string, block_start bigint")
    lines = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=whole_text)
    recent = lines.where(zone_free(F.col("_metadata.file_modification_time")) >= ntz(oldest))
    return scan_columns(recent).join(maybe_broadcast(files.select("uri")), "uri", "left_semi").select("line", "uri", "block_start")


def read_lines(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    """Numbered lines of the stage's files, all or those under ``prefix``."""
    return numbered_lines(scan_folder(spark, root, prefix), root)


def inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every staged file with its line count, stored size and modification time."""
    files = list_files(spark, root)
    lines = (
        text_scan(spark, root)
        .groupBy("uri")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return files.join(lines, "uri", "left").select(
        "file_path", "folder", F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"), "size", "modified"
    )
