"""Staged JSON files: their documents as rows, queried in place or loaded in a batch.

A file holds one document a line, or one document in all in the folders that the
caller names. Documents that do not parse are kept apart with their error.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import json as J
from ..session import run_folder, write_table
from . import stage
from .load import Ledger, file_report


def staged_documents(spark: SparkSession, root: str, whole_files: Sequence[str] = (), files: DataFrame | None = None) -> DataFrame:
    """``file_path``, ``doc_no`` and parsed value ``v`` of every document, without loading it.

    ``valid`` tells whether it parsed; ``doc`` is the text of those that did not.
    ``whole_files`` are the folders whose files hold one document each.
    """
    files = stage.list_files(spark, root) if files is None else files
    one = F.col("folder").isin(list(whole_files))
    checked = J.parse_checked(F.col("line"))

    def parsed(scan: DataFrame) -> DataFrame:
        both = scan.select("uri", "block_start", "line", checked.alias("_c"))
        return both.select("uri", "block_start", "_c.valid", F.col("_c.value").alias("v"), F.when(~F.col("_c.valid"), F.col("line")).alias("doc"))

    lines = stage.numbered(parsed(stage.scan_files(spark, root, files.where(~one))), root)
    whole = stage.scan_files(spark, root, files.where(one), whole_text=True)
    whole = parsed(whole.withColumn("line", F.regexp_replace("line", r"\r?\n$", "")))
    columns = ["valid", "v", "doc"]
    return lines.select("file_path", F.col("line_no").alias("doc_no"), *columns).unionByName(
        whole.select(stage.relative_path(F.col("uri"), root).alias("file_path"), F.lit(1).cast("bigint").alias("doc_no"), *columns)
    )


class DocumentLoad:
    """Valid documents, skipped ones and the ledger of loaded files, in one folder.

    A file counts as loaded, and its documents count, once the ledger holds it.
    """

    def __init__(self, spark: SparkSession, root: str, out: str, whole_files: Sequence[str] = ()):
        self.spark, self.root, self.out, self.whole_files = spark, root, out.rstrip("/"), tuple(whole_files)
        self.ledger = Ledger(spark, f"{self.out}/ledger")

    def run(self) -> None:
        """Load every file that the ledger does not hold yet."""
        seen = self.ledger.entries().select("file_path", "size", "modified")
        files = stage.list_files(self.spark, self.root).join(seen, ["file_path", "size", "modified"], "left_anti")
        load_id = uuid.uuid4().hex
        files = write_table(files, f"{run_folder(self.spark, 'documents')}/files")
        if files.isEmpty():
            return
        docs = staged_documents(self.spark, self.root, self.whole_files, files)
        docs = write_table(docs, f"{run_folder(self.spark, 'documents')}/parsed")
        docs.where("valid").select("file_path", "doc_no", "v").write.parquet(f"{self.out}/documents/load={load_id}")
        error = J.check_error(F.col("doc"), F.col("valid")).alias("error")
        skipped = write_table(docs.where("not valid").select("file_path", "doc_no", "doc", error), f"{self.out}/skipped/load={load_id}")
        counts = docs.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows_parsed"), F.count_if(~F.col("valid")).alias("errors_seen"))
        first = skipped.groupBy("file_path").agg(F.min_by("error", "doc_no").alias("first_error"))
        self.ledger.record(file_report(counts.join(first, "file_path", "left"), files, "continue"), files, load_id)

    def report(self) -> DataFrame:
        """What the newest load of every file did."""
        newest = F.max_by(F.struct("status", "rows_parsed", "rows_loaded", "errors_seen"), "modified").alias("r")
        return self.ledger.entries().groupBy("file_path").agg(newest).select(
            "file_path", "r.status", F.col("r.rows_parsed").alias("documents_parsed"), F.col("r.rows_loaded").alias("documents_loaded"), "r.errors_seen"
        )
