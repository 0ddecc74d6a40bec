"""Jobs over a stage of CSV files: scan in place, validate and load.

Each job takes the stage's root folder. Order files (``orders/``) hold
OrderId, OrderDate, ProductId, Quantity, ShopId; product, shop and race
result files have their own folders. The first line of every file is
skipped, whatever it holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import maybe_broadcast
from ..operators.merge import Clause, KeyedTable, insert_unmatched, update_matched
from ..operators.runs import RunTable
from ..operators.tables import insert_into
from ..session import run_folder
from ..sources import csv, stage
from ..sources.load import Ledger, after_header, load, loaded_rows, parse_lines
from ..sources.records import named_fields

ORDER_FIELDS = csv.fields_for(
    [("order_id", "bigint"), ("order_date", "date"), ("product_id", "bigint"), ("quantity", "decimal(38,0)"), ("shop_id", "bigint")]
)
ORDER_COLUMNS = [f.name for f in ORDER_FIELDS]
PRODUCT_FIELDS = csv.fields_for(
    [
        ("product_id", "bigint"),
        ("brand", "string"),
        ("model", "string"),
        ("frame", "string"),
        ("wheel_size", "string"),
        ("price", "decimal(38,0)"),
    ]
)
SHOP_FIELDS = csv.fields_for([("shop_id", "bigint"), ("shop_name", "string"), ("location", "string")])
# Seven of the thirteen race-result fields, picked by position and reordered.
RESULT_FIELDS = csv.fields_for(
    [
        ("rank", "bigint"),
        ("rider", "string"),
        ("rider_no", "bigint"),
        ("team", "string"),
        ("time", "string"),
        ("time_gap", "string"),
        ("gap_in_seconds", "bigint"),
    ],
    positions=[2, 3, 4, 5, 6, 7, 13],
)
ORDERS = "orders/"


def stage_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every staged file: path, folder, line count, stored size, modified."""
    return stage.inventory(spark, root)


def positional_rows(spark: SparkSession, root: str, prefix: str, width: int) -> DataFrame:
    """Rows after the first line with fields c1..c<width> as text."""
    lines = stage.read_lines(spark, root, prefix=prefix)
    rows = lines.where(F.col("line_no") > 1).select(
        "file_path", (F.col("line_no") - 1).alias("file_row_number"), csv.fields(F.col("line")).alias("f")
    )
    return rows.select(
        "file_path", "file_row_number", *[F.try_element_at("f", F.lit(i)).alias(f"c{i}") for i in range(1, width + 1)]
    )


def scan_orders_positional(spark: SparkSession, root: str) -> DataFrame:
    """Order files queried in place by field position; no typing."""
    return positional_rows(spark, root, ORDERS, 5)


def race_rider_numbering(spark: SparkSession, root: str) -> DataFrame:
    """File row number and rider name of every race result row."""
    rows = positional_rows(spark, root, "results/", 3)
    return rows.select("file_path", F.col("file_row_number").alias("row_num"), F.col("c3").alias("rider"))


def external_orders_table(spark: SparkSession, root: str) -> DataFrame:
    """Order files as a typed table read in place, with each raw record.

    ``value`` maps c1, c2, ... to every field present in the line. The
    result is a lazy view over the files: each query reads them again.
    """
    lines = stage.without_first_line(stage.scan_folder(spark, root, ORDERS))
    rows = lines.select(stage.relative_path(F.col("uri"), root).alias("file_path"), csv.fields(F.col("line")).alias("fields"))
    typed = csv.typed_rows(rows, ORDER_FIELDS)
    names = F.transform(F.sequence(F.lit(1), F.size("fields")), lambda i: F.concat(F.lit("c"), i.cast("string")))
    return typed.select("file_path", F.map_from_arrays(names, F.col("fields")).alias("value"), *ORDER_COLUMNS)


def _out(spark: SparkSession, name: str) -> str:
    return run_folder(spark, name)


def load_orders_continue(spark: SparkSession, root: str) -> DataFrame:
    """Strict-width order load that skips bad rows; the per-file report."""
    out = _out(spark, "load_orders_continue")
    result = load(
        spark, root, ORDER_FIELDS, prefix=ORDERS, width=5, policy="continue",
        target=f"{out}/orders", rejects_path=f"{out}/rejects", ledger=Ledger(spark, f"{out}/ledger"), scratch=f"{out}/scratch",
    )
    return result.report


def load_orders_abort(spark: SparkSession, root: str) -> DataFrame:
    """Each order file loads whole or not at all."""
    out = _out(spark, "load_orders_abort")
    result = load(
        spark, root, ORDER_FIELDS, prefix=ORDERS, width=5, policy="abort",
        target=f"{out}/orders", ledger=Ledger(spark, f"{out}/ledger"), scratch=f"{out}/scratch",
    )
    return result.report.select("file_path", "status", "rows_loaded")


def validate_orders_errors(spark: SparkSession, root: str) -> DataFrame:
    """Dry run: every error of every order file; nothing is written."""
    result = load(spark, root, ORDER_FIELDS, prefix=ORDERS, width=5, policy="validate")
    return result.rejects.select(
        "file_path", "file_row_number", "column_name", "error_kind", "rejected_record", "error"
    )


def validate_orders_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Dry run returning the first ``n`` order rows, failing if one is bad.

    Reads only as many files, in path order, as it takes to find ``n`` rows.
    """
    files = stage.select_files(stage.list_files(spark, root), ORDERS)
    n_files, n_read = files.count(), n
    while True:
        first_files = files.orderBy("file_path").limit(n_read)
        lines = parse_lines(stage.scan_files(spark, root, first_files), ORDER_FIELDS, 5)
        rows = after_header(stage.numbered(lines, root), 1)
        first = rows.orderBy("file_path", "file_row_number").limit(n)
        if n_read >= n_files or first.count() == n:
            break
        n_read *= 4
    bad = first.where(F.size("errors") > 0).select("file_path", "file_row_number", F.col("errors")[0]["error"]).first()
    if bad is not None:
        raise ValueError(f"validation failed at {bad[0]} row {bad[1]}: {bad[2]}")
    return first.select("file_path", "file_row_number", *ORDER_COLUMNS)


def load_orders_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Lenient order load keeping each distinct record once."""
    out = _out(spark, "load_orders_distinct")
    load(
        spark, root, ORDER_FIELDS, prefix=ORDERS, width=None, policy="continue", distinct=True,
        target=f"{out}/orders", scratch=f"{out}/scratch", keep=(),
    )
    return loaded_rows(spark, f"{out}/orders")


def load_orders_pattern(spark: SparkSession, root: str) -> DataFrame:
    """Order files under one prefix whose whole path matches a pattern."""
    out = _out(spark, "load_orders_pattern")
    load(
        spark, root, ORDER_FIELDS, prefix="orders/2025-03-", pattern=r".*orders_[0-9]+_[0-9]+[.]csv", width=5,
        policy="continue", target=f"{out}/orders", scratch=f"{out}/scratch",
    )
    return loaded_rows(spark, f"{out}/orders")


def load_force_reload(spark: SparkSession, root: str) -> DataFrame:
    """A first load, a repeat that skips loaded files, and a forced reload."""
    out = _out(spark, "load_force_reload")
    ledger = Ledger(spark, f"{out}/ledger")
    runs = []
    for i, (name, force) in enumerate([("first", False), ("repeat", False), ("forced", True)]):
        result = load(
            spark, root, ORDER_FIELDS, prefix=ORDERS, width=5, policy="continue", target=f"{out}/orders",
            ledger=ledger, force=force, scratch=f"{out}/scratch{i}",
        )
        runs.append(
            result.report.agg(
                F.lit(name).alias("run"),
                F.count(F.lit(1)).alias("files_loaded"),
                F.coalesce(F.sum("rows_loaded"), F.lit(0)).cast("bigint").alias("rows_added"),
            )
        )
    return runs[0].unionByName(runs[1]).unionByName(runs[2])


def load_orders_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The load ledger after a first, a repeated and a forced load."""
    out = _out(spark, "load_orders_ledger")
    ledger = Ledger(spark, f"{out}/ledger")
    for name, force in [("first", False), ("repeat", False), ("forced", True)]:
        load(
            spark, root, ORDER_FIELDS, prefix=ORDERS, width=5, policy="continue", target=f"{out}/orders",
            ledger=ledger, force=force, load_id=name, scratch=f"{out}/{name}",
        )
    return ledger.entries().select("file_path", F.col("load_id").alias("load"), "status", "rows_parsed", "rows_loaded", "errors_seen", "first_error")


def load_for_purge(spark: SparkSession, root: str):
    """Order load with purge: returns the outcome; ``purgeable()`` lists the
    files that loaded fully, to be removed after the write committed."""
    out = _out(spark, "load_purge")
    return load(
        spark, root, ORDER_FIELDS, prefix=ORDERS, width=5, policy="continue",
        target=f"{out}/orders", ledger=Ledger(spark, f"{out}/ledger"), scratch=f"{out}/scratch",
    )


def files_left(spark: SparkSession, root: str, report: DataFrame) -> DataFrame:
    """Order files still staged, with the status of their last load."""
    left = stage.select_files(stage.list_files(spark, root), ORDERS)
    return left.join(report.select("file_path", "status"), "file_path", "left").select("file_path", "status")


def _lenient_load(spark: SparkSession, root: str, name: str, prefix: str, fields) -> DataFrame:
    out = _out(spark, name)
    ledger = Ledger(spark, f"{out}/ledger")
    load(
        spark, root, fields, prefix=prefix, width=None, policy="continue", target=f"{out}/table",
        rejects_path=f"{out}/rejects", ledger=ledger, scratch=f"{out}/scratch",
    )
    return loaded_rows(spark, f"{out}/table", ledger)


def raw_orders_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """All order files into the typed raw order table, lenient width."""
    return _lenient_load(spark, root, "raw_orders", ORDERS, ORDER_FIELDS)


def raw_products_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """All product files into the typed raw product table, lenient width."""
    return _lenient_load(spark, root, "raw_products", "products/", PRODUCT_FIELDS)


def raw_shops_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """All shop files into the typed raw shop table, lenient width."""
    return _lenient_load(spark, root, "raw_shops", "shops/", SHOP_FIELDS)


def race_results_load(spark: SparkSession, root: str) -> DataFrame:
    """Seven of the thirteen result fields, picked and reordered."""
    return _lenient_load(spark, root, "race_results", "results/", RESULT_FIELDS)


NEWER_LINE = ["modified", "file_path", "file_row_number"]


def newer_line_wins() -> list[Clause]:
    """An upsert by order of arrival: a line that arrived earlier changes nothing.

    Merging the same lines again, or files out of order, therefore gives the same table.
    """
    order = lambda side: F.struct(*[f"{side}.{c}" for c in NEWER_LINE])
    return [update_matched(order("s") > order("t")), insert_unmatched()]


class ProductUpsert:
    """A product table kept current from staged product files.

    New files are loaded into a line table first. Each load is then merged into the
    products once; a merge that died is repeated.
    """

    def __init__(self, spark: SparkSession, root: str, out: str, clauses: Sequence[Clause] | None = None):
        self.spark, self.root, self.out = spark, root, out.rstrip("/")
        self.clauses = newer_line_wins() if clauses is None else clauses
        self.ledger = Ledger(spark, f"{self.out}/ledger")
        self.merged = RunTable(spark, f"{self.out}/merged", "load string")
        schema = ", ".join([f"{f.name} {f.type}" for f in PRODUCT_FIELDS] + ["file_path string", "file_row_number bigint", "modified timestamp_ntz"])
        self.products = KeyedTable(spark, f"{self.out}/products", "product_id", schema)

    def run(self) -> None:
        """Load new product files and merge every load that was not merged yet.

        Files of one load are merged together: of each product only the newest line counts.
        """
        lines = f"{self.out}/lines"
        load(self.spark, self.root, PRODUCT_FIELDS, prefix="products/", target=lines, rejects_path=f"{self.out}/rejects", ledger=self.ledger)
        files = self.ledger.entries().select("file_path", "modified", F.col("load_id").alias("load"))
        merged = self.merged.entries().select("load")
        for (load_id,) in files.select("load").distinct().join(merged, "load", "left_anti").collect():
            rows = self.spark.read.parquet(f"{lines}/load={load_id}").where("product_id is not null")
            rows = rows.join(maybe_broadcast(files.where(F.col("load") == load_id).drop("load")), "file_path")
            row = F.struct(*self.products.columns.names)
            newest = rows.groupBy("product_id").agg(F.max_by(row, F.struct(*NEWER_LINE)).alias("r")).select("r.*")
            self.products.merge(newest, self.clauses)
            self.merged.add(load=load_id)

    def table(self) -> DataFrame:
        """Every product with the line that its values come from."""
        return self.products.table().drop("modified")


def product_files_upsert(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Products after applying every staged product file in order of arrival."""
    job = ProductUpsert(spark, root, state or run_folder(spark, "product_upsert"))
    job.run()
    return job.table()


def load_stage_formats(spark: SparkSession, root: str, formats: Mapping[str, stage.FileFormat | None]) -> DataFrame:
    """Product files of several folders in one table, each read in its own format.

    ``formats`` maps a folder to the format of its load; None takes the stage's own.
    """
    out = run_folder(spark, "stage_formats")
    ledger = Ledger(spark, f"{out}/ledger")
    for folder, own in formats.items():
        load(
            spark, root, PRODUCT_FIELDS, prefix=f"{folder}/", width=len(PRODUCT_FIELDS), target=f"{out}/products", ledger=ledger,
            keep=("file_path",), **(asdict(own) if own else {}),
        )
    rows = loaded_rows(spark, f"{out}/products", ledger)
    return rows.select(stage.folder_of(F.col("file_path")).alias("folder"), *[f.name for f in PRODUCT_FIELDS])


def product_exports_load(spark: SparkSession, root: str, prefix: str, former: Mapping[str, Sequence[str]]) -> DataFrame:
    """Product exports in Parquet, of whatever layout, appended to one product table.

    ``layout`` is the folder of a file. ``former`` lists the names that columns had in
    older exports; fields that a layout lacks are NULL. A value that does not fit its
    column fails the load.
    """
    columns = [(f.name, f.type) for f in PRODUCT_FIELDS]
    rows = named_fields(spark, root, prefix, [name for name, _ in columns], former)
    rows = rows.withColumn("layout", F.element_at(F.split("file_path", "/"), -2))
    target = f"{run_folder(spark, 'product_exports')}/products"
    insert_into(rows, target, [("layout", "string"), *columns], by_position=False)
    return spark.read.parquet(target)


def ingest_status(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per stage folder: files loaded, files pending, newest file loaded.

    ``files`` is the stage listing, ``ledger`` the files ingest processed.
    """
    done = ledger.select("file_path", F.lit(True).alias("_done")).distinct()
    marked = files.join(done, "file_path", "left")
    loaded = F.col("_done").isNotNull()
    return marked.groupBy("folder").agg(
        F.count_if(loaded).cast("bigint").alias("files_loaded"),
        F.count_if(~loaded).cast("bigint").alias("files_pending"),
        F.max(F.when(loaded, F.col("modified"))).alias("last_loaded_at"),
    )


def order_rejects_by_column(spark: SparkSession, root: str) -> DataFrame:
    """Validation errors of the staged order files, per column and kind.

    A dry run over every order file; width errors have no column. Shows
    which source fields break loads most often, and in how many files.
    """
    errors = validate_orders_errors(spark, root)
    return errors.groupBy("column_name", "error_kind").agg(
        F.count(F.lit(1)).alias("errors"), F.countDistinct("file_path").alias("files")
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and a content fingerprint of its numbered lines.

    The fingerprint is two sums of 64-bit hashes of (line number, line) with
    different seeds. Sums combine map-side, so a file's lines are never
    gathered in one place, and two files with the same lines in the same
    order get the same fingerprint.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("second seed"))
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(h1.cast("decimal(38,0)")).alias("_f1"),
        F.sum(h2.cast("decimal(38,0)")).alias("_f2"),
    )


def staged_file_copies(spark: SparkSession, root: str) -> DataFrame:
    """Staged files whose lines repeat an earlier file's lines exactly.

    A copy sent under a new name would load its rows a second time. Files
    are compared by content fingerprint; among files with equal content the
    earliest (by modification time, then path) is the original, and every
    later one is listed with ``copy_of`` naming it.
    """
    prints = file_fingerprints(stage.read_lines(spark, root))
    files = stage.list_files(spark, root).select("file_path", "modified")
    tagged = prints.join(files, "file_path")
    first = tagged.groupBy("lines", "_f1", "_f2").agg(
        F.min(F.struct("modified", "file_path")).alias("_orig"), F.count(F.lit(1)).alias("_n")
    ).where(F.col("_n") > 1)
    return (
        tagged.join(first, ["lines", "_f1", "_f2"])
        .where(F.col("file_path") != F.col("_orig.file_path"))
        .select("file_path", F.col("_orig.file_path").alias("copy_of"), F.col("lines").cast("bigint").alias("lines"))
    )
