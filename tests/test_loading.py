"""Staged CSV loading on small stages written here."""

import gzip

import pytest
from pyspark.sql import functions as F

from tidewater.sources import csv, stage
from tidewater.sources.load import Ledger, load

CITIES = csv.fields_for([("city", "string"), ("country", "string"), ("capital", "boolean")])

# Made-up cities: a quoted comma, a bad boolean, short and long rows, a repeat.
CITY_LINES = [
    "city,country,capital",
    "Alder,Norland,true",
    '"Birch, Upper",Norland,FALSE',
    "Cedar,Sudland,Yes",
    "Dogwood,Sudland",
    "Elm,Ostland,false,extra",
    "Alder,Norland,true",
    "Fir,Ostland,",
]


@pytest.fixture
def city_stage(tmp_path):
    root = tmp_path / "stage"
    (root / "cities").mkdir(parents=True)
    (root / "cities" / "a.csv").write_text("\n".join(CITY_LINES) + "\n")
    return str(root)


def _load(spark, root, tmp_path, **kw):
    return load(spark, root, CITIES, prefix="cities/", scratch=str(tmp_path / "scratch"), **kw)


def test_strict_continue(spark, city_stage, tmp_path):
    out = _load(spark, city_stage, tmp_path, width=3, policy="continue", target=str(tmp_path / "t"))
    assert sorted(r["file_row_number"] for r in out.accepted.collect()) == [1, 2, 6, 7]
    rep = out.report.first()
    assert (rep.status, rep.rows_parsed, rep.rows_loaded, rep.errors_seen) == ("PARTIALLY_LOADED", 7, 4, 3)
    assert spark.read.parquet(str(tmp_path / "t")).count() == 4
    capitals = {r["city"]: r["capital"] for r in out.accepted.collect()}
    assert capitals["Birch, Upper"] is False and capitals["Fir"] is None


def test_lenient_continue_and_distinct(spark, city_stage, tmp_path):
    out = _load(spark, city_stage, tmp_path, width=None, policy="continue")
    assert sorted(r["file_row_number"] for r in out.accepted.collect()) == [1, 2, 4, 5, 6, 7]
    dist = load(spark, city_stage, CITIES, prefix="cities/", distinct=True, scratch=str(tmp_path / "d"))
    assert dist.accepted.count() == 5


def test_abort_writes_nothing(spark, city_stage, tmp_path):
    out = _load(spark, city_stage, tmp_path, width=3, policy="abort", target=str(tmp_path / "t"))
    assert out.report.first().status == "LOAD_FAILED"
    assert out.accepted.count() == 0


def test_validate_returns_errors(spark, city_stage, tmp_path):
    out = _load(spark, city_stage, tmp_path, width=3, policy="validate", target=str(tmp_path / "t"))
    errs = sorted((r["file_row_number"], r["error_kind"], r["column_name"]) for r in out.rejects.collect())
    assert errs == [(3, "conversion", "CAPITAL"), (4, "width", None), (5, "width", None)]
    with pytest.raises(Exception):
        spark.read.parquet(str(tmp_path / "t")).count()


def test_ledger_skips_loaded_files_unless_forced(spark, city_stage, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    counts = []
    for i, force in enumerate([False, False, True]):
        out = load(spark, city_stage, CITIES, prefix="cities/", width=3, ledger=ledger, force=force, scratch=str(tmp_path / f"s{i}"))
        counts.append(out.accepted.count())
    assert counts == [4, 0, 4]


def test_row_numbers_survive_split_files(spark, tmp_path):
    root = tmp_path / "stage"
    (root / "big").mkdir(parents=True)
    lines = [f"{i},row{i}" for i in range(1, 20001)]
    (root / "big" / "plain.csv").write_text("\n".join(lines) + "\n")
    with gzip.open(root / "big" / "packed.csv.gz", "wt") as f:
        f.write("\r\n".join(lines) + "\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        scan = stage.text_scan(spark, str(root))
        assert scan.rdd.getNumPartitions() > 4
        numbered = stage.numbered_lines(scan, str(root))
        bad = numbered.where(F.col("line") != F.concat(F.col("line_no").cast("string"), F.lit(",row"), F.col("line_no").cast("string")))
        assert bad.count() == 0
        assert numbered.count() == 40000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_first_lines_are_dropped_from_split_files(spark, tmp_path):
    for name, n in (("a", 5000), ("b", 1), ("c", 0), ("d", 3000)):
        (tmp_path / f"{name}.csv").write_text("".join(f"{name}{i}\n" for i in range(n)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8k")
    try:
        rows = stage.without_first_line(stage.text_scan(spark, str(tmp_path))).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r.line for r in rows) == sorted([f"a{i}" for i in range(1, 5000)] + [f"d{i}" for i in range(1, 3000)])


def test_field_splitting(spark):
    # Made-up lines covering quoting, doubled quotes, blanks and a carriage return.
    cases = [
        ("a,b,c", ["a", "b", "c"]),
        ("", [None]),
        ("a,,b", ["a", None, "b"]),
        (",,,,", [None] * 5),
        ('"x, y",z', ["x, y", "z"]),
        ('"q ""w""",2', ['q "w"', "2"]),
        ('"900",x\r', ["900", "x"]),
        ('ab"c,d', ['ab"c', "d"]),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "line string")
    got = {r["line"]: r["f"] for r in df.select("line", csv.fields(F.col("line")).alias("f")).collect()}
    for line, want in cases:
        assert got[line] == want, line


def test_inventory_lists_sizes_and_lines(spark, tmp_path):
    root = tmp_path / "stage"
    (root / "a").mkdir(parents=True)
    (root / "a" / "x.csv").write_text("h\n1\n2\n")
    with gzip.open(root / "a" / "y.csv.gz", "wt") as f:
        f.write("h\n")
    inv = {r["file_path"]: r for r in stage.inventory(spark, str(root)).collect()}
    assert inv["a/x.csv"]["lines"] == 3 and inv["a/x.csv"]["size"] == 6
    assert inv["a/y.csv.gz"]["lines"] == 1 and inv["a/y.csv.gz"]["folder"] == "a"


def test_other_separator_and_header_lines(spark, tmp_path):
    root = tmp_path / "stage"
    (root / "p").mkdir(parents=True)
    # Made-up rows: two header lines, a pipe separator, a quoted pipe.
    (root / "p" / "a.txt").write_text('title\nid|name\n1|"a|b"\n2|c\n')
    out = load(
        spark, str(root), csv.fields_for([("id", "bigint"), ("name", "string")]),
        prefix="p/", sep="|", skip_header=2, width=2, scratch=str(tmp_path / "s"),
    )
    assert sorted((r["file_row_number"], r["id"], r["name"]) for r in out.accepted.collect()) == [(1, 1, "a|b"), (2, 2, "c")]


def test_validate_first_rows_returns_them_when_clean(spark, tmp_path):
    from tidewater.plans import staged

    root = tmp_path / "stage"
    (root / "orders").mkdir(parents=True)
    # Made-up order files: the first ten rows (by file, then row) are clean.
    good = "\n".join(f"{i},2025-03-0{1 + i % 9},{i},{i % 4},101" for i in range(1, 9))
    (root / "orders" / "a.csv").write_text("OrderId,OrderDate,ProductId,Quantity,ShopId\n" + good + "\n")
    (root / "orders" / "b.csv").write_text("OrderId,OrderDate,ProductId,Quantity,ShopId\n9,2025-03-01,9,1,102\n10,2025-03-02,1,1,103\nbad\n")
    rows = staged.validate_orders_rows(spark, str(root)).collect()
    assert [(r["file_path"], r["file_row_number"]) for r in rows] == [("orders/a.csv", i) for i in range(1, 9)] + [
        ("orders/b.csv", 1), ("orders/b.csv", 2)
    ]
    with pytest.raises(ValueError):
        staged.validate_orders_rows(spark, str(root), n=11)
