"""Jobs that keep a result current: it equals a rebuild after every run and goes on after a restart."""

import datetime as dt
import os

import pytest

from tidewater.operators import consume, merge
from tidewater.plans import star, staged
from tidewater.sources import csv, load, stage
from tidewater.streaming.awaiting import AwaitingOrders

from .conftest import  rows_of

ORDERS = "order_id long, order_date date, product_id long, quantity decimal(38,0), shop_id long, loaded_at timestamp_ntz"


def day(n, hour=0):
    return dt.datetime(2025, 3, n, hour)


# Orders made up for the test: corrections that move to another shop and day, repeats,
# two versions loaded at once, missing values and a late row that is older than a known one.
LOADS = [
    (1, day(1).date(), 1, 5, 101, day(1, 3)),
    (1, day(1).date(), 1, 5, 101, day(1, 3)),
    (2, day(1).date(), 1, None, 101, day(1, 4)),
    (3, None, 1, 2, None, day(1, 5)),
    (4, day(1).date(), 1, 7, 102, day(1, 6)),
    (1, day(1).date(), 1, 3, 102, day(2, 1)),
    (4, day(2).date(), 1, 7, 102, day(2, 2)),
    (4, day(2).date(), 2, 7, 102, day(2, 2)),
    (5, day(1).date(), 1, -4, 102, day(3, 1)),
    (2, day(1).date(), 1, 9, 101, day(3, 2)),
    (3, None, 1, 2, None, day(4, 2)),
]


def rebuilt(orders):
    top = {}
    for o in orders:
        top[o[0]] = max(top.get(o[0], o[5]), o[5])
    groups = {}
    for o in {o[:5] for o in orders if o[5] == top[o[0]]}:
        groups.setdefault((o[4], o[1]), []).append(o[3])
    sums = {k: [q for q in v if q is not None] for k, v in groups.items()}
    return sorted(((*k, len(v), sum(sums[k]) if sums[k] else None) for k, v in groups.items()), key=repr)


def test_waiting_orders_survive_restarts(spark, tmp_path):
    product, shop = "product_id long, loaded_at timestamp_ntz", "shop_id long, loaded_at timestamp_ntz"
    arrivals = [
        ([(1, None, 10, 1, 7, day(1)), (2, None, 11, 1, 7, day(1)), (3, None, None, 1, 7, day(1))], [(10, day(2))], []),
        ([], [], [(7, day(3))]),
        ([(4, None, 10, 1, 7, day(4)), (4, None, 10, 1, 7, day(4))], [(11, day(5)), (10, day(1))], [(8, day(1))]),
    ]
    released = []
    for i, tables in enumerate(arrivals):
        for name, rows, schema in zip(("o", "p", "s"), tables, (ORDERS.replace("decimal(38,0)", "long"), product, shop)):
            spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / name / f"wave={i}"))
        job = AwaitingOrders(spark, str(tmp_path / "out"))
        job.consume(*[spark.readStream.schema(s).parquet(str(tmp_path / n / "*")) for n, s in (("o", ORDERS.replace("decimal(38,0)", "long")), ("p", product), ("s", shop))])
        job.release()
        job.release()
        released.append(sorted(r.order_id for r in job.facts().collect()))
    assert released == [[], [1], [1, 2, 4, 4]]
    times = [(r.order_id, r.released_at) for r in AwaitingOrders(spark, str(tmp_path / "out")).orders().collect()]
    # Product 10 turned out to be loaded earlier than its first row to arrive.
    assert sorted(times, key=repr) == sorted([(1, day(3)), (2, day(5)), (3, None), (4, day(4)), (4, day(4))], key=repr)


def test_refresh_waits_for_the_end_of_a_minute(spark, tmp_path):
    at = lambda minute, second: dt.datetime(2025, 2, 1, 0, minute, second)
    rows = [(1, "a", at(0, 10)), (1, "b", at(0, 50)), (2, "c", at(1, 5)), (1, "d", at(3, 0))]
    raw = spark.createDataFrame([(k, b, None, None, None, None, t) for k, b, t in rows], "product_id long, brand string, model string, frame string, wheel_size string, price decimal(38,0), loaded_at timestamp_ntz")
    for i, runs in enumerate([[None], [at(0, 30), at(1, 20), None], [at(0, 59), at(1, 0), at(2, 0), None]]):
        job = star.AppendOnlyRefresh(spark, str(tmp_path / str(i)), star.PRODUCTS)
        job.seed(raw)
        for until in runs:
            job.run(raw, until)
        assert sorted((r.product_id, r.brand) for r in job.table().collect()) == [(1, "a"), (1, "b"), (2, "c")]
        assert not star.AppendOnlyRefresh(spark, str(tmp_path / str(i)), star.PRODUCTS).run(raw)


def test_consumer_repeats_a_merge_that_died(spark, tmp_path, monkeypatch):
    hist = spark.createDataFrame(
        [(1, 1, "INSERT", "a"), (2, 1, "INSERT", "b"), (1, 2, "UPDATE", "c"), (2, 2, "DELETE", "b"), (3, 2, "INSERT", "d")],
        "k long, version long, op string, v string",
    )
    first = consume.DimensionSync(spark, str(tmp_path), "k", ["v"])
    first.seed(hist, 1)
    with monkeypatch.context() as m:
        m.setattr(merge.KeyedTable, "merge", lambda *a: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError, match="lost"):
            first.run(hist, 2)
    second = consume.DimensionSync(spark, str(tmp_path), "k", ["v"])
    assert rows_of(second.table()) == [(1, "c"), (3, "d")]
    assert not second.run(hist, 2)


PRODUCT_LINES = "product_id,brand,model,frame,wheel_size,price\n"


def write_file(root, name, lines, at):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(PRODUCT_LINES + lines)
    os.utime(path, (at, at))


def test_product_files_are_applied_once_in_order_of_arrival(spark, tmp_path):
    root, state = str(tmp_path / "stage"), str(tmp_path / "state")
    write_file(root, "products/b.csv", "1,old,,,,10\n2,two,,,,\n,none,,,,1\n", 1000)
    write_file(root, "products/a.csv", "1,first,m,,,11\n1,new,,,,12\nx,bad,,,,1\n", 2000)
    brands = lambda: {r.product_id: (r.brand, r.model, r.file_path, r.file_row_number) for r in staged.product_files_upsert(spark, root, state).collect()}
    want = {1: ("new", None, "products/a.csv", 2), 2: ("two", None, "products/b.csv", 2)}
    assert brands() == want
    assert brands() == want
    # A file that turns up late but is older changes only what is new in it.
    write_file(root, "products/c.csv", "1,late,,,,1\n3,three,,,,3\n", 1500)
    write_file(root, "products/d.csv", "2,,,,,5\n", 3000)
    assert brands() == {1: want[1], 2: (None, None, "products/d.csv", 1), 3: ("three", None, "products/c.csv", 2)}


IDS = csv.fields_for([("id", "bigint")])


def test_load_that_died_adds_no_row_twice(spark, tmp_path, monkeypatch):
    root, target = str(tmp_path / "stage"), str(tmp_path / "rows")
    write_file(root, "ids/a.csv", "1\n2\nbad\n", 1000)
    ledger = load.Ledger(spark, str(tmp_path / "ledger"))
    run = lambda: load.load(spark, root, IDS, prefix="ids/", target=target, ledger=ledger)
    with monkeypatch.context() as m:
        m.setattr(load.Ledger, "record", lambda *a: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError, match="lost"):
            run()
    run()
    run()
    assert sorted(r.id for r in load.loaded_rows(spark, target, ledger).collect()) == [1, 2]


def test_dry_run_reads_the_text_once_and_writes_nothing(spark, tmp_path):
    root = str(tmp_path / "stage")
    # Made-up rows, over several splits, with a bad one now and then.
    lines = [str(i) if i % 1000 else f"bad{i}" for i in range(1, 20001)]
    write_file(root, "ids/a.csv", "\n".join(lines) + "\n", 1000)
    write_file(root, "ids/b.csv", "", 1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        out = load.load(spark, root, IDS, prefix="ids/", policy="validate", target=str(tmp_path / "t"), scratch=str(tmp_path / "s"))
        errors = out.rejects.select("file_row_number", "rejected_record")
        assert rows_of(errors) == sorted([(i, f"bad{i}") for i in range(1000, 20001, 1000)], key=repr)
        plan = errors._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [value") == 1
        report = {r.file_path: r[2:5] for r in out.report.collect()}
        assert report == {"ids/a.csv": (20000, 0, 20), "ids/b.csv": (0, 0, 0)}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(os.listdir(tmp_path)) == ["stage"]


def test_stage_format_holds_unless_a_load_names_its_own(spark, tmp_path):
    root = str(tmp_path / "stage")
    fields = csv.fields_for([("id", "bigint"), ("name", "string")])
    os.makedirs(f"{root}/f")
    with open(f"{root}/f/a.txt", "w") as f:
        f.write('title\nid;name\n1;"a;|b"\n')
    names = lambda **kw: [r.name for r in load.load(spark, root, fields, prefix="f/", **kw).accepted.collect()]
    stage.set_format(spark, root, stage.FileFormat(sep=";", skip_header=2))
    assert names() == ["a;|b"]
    assert names(sep="|", skip_header=3) == []
    assert stage.list_files(spark, root).count() == 1

