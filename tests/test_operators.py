"""Operators on small tables built here, including odd rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.operators import history as H
from tidewater.operators.flatten import flatten
from tidewater.operators.merge import merge_changes

from .conftest import rows_of

PAYLOAD = ["name", "amount"]
HIST = "bike_id bigint, version bigint, op string, name string, amount bigint"

# Version history of (id, name, amount): inserts, an update, deletes and an undo.
HISTORY = [
    (1, 1, "INSERT", "a", 10), (2, 1, "INSERT", "b", 20), (3, 1, "INSERT", "c", 30),
    (4, 2, "INSERT", "d", 40), (5, 2, "INSERT", "e", 50),
    (1, 3, "UPDATE", "a", 11), (2, 3, "UPDATE", "b", 21), (4, 3, "UPDATE", "d", 41),
    (3, 4, "DELETE", "c", 30), (5, 4, "DELETE", "e", 50),
    (1, 5, "UPDATE", "a", 10),
]


@pytest.fixture
def hist(spark):
    return spark.createDataFrame(HISTORY, HIST)


def test_snapshots(spark, hist):
    snap = lambda v: rows_of(H.snapshot(hist, v, "bike_id", PAYLOAD))
    assert snap(1) == [(1, "a", 10), (2, "b", 20), (3, "c", 30)]
    assert snap(3) == [(1, "a", 11), (2, "b", 21), (3, "c", 30), (4, "d", 41), (5, "e", 50)]
    assert snap(5) == [(1, "a", 10), (2, "b", 21), (4, "d", 41)]
    before = rows_of(H.snapshot(hist, 5, "bike_id", PAYLOAD, inclusive=False))
    assert before == snap(4)
    assert rows_of(H.snapshot(hist, 1, "bike_id", PAYLOAD, inclusive=False)) == []


def test_net_changes_and_round_trip(spark, hist):
    net = H.net_changes(hist, 1, 5, "bike_id", PAYLOAD)
    assert rows_of(net) == [
        (2, "b", 20, "DELETE", True),
        (2, "b", 21, "INSERT", True),
        (3, "c", 30, "DELETE", False),
        (4, "d", 41, "INSERT", False),
    ]
    start = H.snapshot(hist, 1, "bike_id", PAYLOAD)
    assert rows_of(merge_changes(start, net, "bike_id", PAYLOAD)) == rows_of(H.snapshot(hist, 5, "bike_id", PAYLOAD))
    kinds = {r[0]: r[1] for r in H.classify_changes(net).collect()}
    assert kinds == {"insert": 1, "update": 1, "delete": 1}


def test_append_only_feed_shows_rows_as_first_inserted(spark, hist):
    rows = rows_of(H.append_only_changes(hist, 1, "bike_id", PAYLOAD).select("bike_id", "name", "amount"))
    assert rows == [(4, "d", 40), (5, "e", 50)]


CHANGE = "bike_id bigint, name string, amount bigint, action string, is_update boolean"


@pytest.mark.parametrize(
    "changes,expected",
    [
        ([(1, "z", 99, "INSERT", False)], [(1, "a", 10), (2, "b", 20), (3, "c", 30)]),
        ([(1, "a", 10, "DELETE", False), (1, "z", 99, "INSERT", False)], [(2, "b", 20), (3, "c", 30)]),
        ([(1, "a", 10, "DELETE", True), (9, "a", 10, "INSERT", True)], [(1, "a", 10), (2, "b", 20), (3, "c", 30)]),
        (
            [(7, "x", 1, "INSERT", False), (7, "y", 2, "INSERT", False)],
            [(1, "a", 10), (2, "b", 20), (3, "c", 30), (7, "x", 1), (7, "y", 2)],
        ),
        ([(None, "n", 0, "INSERT", False)], [(None, "n", 0), (1, "a", 10), (2, "b", 20), (3, "c", 30)]),
    ],
    ids=["insert-existing-ignored", "delete-reinsert-removes", "key-change-ignored", "two-inserts-land", "null-key-inserts"],
)
def test_merge_clauses(spark, hist, changes, expected):
    start = H.snapshot(hist, 1, "bike_id", PAYLOAD)
    got = merge_changes(start, spark.createDataFrame(changes, CHANGE), "bike_id", PAYLOAD)
    assert rows_of(got) == sorted(expected, key=repr)


def test_merge_rejects_two_updates_of_one_row(spark, hist):
    start = H.snapshot(hist, 1, "bike_id", PAYLOAD)
    two = spark.createDataFrame([(1, "p", 1, "INSERT", True), (1, "q", 2, "INSERT", True)], CHANGE)
    with pytest.raises(Exception):
        merge_changes(start, two, "bike_id", PAYLOAD).collect()


def test_fold_keeps_later_snapshots(spark, hist):
    folded = H.fold_history(hist, 3, "bike_id", PAYLOAD)
    for v in (3, 4, 5):
        assert rows_of(H.snapshot(folded, v, "bike_id", PAYLOAD)) == rows_of(H.snapshot(hist, v, "bike_id", PAYLOAD))


def test_validity_intervals(spark, hist):
    got = rows_of(H.validity_intervals(hist, "bike_id", "amount"))
    assert (1, 1, 3, 10) in got and (1, 3, 5, 11) in got and (1, 5, None, 10) in got
    assert (3, 1, 4, 30) in got
    assert (4, 2, 3, 40) in got and (4, 3, None, 41) in got


def test_change_log_check_quarantines(spark):
    log = spark.createDataFrame(
        [
            (1, 1, "s1", dt.datetime(2025, 1, 1), "INSERT", 1),
            (1, 1, "s1", dt.datetime(2025, 1, 1), "INSERT", 1),  # delivered twice
            (2, 2, "s2", dt.datetime(2025, 1, 3), "UPDATE", 1),
            (3, 2, "s2", dt.datetime(2025, 1, 3), "UPSERT", 2),  # unknown op
            (4, 3, "s3", dt.datetime(2025, 1, 2), "INSERT", 3),  # commit time falls
            (5, 4, "s4", dt.datetime(2025, 1, 5), "INSERT", 4),
            (6, 4, "s4", dt.datetime(2025, 1, 5), "DELETE", 4),  # key twice in one version
        ],
        "change_id bigint, version bigint, statement_id string, committed_at timestamp_ntz, op string, bike_id bigint",
    )
    clean, quarantine = H.check_change_log(log)
    assert sorted(r["change_id"] for r in clean.collect()) == [1, 2]
    assert sorted(r["change_id"] for r in quarantine.collect()) == [3, 4, 5, 6]


# Flatten: number of rows per input value (default, array, object, outer).
FLATTEN_CASES = [
    ('[1,null,"a"]', 3, 3, 0, 3),
    ('{"p":1,"q":[2]}', 2, 0, 2, 2),
    ("[]", 0, 0, 0, 1),
    ("{}", 0, 0, 0, 1),
    ("7", 0, 0, 0, 1),
    ("null", 0, 0, 0, 1),
    (None, 0, 0, 0, 1),
]


@pytest.mark.parametrize("text,both,arr,obj,outer", FLATTEN_CASES)
def test_flatten_counts(spark, text, both, arr, obj, outer):
    df = spark.createDataFrame([(text,)], "t string").select(J.parse(F.col("t")).alias("v"))
    assert flatten(df, "v").count() == both
    assert flatten(df, "v", mode="array").count() == arr
    assert flatten(df, "v", mode="object").count() == obj
    assert flatten(df, "v", outer=True).count() == outer


def test_flatten_keys_and_indexes(spark):
    df = spark.createDataFrame([('{"b":[10,20],"a":1}',)], "t string").select(J.parse(F.col("t")).alias("v"))
    members = {(r["key"], r["index"]) for r in flatten(df, "v").collect()}
    assert members == {("a", None), ("b", None)}
    nested = flatten(flatten(df, "v").where(F.col("key") == "b"), "value", prefix="f_")
    assert sorted(r["f_index"] for r in nested.collect()) == [0, 1]


# JSON checking: each case is (text, valid).
JSON_CASES = [
    ('{"a":1}', True),
    ("  [1, 2]\n", True),
    ("{a: 1, b_2: {c: true}}", True),
    ('{"a":1} trailing', False),
    ('{"a":1}{"b":2}', False),
    ('{"a":1,"a":2}', False),
    ('{"a":', False),
    ("", False),
    ("   ", False),
    ("{'a':1}", False),
    ('{"a":NaN}', False),
    ('"text"', True),
    ("null", True),
]


def test_json_checks(spark):
    df = spark.createDataFrame([(t,) for t, _ in JSON_CASES] + [(None,)], "t string")
    checked = df.select("t", J.parse_checked(F.col("t"))["valid"].alias("ok"))
    got = {r["t"]: r["ok"] for r in checked.collect()}
    for text, ok in JSON_CASES:
        assert got[text] is ok, text
    assert got[None] is None
    errors = df.select("t", J.check_error(F.col("t"), J.parse_checked(F.col("t"))["valid"]).alias("e")).collect()
    assert all((r["e"] is None) == (r["t"] is None or dict(JSON_CASES)[r["t"]]) for r in errors)


def test_json_typed_reads(spark):
    text = '{"n": "2.5", "d": 4.5, "i": 7, "s": " 12 ", "b": "TRUE", "z": null, "x": "two", "o": {"b": 1, "a": "é"}}'
    v = J.parse(F.lit(text))
    row = spark.range(1).select(
        J.number(v, "$.n", "bigint").alias("n"),
        J.number(v, "$.d", "decimal(38,0)").alias("d"),
        J.number(v, "$.i", "decimal(3,0)").alias("i"),
        J.number(v, "$.s", "bigint").alias("s"),
        J.boolean(v, "$.b").alias("b"),
        J.number(v, "$.z", "bigint").alias("z"),
        J.number(v, "$.x", "bigint").alias("x"),
        J.canonical(J.get(v, "$.o")).alias("o"),
        J.kind(J.get(v, "$.d")).alias("kd"),
        J.kind(J.get(v, "$.i")).alias("ki"),
        J.kind(J.get(v, "$.z")).alias("kz"),
    ).first()
    assert (row.n, row.d, row.i, row.s, row.b, row.z, row.x) == (3, Decimal(5), Decimal(7), 12, True, None, None)
    assert row.o == '{"a":"é","b":1}'
    assert (row.kd, row.ki, row.kz) == ("decimal", "integer", "null")


def test_record_as_one_variant(spark):
    df = spark.createDataFrame([(1, "a", None)], "id bigint, name string, note string")
    row = df.select(J.record().alias("v")).select(
        J.number(F.col("v"), "$.id", "bigint").alias("id"), J.text(F.col("v"), "$.name").alias("name"), F.to_json("v").alias("j")
    ).first()
    assert (row.id, row.name) == (1, "a")
    assert row.j.startswith('{"id":1,"name":"a"')


def test_counts_per_range_equal_net_changes_per_range(spark, hist):
    bounds = [1, 2, 3, 5]
    got = {r["segment"]: (r["inserts"], r["updates"], r["deletes"]) for r in H.net_change_counts(hist, bounds, "bike_id", PAYLOAD).collect()}
    for k, (a, b) in enumerate(zip(bounds, bounds[1:]), start=1):
        kinds = {r[0]: r[1] for r in H.classify_changes(H.net_changes(hist, a, b, "bike_id", PAYLOAD)).collect()}
        assert got.get(k, (0, 0, 0)) == (kinds["insert"], kinds["update"], kinds["delete"])


def test_catch_up_is_replay_safe(spark, hist, tmp_path):
    from tidewater.operators import consume as C

    sync = C.DimensionSync(spark, str(tmp_path / "dim"), "bike_id", PAYLOAD)
    sync.seed(hist, 1)
    runs = [(dt.datetime(2025, 1, k), v) for k, v in [(1, 1), (2, 3), (3, 3), (4, 5)]]
    assert C.catch_up(sync, hist, runs)
    assert not C.catch_up(C.DimensionSync(spark, str(tmp_path / "dim"), "bike_id", PAYLOAD), hist, runs)
    records = sorted((r["from_version"], r["to_version"]) for r in C.run_records(sync).collect())
    assert records == [(1, 3), (3, 5)]
    assert rows_of(sync.table()) == rows_of(H.snapshot(hist, 5, "bike_id", PAYLOAD))


def test_broadcast_only_when_measured_small(spark):
    from tidewater.operators.joins import fits_broadcast, row_bytes

    df = spark.range(1000).selectExpr("id", "cast(id as string) as s", "cast(id as decimal(38,0)) as d")
    assert row_bytes(df) == 8 + 20 + 16
    assert fits_broadcast(df, max_bytes=1000 * 44)
    assert not fits_broadcast(df, max_bytes=1000 * 44 - 1)
