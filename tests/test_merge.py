"""Merges by clauses from the caller, and the tables and histories that keep their state."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.operators.merge import KeyedTable, delete_matched, insert_unmatched, merge, update_matched
from tidewater.operators.stored_history import StoredHistory

STOCK = "item long, amount long, note string"
MOVES = "item long, amount long, gone boolean"


def clauses():
    return [
        delete_matched(F.expr("s.gone and t.amount = 0")),
        update_matched(F.expr("s.amount <> 0"), {"amount": F.expr("t.amount + s.amount")}),
        insert_unmatched(F.expr("not s.gone"), {"item": F.col("s.item"), "amount": F.col("s.amount"), "note": F.lit("new")}),
    ]


@pytest.mark.parametrize("repeats", [True, False])
def test_first_clause_that_holds_is_applied(spark, repeats):
    stock = spark.createDataFrame([(1, 0, "a"), (2, 0, "b"), (3, 5, "c"), (4, 5, "d"), (None, 1, "e"), (3, 6, "f")], STOCK)
    moves = spark.createDataFrame([(1, 9, True), (2, 2, False), (3, 1, True), (5, 7, False), (6, 7, True), (None, 8, False)], MOVES)
    got = merge(stock, moves, "item", clauses(), repeats).collect()
    assert sorted(got, key=repr) == sorted(
        [(2, 2, "b"), (3, 6, "c"), (3, 7, "f"), (4, 5, "d"), (None, 1, "e"), (5, 7, "new"), (None, 8, "new")], key=repr
    )


def test_source_rows_that_fire_nothing_have_no_effect(spark):
    stock = spark.createDataFrame([(1, 5, "a")] * 2, STOCK)
    moves = spark.createDataFrame([(1, 0, False), (1, 0, True), (1, 3, False)], MOVES)
    assert [tuple(r) for r in merge(stock, moves, "item", clauses()).collect()] == [(1, 8, "a")] * 2
    with pytest.raises(Exception, match="several change rows for key 1"):
        merge(stock, moves.unionAll(moves), "item", clauses()).collect()


def test_several_keys_and_columns_by_name(spark):
    target = spark.createDataFrame([("a", 1, "x", 1.5)], "k string, n long, v string, kept double")
    source = spark.createDataFrame([("a", 1, "y"), ("a", 2, "z"), ("a", 2, "z")], "k string, n long, v string")
    got = merge(target, source, ["k", "n"], [update_matched(), insert_unmatched()])
    assert sorted(map(tuple, got.collect()), key=repr) == [("a", 1, "y", 1.5), ("a", 2, "z", None), ("a", 2, "z", None)]


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_ino for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


def test_merge_rewrites_only_touched_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "t"), "k", "k long, v string", partitions=8)
    assert table.table().count() == 0
    upsert = [delete_matched(F.expr("s.v is null")), update_matched(), insert_unmatched()]
    rows = spark.range(100).selectExpr("id as k", "'a' as v")
    assert len(table.merge(rows, upsert)) == 8
    before = files(tmp_path / "t")
    touched = table.merge(spark.createDataFrame([(7, "b")], "k long, v string"), upsert)
    after = files(tmp_path / "t")
    changed = {f for f in before.keys() | after.keys() if before.get(f) != after.get(f)}
    assert len(touched) == 1 and changed and all(f"part={touched[0]}/" in f for f in changed)
    assert {r.k: r.v for r in table.table().collect()} == {**dict.fromkeys(range(100), "a"), 7: "b"}
    # A partition that loses all its rows is empty afterwards.
    table.merge(rows.selectExpr("k", "cast(null as string) as v"), upsert)
    assert KeyedTable(spark, str(tmp_path / "t"), "k", "k long, v string", partitions=8).table().count() == 0


def test_reading_before_the_horizon_is_an_error(spark, tmp_path):
    changes = [(1, 1, "INSERT", "a"), (2, 2, "INSERT", "b"), (1, 3, "UPDATE", "c"), (2, 4, "DELETE", "b")]
    stored = StoredHistory(spark, str(tmp_path), "k", ["v"])
    stored.write(spark.createDataFrame(changes, "k long, version long, op string, v string"))
    whole = {v: sorted(stored.snapshot(v).collect()) for v in range(1, 5)}
    stored.fold(3)
    again = StoredHistory(spark, str(tmp_path), "k", ["v"])
    assert {v: sorted(again.snapshot(v).collect()) for v in (3, 4)} == {v: whole[v] for v in (3, 4)}
    assert sorted(again.snapshot(4, inclusive=False).collect()) == whole[3]
    assert again.net_changes(3, 4).count() == 1
    for read in (lambda: again.snapshot(2), lambda: again.snapshot(3, inclusive=False), lambda: again.net_changes(2, 4), lambda: again.fold(1)):
        with pytest.raises(ValueError, match="no longer kept"):
            read()
