"""Jobs that go on from stored state, and input at the edges of what files hold."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.functions import json as J
from tidewater.operators.merge import merge_changes
from tidewater.operators.tables import conform
from tidewater.plans import bikes, star
from tidewater.sources import csv

from .conftest import data_dir

SMALL = data_dir("sf0.001")


def test_very_long_quoted_field_is_split(spark):
    long = "x," * 500_000
    row = spark.createDataFrame([(f'a,"{long}",b',)], "line string").select(csv.fields(F.col("line")).alias("f")).first()
    assert row.f == ["a", long, "b"]


@pytest.mark.parametrize(
    ("text", "valid"),
    [("{a-b:1}", False), ("{a$:1}", False), ("{@a:1}", False), ('{a_1:"x-y:2"}', True), ('{"a-b": -1, c:[1.5e-3]}', True), (r'{"q\"-z:":1}', True)],
)
def test_bare_keys(spark, text, valid):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select("t", J.parse_checked(df.t)["valid"].alias("v")).select("v", J.check_error(F.col("t"), F.col("v")).alias("e")).first()
    assert got.v is valid and (got.e is None) is valid


def test_merge_into_a_target_with_repeated_keys(spark):
    target = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k long, v string")
    change = spark.createDataFrame([(1, "new", "INSERT", True)], "k long, v string, action string, is_update boolean")
    assert sorted(merge_changes(target, change, "k").collect()) == [(1, "new"), (1, "new"), (2, "c")]
    with pytest.raises(Exception, match="several change rows"):
        merge_changes(target, change.unionAll(change), "k").collect()


def test_declared_numbers_are_rounded_and_booleans_strict(spark):
    df = spark.createDataFrame([(2.5, "2.5", "true")], "a double, b string, c string")
    assert conform(df, [("a", "bigint"), ("b", "int"), ("c", "boolean")]).first()[:] == (3, 3, True)
    with pytest.raises(Exception, match="does not fit"):
        conform(spark.createDataFrame([("Yes",)], "c string"), [("c", "boolean")]).collect()


def test_audit_and_keys_go_on_from_the_last_run(spark, tmp_path):
    first = sorted(star.load_audit_append(spark, SMALL, str(tmp_path / "audit")).collect())
    assert sorted(star.load_audit_append(spark, SMALL, str(tmp_path / "audit")).collect()) == first
    keys = sorted(star.product_surrogate_keys(spark, SMALL, str(tmp_path / "keys")).collect())
    assert sorted(star.product_surrogate_keys(spark, SMALL, str(tmp_path / "keys")).collect()) == keys


def test_every_weekly_run_commits_its_offset(spark):
    runs = bikes.bike_changes_consume(spark, SMALL).orderBy("run_at").collect()
    assert len(runs) > 1
    assert all(a.to_version == b.from_version for a, b in zip(runs, runs[1:]))
