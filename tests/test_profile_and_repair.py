"""Column profiles, repaired facts, sales with unknown members, rider records and changing exports."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.plans import profile, profile_sql, repair, riders, staged, star, star_sql
from tidewater.sources.records import staged_records

from .conftest import assert_same, data_dir, rows_of


def test_profile_matches_sql(spark, duck):
    assert_same(profile.raw_column_profile(spark, data_dir()), duck, profile_sql.RAW_COLUMN_PROFILE_SQL)


def test_profile_of_odd_values(spark):
    rows = spark.createDataFrame([("é ", 1, None), ("", 1, None), (None, None, None), (" x", 2, None), ("", 3, None)], "t string, n int, empty string")
    assert rows_of(profile.profile_columns(profile.column_values(rows, "made"))) == [
        ("made", "empty", 5, 5, 0, 0, None),
        ("made", "n", 5, 1, 3, None, None),
        ("made", "t", 5, 1, 3, 2, 2),
    ]


def test_repeated_values_of_a_column_make_one_row(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), (None, 1), (None, 2)], "t string, n int")
    counts = profile.column_values(rows, "made").select("column_name", "text", "is_null", "n")
    assert rows_of(counts) == sorted([("n", None, False, 3), ("n", None, False, 1), ("t", "a", False, 2), ("t", None, True, 2)], key=repr)


def test_repair_matches_sql_and_is_final(spark, duck, tmp_path):
    state = str(tmp_path / "facts")
    assert_same(repair.fct_orders_repair(spark, data_dir(), state), duck, star_sql.FACT_DIFFERENCES_SQL)
    assert repair.fct_orders_repair(spark, data_dir(), state).isEmpty()
    wanted = "SELECT DISTINCT order_id, order_date, product_id, quantity, shop_id FROM (SELECT *, max(loaded_at) OVER (PARTITION BY order_id) AS top FROM shop_orders) WHERE loaded_at = top"
    assert_same(repair.FactRepair(spark, state).facts.table(), duck, wanted)


def test_repair_sets_copies_and_leaves_other_partitions(spark, tmp_path):
    day = dt.date(2025, 1, 1)
    row = lambda i, q: (i, day, None, Decimal(q), 7)
    job = repair.FactRepair(spark, str(tmp_path / "facts"))
    job.facts.fill(spark.createDataFrame([row(1, 5), row(1, 5), row(2, 1), row(3, 4)], repair.FACTS))
    wanted = spark.createDataFrame([row(1, 5), row(2, 9), row(3, 4)], repair.FACTS)
    found = repair.row_differences(job.facts.table(), wanted)
    found = spark.createDataFrame(found.collect(), found.schema)
    assert [(r.order_id, int(r.quantity), r.fact_copies, r.wanted_copies) for r in found.orderBy("order_id", "quantity").collect()] == [
        (1, 5, 2, 1), (2, 1, 1, 0), (2, 9, 0, 1),
    ]
    for _ in range(2):  # applying them again changes nothing
        assert len(repair.apply_differences(job.facts, found)) <= 2
        assert rows_of(job.facts.table()) == rows_of(wanted)


def test_repair_shuffles_facts_by_order_only(spark, tmp_path, capsys):
    at = dt.datetime(2025, 1, 1)
    row = lambda i, q: (i, None, None, Decimal(q), 7)
    facts = repair.FactRepair(spark, str(tmp_path / "facts")).facts
    facts.fill(spark.createDataFrame([row(1, 5), row(1, 5), row(2, 1), row(None, 3)], repair.FACTS))
    raw = spark.createDataFrame([(*row(1, 5), at), (*row(2, 1), at), (*row(2, 9), at + dt.timedelta(1)), (*row(None, 3), at)], f"{repair.FACTS}, loaded_at timestamp_ntz")
    held = facts.by_key()
    found = repair.row_differences(held, star.latest_rows(raw, "order_id").select(*facts.columns.names))
    differing = found.collect()
    found.explain()
    final_plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    shuffles = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", final_plan)
    assert shuffles and all(re.fullmatch(r"order_id#\d+L?", keys) for keys in shuffles)
    want = [(1, 5, 2, 1), (2, 1, 1, 0), (2, 9, 0, 1), (None, 3, 1, 0)]
    assert rows_of(found.select("order_id", F.col("quantity").cast("int"), "fact_copies", "wanted_copies")) == sorted(want, key=repr)
    repair.apply_differences(facts, spark.createDataFrame(differing, found.schema), held)
    held.unpersist()
    assert rows_of(facts.table()) == sorted([row(1, 5), row(2, 9)], key=repr)


def test_rider_records_take_names_of_either_source(spark):
    # Riders made up for the test.
    winners = spark.createDataFrame([("Ana", 2), ("Ana", None), ("Bo", None), (None, 9)], "name string, stages_won long")
    results = spark.createDataFrame([("Ana", 4), ("Ana", 3), ("ana", None), (None, 1)], "rider string, rank long")
    assert rows_of(riders.records_by_rider(winners, results)) == [("Ana", 2, 2, 2, 3), ("Bo", 1, None, 0, None), ("ana", 0, None, 1, None)]


def test_exports_of_two_layouts_load_into_one_table(spark, tmp_path):
    # Exports made up for the test.
    spark.createDataFrame([("7", " Kona", "", "12"), (None, None, "B", None)], "ProductID string, Brand string, Model string, Price string").write.parquet(f"{tmp_path}/exports/old")
    new = "product_id long, price decimal(38,0), brand string, model string, frame string, wheel_size string"
    spark.createDataFrame([(8, Decimal(10**30), "kona ", "C", "steel", '29"')], new).write.parquet(f"{tmp_path}/exports/new")
    records = staged_records(spark, str(tmp_path), "exports")
    assert records.where("try_variant_get(record, '$.ProductID', 'string') = '7'").count() == 1
    got = staged.product_exports_load(spark, str(tmp_path), "exports", {"product_id": ["ProductID"]})
    assert rows_of(got) == sorted(
        [("old", 7, " Kona", "", None, None, Decimal(12)), ("old", None, None, "B", None, None, None), ("new", 8, "kona ", "C", "steel", '29"', Decimal(10**30))], key=repr
    )


def test_an_export_value_that_does_not_fit_fails_the_load(spark, tmp_path):
    spark.createDataFrame([("seven",)], "ProductID string").write.parquet(f"{tmp_path}/exports/old")
    with pytest.raises(Exception, match="product_id"):
        staged.product_exports_load(spark, str(tmp_path), "exports", {"product_id": ["ProductID"]})
