"""Declared-table inserts: by position, by name with defaults, and refusals."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidewater.operators.tables import conform, insert_into

STAFF = [("id", "decimal(38,0)"), ("name", "varchar(5)"), ("salary", "decimal(38,0)")]


def test_by_position_converts_text(spark):
    df = spark.createDataFrame([("102", "Ann", "3000"), ("7", None, None)], "a string, b string, c string")
    rows = sorted(conform(df, STAFF).collect())
    assert rows[0] == (Decimal(7), None, None) and rows[1] == (Decimal(102), "Ann", Decimal(3000))


def test_by_name_fills_defaults(spark, tmp_path):
    clubs = [("id", "bigint"), ("club", "string"), ("country", "string"), ("insert_time", "timestamp_ntz")]
    df = spark.createDataFrame([("Velo", 1)], "club string, ID bigint")
    when = F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
    insert_into(df, str(tmp_path / "clubs"), clubs, by_position=False, defaults={"insert_time": when})
    row = spark.read.parquet(str(tmp_path / "clubs")).first()
    assert (row.id, row.club, row.country, row.insert_time) == (1, "Velo", None, dt.datetime(2025, 1, 1))


@pytest.mark.parametrize("values", [("x12", "Ann", "1"), ("1", "Annabel", "1")], ids=["not-a-number", "too-long"])
def test_refuses_values_that_do_not_fit(spark, values):
    df = spark.createDataFrame([values], "a string, b string, c string")
    with pytest.raises(Exception):
        conform(df, STAFF).collect()
