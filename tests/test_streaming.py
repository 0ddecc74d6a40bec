"""Streaming jobs on small inputs written here: arrival, restart and replay."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.operators import history as H
from tidewater.sources import csv
from tidewater.streaming.changes import ChangeApplyStream
from tidewater.streaming.orders import OrderDedupStream

from .conftest import rows_of

FIELDS = csv.fields_for([("id", "bigint"), ("qty", "decimal(38,0)")])


CHANGES = "change_id bigint, version bigint, committed_at timestamp_ntz, op string, bike_id bigint, name string, captured_at timestamp_ntz"


def test_change_apply_stream_matches_latest_snapshot(spark, tmp_path):
    day = lambda d, h=0: dt.datetime(2025, 1, d, h)
    # Made-up change log: version 2's update arrives late, one row twice.
    rows = [
        (1, 1, day(1), "INSERT", 1, "a", day(1, 1)),
        (2, 1, day(1), "INSERT", 2, "b", day(1, 1)),
        (3, 2, day(2), "UPDATE", 1, "a2", day(20)),
        (4, 3, day(3), "DELETE", 2, "b", day(3, 1)),
        (5, 4, day(15), "INSERT", 3, "c", day(15, 1)),
        (5, 4, day(15), "INSERT", 3, "c", day(15, 1)),
    ]
    log = spark.createDataFrame(rows, CHANGES)
    log.where(F.col("captured_at") < day(16)).write.parquet(str(tmp_path / "log" / "w0"))
    stream = ChangeApplyStream(spark, str(tmp_path / "out"), "bike_id", ["name"])
    source = spark.readStream.schema(log.schema).parquet(str(tmp_path / "log" / "*"))
    stream.run(source, str(tmp_path / "ckpt")).awaitTermination()
    log.where(F.col("captured_at") >= day(16)).write.parquet(str(tmp_path / "log" / "w1"))
    stream.run(source, str(tmp_path / "ckpt")).awaitTermination()
    want = rows_of(H.snapshot(log.dropDuplicates(["change_id"]), 4, "bike_id", ["name"]))
    assert rows_of(stream.flush()) == want == [(1, "a2"), (3, "c")]


ORDERS = "order_id bigint, order_date date, product_id bigint, quantity decimal(38,0), shop_id bigint, loaded_at timestamp_ntz, file_name string"


def test_dedup_and_units_across_batches(spark, tmp_path):
    t = lambda h: dt.datetime(2025, 1, 1, h)
    d = dt.date(2025, 1, 1)
    rows = [
        (1, d, 5, Decimal(2), 101, t(1), "f1"),
        (1, d, 5, Decimal(2), 101, t(1), "f0"),
        (2, None, None, None, None, t(1), "f1"),
        (1, d, 5, Decimal(2), 101, t(5), "f9"),
        (2, None, None, None, None, t(6), "f9"),
        (1, d, 5, Decimal(3), 101, t(6), "f9"),
    ]
    orders = spark.createDataFrame(rows, ORDERS)
    job = OrderDedupStream(spark, str(tmp_path / "out"), units_by_shop=True)
    source = spark.readStream.schema(orders.schema).parquet(str(tmp_path / "log" / "*"))
    orders.where(F.col("loaded_at") < t(4)).write.parquet(str(tmp_path / "log" / "w0"))
    job.run(source, str(tmp_path / "ckpt")).awaitTermination()
    orders.where(F.col("loaded_at") >= t(4)).write.parquet(str(tmp_path / "log" / "w1"))
    job.run(source, str(tmp_path / "ckpt")).awaitTermination()
    job.run(source, str(tmp_path / "ckpt")).awaitTermination()
    assert rows_of(job.orders()) == sorted(
        [
            (1, d, 5, Decimal(2), 101, t(1), "f0"),
            (2, None, None, None, None, t(1), "f1"),
            (1, d, 5, Decimal(3), 101, t(6), "f9"),
        ],
        key=repr,
    )
    assert rows_of(job.units()) == sorted([(101, Decimal(5), 2), (None, None, 1)], key=repr)


def test_dedup_state_is_kept_on_disk(spark, tmp_path):
    orders = spark.createDataFrame([(1, None, 5, Decimal(2), 101, dt.datetime(2025, 1, 1), "f1")] * 2, ORDERS)
    orders.write.parquet(str(tmp_path / "log"))
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    job = OrderDedupStream(spark, str(tmp_path / "out"))
    job.run(spark.readStream.schema(orders.schema).parquet(str(tmp_path / "log")), str(tmp_path / "ckpt")).awaitTermination()
    assert job.orders().count() == 1
    assert "RocksDBStateStoreProvider" in (tmp_path / "ckpt" / "offsets" / "0").read_text()
    assert spark.conf.get(setting) == before
