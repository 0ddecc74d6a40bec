"""CSV unload round trips: every value comes back exactly."""

import datetime as dt

from tidewater.plans import star

from .conftest import assert_same, data_dir

SCHEMA = "id bigint, text string, amount decimal(38,0), day date, at timestamp_ntz"


def test_orders_round_trip(spark, duck):
    assert_same(star.unload_orders_csv(spark, data_dir()), duck, "SELECT * FROM shop_orders")
