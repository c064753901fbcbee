import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F


def test_return_window_edge(spark):
    from aislekit.operators.lines import with_return_rule
    t0 = dt.datetime(2025, 3, 1, 12)
    df = spark.createDataFrame([
        (1, t0, t0 + dt.timedelta(seconds=604_799), True),
        (2, t0, t0 + dt.timedelta(seconds=604_800), True),
        (3, t0, dt.datetime(1900, 1, 1), False),
    ], "id INT, order_datetime TIMESTAMP_NTZ, return_time TIMESTAMP_NTZ, money_return BOOLEAN")
    rows = {r.id: (r.return_time is not None, r.money_return) for r in with_return_rule(df).collect()}
    assert rows == {1: (True, True), 2: (False, False), 3: (False, False)}
