"""The streaming stock ledger on made-up deliveries: late lines, corrections, unseen products and repeated batches."""

import datetime as dt
import os

import pytest

from aislekit.operators import inventory as inv
from aislekit.streaming import ledger

DAY = dt.date(2025, 3, 1)


def at(day, hour=10):
    return dt.datetime.combine(DAY, dt.time(hour)) + dt.timedelta(days=day)


def line(line_id, product, day, quantity, received=None):
    return ("line", line_id, product, at(day), quantity, at(day if received is None else received, 12), DAY + dt.timedelta(days=day))


def stock(kind, product, day, units):
    return (kind, None, product, None, units, None, DAY + dt.timedelta(days=day))


SCHEMA = "kind STRING, line_order_id LONG, product_id LONG, order_datetime TIMESTAMP_NTZ, quantity LONG, received_at TIMESTAMP_NTZ, day DATE"

BATCHES = [
    [stock("receipt", 5, 0, 10), stock("purge", 5, 3, 10), line(1, 5, 0, 4), line(2, 5, 1, 3), line(3, 6, 1, 2)],
    [line(2, 5, 1, 5, received=2), line(4, 99, 2, 1), line(5, 5, 16, 1)],       # corrects line 2; product 99 is unknown; day 0 and 1 close
    [line(6, 5, 1, 9), line(7, 5, 2, 1), line(8, 7, 0, 3), line(9, 5, 16, 80)],   # 6 and 8 come for closed days, 7 for an open one
    [line(10, 5, 40, 2)],                                                         # closes all but the last day
]


def run(spark, folder, repeat=()):
    products = spark.createDataFrame([(5,), (6,), (7,)], "product_id LONG")
    for k, rows in enumerate(BATCHES):
        for _ in range(1 + (k in repeat)):
            ledger.advance(spark.createDataFrame(rows, SCHEMA), k, products, folder)
    return products


@pytest.mark.parametrize("repeat", [(), (0, 1, 2, 3)], ids=["once", "every batch twice"])
def test_late_lines_are_counted_and_change_nothing(spark, scratch_dir, repeat):
    folder = os.path.join(scratch_dir, "ledger")
    products = run(spark, folder, repeat)
    got = {(r.product_id, (r.day - DAY).days): tuple(r)[2:] for r in ledger.whole_ledger(spark, folder, products).collect()}
    # received, expired, demand, sold, short, on hand
    assert got == {(5, 0): (10, 0, 4, 4, 0, 6), (5, 1): (0, 0, 5, 5, 0, 1), (6, 1): (0, 0, 2, 0, 2, 0), (5, 2): (0, 0, 1, 1, 0, 0),
                   (5, 16): (0, 0, 1, 0, 1, 0), (5, 40): (0, 0, 2, 0, 2, 0)}
    assert {r.line_order_id for r in ledger.late_rows(spark, folder).collect()} == {6, 8}
    assert {(r.product_id, (r.day - DAY).days): r.rows for r in ledger.late_counts(spark, folder).collect()} == {(5, 1): 1, (7, 0): 1}
    closed = ledger.closed_ledger(spark, folder)
    assert closed.columns == inv.LEDGER_COLUMNS and closed.count() == 5


def test_empty_batches(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "ledger")
    products = spark.createDataFrame([(5,)], "product_id LONG")
    for k in range(2):
        ledger.advance(spark.createDataFrame([], SCHEMA), k, products, folder)
    assert ledger.whole_ledger(spark, folder, products).count() == 0
