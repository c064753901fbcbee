import datetime as dt

import pytest

from aislekit.operators import restock as ops
from aislekit.plans import restock as jobs
from tests.oracle import assert_matches


@pytest.mark.parametrize("fn,sql", [
    (jobs.restock_plan, jobs.RESTOCK_PLAN_SQL),
    (jobs.restock_schedule, jobs.RESTOCK_SCHEDULE_SQL),
    (jobs.trading_days, jobs.TRADING_DAYS_SQL),
    (jobs.due_restock_days, jobs.DUE_RESTOCK_DAYS_SQL),
    (jobs.receive_batches, jobs.RECEIVE_BATCHES_SQL),
])
@pytest.mark.parametrize("which", ["sf_small", "odd_root"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_matches(fn(spark, root), root, sql)


def test_plan_uses_first_sale_time_and_integer_buffer(spark):
    # Shelf life 3 days: sales of 20 at 09:00 on day 1, then 30 at 08:00 and 7
    # at 10:00 three days later. The 08:00 sale is still in the first 3-day
    # period because periods start at the first sale's time of day.
    sales = spark.createDataFrame([
        (1, dt.datetime(2024, 1, 1, 9), 20),
        (1, dt.datetime(2024, 1, 4, 8), 30),
        (1, dt.datetime(2024, 1, 4, 10), 7),
    ], "product_id BIGINT, order_datetime TIMESTAMP_NTZ, quantity INT")
    shelf = ops.with_tier(spark.createDataFrame([(1, 3)], "product_id BIGINT, shelf_life_days INT"))
    rows = ops.restock_plan(sales, shelf).orderBy("restock_date").collect()
    assert [(r.restock_date, r.sold, r.plan_qty) for r in rows] == [
        (dt.date(2024, 1, 1), 50, 55), (dt.date(2024, 1, 4), 7, 8)]


@pytest.mark.parametrize("days,period,buffer", [
    (5, 3, 10), (6, 6, 8), (12, 6, 8), (13, 15, 10), (30, 15, 10), (31, 30, 12), (90, 30, 12),
    (91, 90, 15), (1000, 90, 15), (0, 3, 10)])
def test_tier_edges(spark, days, period, buffer):
    df = ops.with_tier(spark.createDataFrame([(days,)], "shelf_life_days INT"))
    row = df.first()
    assert (row.period_days, row.buffer_pct) == (period, buffer)


def test_results_do_not_depend_on_session_time_zone(spark, sf_small):
    from aislekit.plans import lines
    base_plan = sorted(tuple(r) for r in jobs.restock_plan(spark, sf_small).collect())
    base_ingest = sorted(tuple(r) for r in lines.ingest_order_lines(spark, sf_small).collect())
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(tuple(r) for r in jobs.restock_plan(spark, sf_small).collect()) == base_plan
        assert sorted(tuple(r) for r in lines.ingest_order_lines(spark, sf_small).collect()) == base_ingest
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
