"""Customer, planning, numbering and export jobs: against their SQL, and on rows made up for the tests."""

import datetime as dt
import os
import random
from collections import Counter

import pytest
from tests.oracle import assert_matches
from pyspark.sql import functions as F

from aislekit.operators import catalog as catalog_ops
from aislekit.operators import customers as customer_ops
from aislekit.operators import demand as demand_ops
from aislekit.operators import forecast, models
from aislekit.operators import inventory as inv
from aislekit.operators.windows import number_rows, number_within
from aislekit.plans import catalog, customers, demand, export, lines, planning, profiling, quality
from aislekit.plans import models as model_plans

JOBS = [(customers, "suggest_products"), (customers, "customer_purchase_patterns"), (planning, "inventory_trends"), (planning, "stock_level_by_day_type"),
        (lines, "number_order_lines"), (lines, "preview_order_lines"), (catalog, "catalog_lookup"), (catalog, "store_dimension"), (catalog, "customer_mix"),
        (profiling, "distinct_values"), (demand, "expected_basket"), (quality, "resume_line_load"), (export, "export_dataset")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module, name", JOBS, ids=[name for _, name in JOBS])
def test_job_matches_sql(spark, data_root, module, name, folder):
    root = os.path.join(data_root, folder)
    assert_matches(getattr(module, name)(spark, root), root, getattr(module, f"{name.upper()}_SQL"))


def at(day, hour=10):
    return dt.datetime(2025, 3, day, hour)


def test_suggestions_by_hand(spark):
    # Customer 1 last bought 10 and 11; with 10 go 12 (twice) and 13, with 11 goes 13. Customer 2 knows everything but 11. Guests count as receipts.
    rows = [(1, 1, 14, at(1)), (2, 1, 10, at(5)), (2, 1, 11, at(5)), (2, 1, 10, at(5)), (3, None, 10, at(2)), (3, None, 12, at(2)), (4, 2, 10, at(3)), (4, 2, 12, at(3)),
            (4, 2, 13, at(3)), (5, None, 11, at(2)), (5, None, 13, at(2))]
    clean = spark.createDataFrame(rows, "order_id long, customer_id long, product_id long, order_datetime timestamp_ntz")
    got = {tuple(r) for r in customer_ops.suggest_products(clean).collect()}
    assert got == {(1, 1, 12, 2), (1, 2, 13, 2), (2, 1, 11, 2)}
    assert len(customer_ops.suggest_products(clean, count=1).collect()) == 2


def test_suggestions_meet_few_partners_of_a_best_seller(spark):
    # Made-up receipts: product 0 sells with all 400 others, each pair less often than the one before it; customers 0 to 9 know many products.
    draw = random.Random(5)
    receipts = [(order, order % 150, {0 if draw.random() < .6 else draw.randrange(9), *(int(400 * draw.random()**4) for _ in range(draw.randrange(1, 5)))}) for order in range(4000)]
    receipts += [(4000 + p, None if p % 9 else p % 10, {0, p}) for p in range(1, 401)]
    rows = [(order, customer, product, at(1) + dt.timedelta(minutes=order)) for order, customer, items in receipts for product in items]
    clean = spark.createDataFrame(rows, "order_id long, customer_id long, product_id long, order_datetime timestamp_ntz")
    together, known, last = Counter(), {}, {}
    for _, customer, items in receipts:
        together.update((p, q) for p in items for q in items if p != q)
        if customer is not None:
            known.setdefault(customer, set()).update(items)
            last[customer] = items
    for count in (1, 10, 60):
        want = set()
        for customer, items in last.items():
            scores = {q: sum(together[p, q] for p in items) for q in range(401) if q not in known[customer]}
            best = sorted((-score, q) for q, score in scores.items() if score)[:count]
            want |= {(customer, rank, q, -score) for rank, (score, q) in enumerate(best, 1)}
        assert {tuple(r) for r in customer_ops.suggest_products(clean, count).collect()} == want
    pairs = spark.createDataFrame([(p, q, n) for (p, q), n in together.items()], "product_id long, other_id long, together long")
    own = clean.where("customer_id IS NOT NULL").select("customer_id", "product_id").distinct()
    items = customer_ops.last_receipt_items(clean)
    met = customer_ops.likely_partners(items, pairs, own, 10).count()
    assert 10 * len(last) <= met < items.join(pairs, "product_id").count() / 5


def daily_units(spark, root):
    return planning.materialize(inv.daily_demand(planning.accepted_lines(spark, root, ["product_id", "order_datetime", "quantity"])).withColumnRenamed("d", "units"))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_forecast_beats_the_product_mean(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    rows = planning.demand_forecast(spark, root).toPandas()
    daily = daily_units(spark, root).toPandas()
    last, first = daily.day.max(), daily.day.min()
    check = rows[rows.day <= last]
    assert len(rows) == 56 * daily.product_id.nunique() and rows.expected_units.min() >= 0
    assert rows[rows.day > last].actual_units.isna().all()
    assert check.actual_units.sum() == daily[daily.day > last - dt.timedelta(28)].units.sum()
    known = daily[daily.day <= last - dt.timedelta(28)]
    mean = known.groupby("product_id").units.sum() / ((last - first).days + 1 - 28)
    plain = check.product_id.map(mean).fillna(0)
    assert ((check.expected_units - check.actual_units)**2).sum() < ((plain - check.actual_units)**2).sum()


def test_forecast_never_sees_the_check_period(spark, sf_small):
    daily = daily_units(spark, sf_small)
    last = daily.agg(F.max("day")).first()[0]
    changed = daily.withColumn("units", F.when(F.col("day") > last - dt.timedelta(28), F.col("units") * 50).otherwise(F.col("units")))
    before, after = ({(r.product_id, r.day): r.expected_units for r in forecast.forecast_with_check(d).collect()} for d in (daily, changed))
    assert all(before[k] == pytest.approx(after[k]) for k in before if k[1] <= last)
    assert any(before[k] != pytest.approx(after[k]) for k in before if k[1] > last)


def test_stock_trends_keep_the_balance(spark, sf_small):
    rows = planning.inventory_trends(spark, sf_small).toPandas().sort_values(["store_id", "category", "day"])
    groups = rows.groupby(["store_id", "category"])
    assert groups.day.nunique().nunique() == 1
    change = rows.received - rows.expired - rows.demand + rows.short
    assert (rows.on_hand == groups.on_hand.shift(fill_value=0) + change).all()


def test_numbers_have_no_gaps(spark):
    rows = spark.range(20_000).select(F.concat(F.lit("k"), F.md5(F.col("id").cast("string"))).alias("name"), F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 997 == 1, None).otherwise("b").alias("g"))
    names = [r.name for r in number_rows(rows, ["name"]).orderBy("position").collect()]
    assert names == sorted(names) and number_rows(rows, ["name"]).agg(F.min("position"), F.max("position"), F.count_distinct("position")).first() == (1, 20_000, 20_000)
    per = number_within(rows, ["g"], ["name"]).groupBy("g").agg(F.min("position"), F.max("position"), F.count_distinct("position"), F.count(F.lit(1))).collect()
    assert len(per) == 3 and all(r[1] == 1 and r[2] == r[3] == r[4] for r in per)
    assert catalog_ops.assign_ids(rows.limit(0), "X", ["name"]).count() == 0


def test_tree_importances(spark, sf_small):
    rows = model_plans.cart_tree_importances(spark, sf_small).toPandas()
    assert set(rows.model) == {"forest", "boosted"} and rows.groupby("model").importance.sum().tolist() == pytest.approx([1, 1])
    assert all(sorted(g["rank"]) == list(range(1, len(g) + 1)) for _, g in rows.groupby("model"))
    # Made-up carts: the size depends on the family alone, and every store location is the same.
    carts = spark.createDataFrame([(i, i % 6 + 1, i % 2, "High", ["A", "B"][i % 5 == 0], 3 * (i % 6) + 1) for i in range(400)],
                                  "cart_id long, family_size int, discount_flag int, store_location string, holiday string, cart_size int")
    design = models.design(carts.withColumn("discount_flag", F.lit(0)))
    for fit in (models.fit_forest, models.fit_boosted):
        shares = {r.feature: r.importance for r in models.importance_ranking(fit(design, 5)[0], design.names, spark).collect()}
        assert shares["discount_flag"] == 0 and shares["family_size"] > 0.99 and sum(shares.values()) == pytest.approx(1)


def test_export_can_be_repeated(spark, sf_small, scratch_dir):
    folder = os.path.join(scratch_dir, "dataset")
    first = sorted(tuple(r) for r in export.run_export(spark, sf_small, folder).collect())
    os.rename(folder, folder + ".retired-0")    # as a run leaves it that stops between its two renames
    assert sorted(tuple(r) for r in export.run_export(spark, sf_small, folder).collect()) == first
    assert sorted(os.listdir(folder)) == [name for name, _ in first] and len(first) == 13
    assert all(spark.read.parquet(f"{folder}/{name}").count() == count for name, count in first)


def test_addresses_with_two_parts_have_no_region(spark):
    rows = spark.createDataFrame([("#1, Elm St, Old Town, North, Starville",), ("Elm St, North",), ("a, b, c",), (None,)], "address string")
    assert [(r.neighbourhood, r.region) for r in catalog.address_parts(rows).collect()] == [("Old Town", "North"), (None, None), ("a", "b"), (None, None)]


def test_basket_factors_can_be_replaced(spark):
    receipts = spark.createDataFrame([(1, dt.date(2025, 3, 3), "High", 1, 0, "Normal Day"), (2, dt.date(2025, 3, 3), None, 0, 1, "Easter")],
                                     "order_id long, order_date date, category string, member int, discount_flag int, holiday_name string")
    # 15 * 0.95 * 1.15 * 1.15 = 18.8; 15 * 0.95 * 0.9 + 22.5 * 0.3 + 18.75 * 0.2 = 23.3
    assert [r.expected_units for r in demand_ops.expected_basket(receipts).collect()] == [18, 23]
    own = demand_ops.BasketFactors(base=100, weekday={}, member={}, store={"High": 2}, holiday={}, discount={})
    assert [r.expected_units for r in demand_ops.expected_basket(receipts, own).collect()] == [200, 100]
