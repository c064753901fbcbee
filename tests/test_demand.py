import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from aislekit.operators import demand as dops
from aislekit.operators import sampling as sops
from aislekit.plans import calendar, demand
from tests.oracle import CLEAN_SQL_PREFIX, assert_matches, duck


@pytest.mark.parametrize("which", ["sf_small", "odd_root"])
def test_hierarchy_shares_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches(demand.hierarchy_shares(spark, root), root, demand.HIERARCHY_SHARES_SQL)


def test_weighted_sample_laws(spark, sf_mid):
    rows = demand.weighted_sample(spark, sf_mid).collect()
    again = sorted(tuple(r) for r in demand.weighted_sample(spark, sf_mid).collect())
    assert sorted(tuple(r) for r in rows) == again
    _, sold = duck(sf_mid, CLEAN_SQL_PREFIX + """
        SELECT p.store_id, c.product_id FROM clean c JOIN products p USING (product_id) GROUP BY 1, 2""")
    eligible = defaultdict(set)
    for s, p in sold:
        eligible[s].add(p)
    picks = defaultdict(list)
    for r in rows:
        picks[r.store_id].append((r.pick, r.product_id))
    assert set(picks) == set(eligible)
    for store, ps in picks.items():
        m = len(eligible[store])
        ps.sort()
        assert [p for p, _ in ps] == list(range(1, min(5, 3 * m) + 1))
        items = [i for _, i in ps]
        assert set(items) <= eligible[store]
        assert max(Counter(items).values()) <= 3
        assert len(set(items[:min(m, 5)])) == min(m, 5)


def test_weighted_sample_favours_heavy_items(spark):
    # Made-up weights: item 1 is 100x heavier than the others in each group.
    rows = [(g, i, 100.0 if i == 1 else 1.0) for g in range(300) for i in range(1, 21)]
    df = spark.createDataFrame(rows, "store_id INT, product_id INT, weight DOUBLE")
    first = [r.product_id for r in sops.weighted_sample(df, k=1).collect()]
    share = sum(1 for p in first if p == 1) / len(first)
    assert 0.75 < share < 0.95  # expected 100 / 119


def test_weighted_pick_frequencies(spark):
    # Made-up item probabilities within one store and category.
    probs = spark.createDataFrame([(1, "A", 10, 0.5), (1, "A", 11, 0.3), (1, "A", 12, 0.2), (2, "A", 20, 1.0)],
                                  "store_id INT, category STRING, product_id INT, prob DOUBLE")
    reqs = spark.range(20000).select(F.col("id").alias("request_id"), F.lit(1).alias("store_id"),
                                     F.lit("A").alias("category"))
    got = Counter(r.picked_product_id for r in sops.weighted_pick(reqs, probs).collect())
    assert sum(got.values()) == 20000 and set(got) == {10, 11, 12}
    for pid, p in ((10, 0.5), (11, 0.3), (12, 0.2)):
        assert abs(got[pid] / 20000 - p) < 0.02


def test_weighted_pick_stays_in_group(spark, sf_small):
    rows = demand.weighted_pick(spark, sf_small).collect()
    _, prods = duck(sf_small, "SELECT product_id, store_id, category FROM products")
    where = {p: (s, c) for p, s, c in prods}
    assert rows and all(r.picked_product_id is not None for r in rows)
    for r in rows:
        assert where[r.picked_product_id] == (r.store_id, r.category)


def test_expected_footfall_formula(spark, sf_small):
    rows = demand.expected_footfall(spark, sf_small).collect()
    _, stores = duck(sf_small, "SELECT store_id, category, parking_space FROM stores")
    assert len(rows) == len(stores) * 365
    r = next(x for x in rows if x.holiday_name == "Normal Day" and x.discount_flag == 0 and not x.parking_unknown)
    expect = (50 * dops.STORE_TRAFFIC[r.category] * dops.PARKING_TRAFFIC[r.parking_space]
              * dops.MONTH_TRAFFIC[r.day.month] * dops.WEEKDAY_TRAFFIC[r.day.weekday()] * 0.85)
    assert r.expected_customers == max(int(math.floor(expect)), 0)


def test_expected_basket_rows(spark, sf_small):
    got = {r.order_id: r.expected_units for r in demand.expected_basket(spark, sf_small).collect()}
    _, plain = duck(sf_small, """
        SELECT order_id, min(CAST(order_datetime AS DATE)), min(store_id), min(customer_id) FROM order_lines
        WHERE month(order_datetime) = 8 GROUP BY 1 HAVING min(CAST(order_datetime AS DATE)) BETWEEN DATE '2025-08-18' AND DATE '2025-08-20'
        AND min(CAST(order_datetime AS DATE)) NOT IN (SELECT CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP),
          CAST(start_date + CAST(length_days AS INTEGER) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) FROM promo_windows)""")
    _, n = duck(sf_small, "SELECT count(DISTINCT order_id) FROM order_lines")
    assert len(got) == n[0][0] and all(units >= 1 for units in got.values())
    store_cat = dict(duck(sf_small, "SELECT store_id, category FROM stores")[1])
    members = {c for c, in duck(sf_small, "SELECT customer_id FROM customers WHERE membership = 1")[1]}
    holidays = {r.holiday_date for r in calendar.build_holiday_calendar(spark, sf_small).collect()}
    for order, day, store, customer in plain:
        if day not in holidays:
            expect = 15 * dops.WEEKDAY_BASKET[day.weekday()] * dops.STORE_BASKET.get(store_cat.get(store), 1) * dops.MEMBER_BASKET[int(customer in members)]
            assert got[order] == max(1, int(expect + 1e-9))


def test_additive_score_recovers_planted_effects(spark):
    # Made-up carts whose size follows the additive rule exactly.
    fam = {1: 0.0, 2: 0.2, 3: 0.5}
    loc = {"High": 0.0, "Low": -0.25}
    rows = []
    cid = 0
    for f, fe in fam.items():
        for lname, le in loc.items():
            for inc in (40_000, 70_000, 120_000):
                ie = {40_000: 0.0, 70_000: 0.1, 120_000: 0.3}[inc]
                for d in (dt.date(2025, 1, 6), dt.date(2025, 1, 7), dt.date(2025, 2, 4)):
                    cid += 1
                    size = 8 * (1 + 0.4 + fe + le + ie + 0.3)
                    rows.append((cid, d, inc, f, lname, 0, "Normal Day", int(round(size * 100))))
    carts = spark.createDataFrame(rows, "cart_id BIGINT, date DATE, income INT, family_size INT, store_location STRING, "
                                        "discount_flag INT, holiday STRING, cart_size INT")
    # Sizes are stored x100 so the fitted effects stay exact; rescale for the check.
    carts = carts.withColumn("cart_size", F.col("cart_size") / 100.0)
    factors = dops.cart_factors(carts)
    effects = {(r.factor, r.level): r.effect for r in dops.estimate_cart_effects(factors).collect()}
    assert abs(effects[("family", "3")] - 0.5) < 1e-6
    assert abs(effects[("store", "Low")] - (-0.25)) < 1e-6
    # Levels are measured against each factor's alphabetically first level ("High" for income).
    assert abs(effects[("income_band", "Low")] - (-0.3)) < 1e-6
    assert abs(effects[("income_band", "Medium")] - (-0.2)) < 1e-6
    scores = dops.additive_cart_score(factors, dops.estimate_cart_effects(factors)).collect()
    assert all(r.score == math.floor(r.actual + 1e-9) for r in scores)


def test_category_rules(spark):
    days = spark.createDataFrame([(dt.date(2025, 1, 10), "Normal Day", False), (dt.date(2025, 7, 4), "Founders Day", True)],
                                 "day DATE, holiday_name STRING, is_holiday BOOLEAN")
    cats = spark.createDataFrame([(c,) for c in ["Gifts", "Winter Seasonal", "Summer Seasonal", "Chilled Snacks", "Bakery"]],
                                 "category STRING")
    el = dops.eligible_categories(days, cats)
    got = {(r.day.month, r.category): r.availability for r in el.collect()}
    assert (1, "Gifts") not in got and got[(7, "Gifts")] == 0.9
    assert (1, "Summer Seasonal") not in got and (7, "Winter Seasonal") not in got
    assert got[(1, "Chilled Snacks")] == 0.2 and got[(7, "Chilled Snacks")] == 1.0
    w = dops.category_weights(el).collect()
    totals = defaultdict(float)
    for r in w:
        totals[r.day] += r.share
    assert all(abs(t - 1) < 1e-9 for t in totals.values())
    winter = {r.category: r.weight for r in w if r.day.month == 1}
    assert winter["Winter Seasonal"] == 1.75


def test_reorder_requests_pick_cheapest(spark, sf_small):
    rows = demand.reorder_requests(spark, sf_small).collect()
    for r in rows:
        assert r.on_hand < r.reorder_point and r.order_qty > 0
    assert any(r.total_cost is not None for r in rows)
    assert all((r.total_cost is None) == (r.offer_id is None) for r in rows)
