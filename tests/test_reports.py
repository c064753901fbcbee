import itertools

import pytest
from pyspark.sql import functions as F

from aislekit.operators import profiling as profile_ops
from aislekit.plans import catalog, profiling, sales
from tests.oracle import assert_matches, duck

CASES = [
    (sales.daily_line_trend, sales.DAILY_LINE_TREND_SQL),
    (sales.daily_revenue_trend, sales.DAILY_REVENUE_TREND_SQL),
    (sales.basket_totals, sales.BASKET_TOTALS_SQL),
    (sales.baskets_by_day_type, sales.BASKETS_BY_DAY_TYPE_SQL),
    (sales.sales_by_month, sales.SALES_BY_MONTH_SQL),
    (sales.sales_by_weekday, sales.SALES_BY_WEEKDAY_SQL),
    (sales.store_kpis, sales.STORE_KPIS_SQL),
    (sales.top_customers, sales.TOP_CUSTOMERS_SQL),
    (sales.category_store_sales, sales.CATEGORY_STORE_SALES_SQL),
    (sales.customer_segments, sales.CUSTOMER_SEGMENTS_SQL),
    (sales.export_active_customers, sales.EXPORT_ACTIVE_CUSTOMERS_SQL),
    (sales.return_rates, sales.RETURN_RATES_SQL),
    (profiling.describe_order_lines, profiling.DESCRIBE_ORDER_LINES_SQL),
    (profiling.describe_customer_strings, profiling.DESCRIBE_CUSTOMER_STRINGS_SQL),
    (profiling.duplicate_contact_counts, profiling.DUPLICATE_CONTACT_COUNTS_SQL),
    (profiling.longest_values, profiling.LONGEST_VALUES_SQL),
    (profiling.quantity_value_counts, profiling.QUANTITY_VALUE_COUNTS_SQL),
    (profiling.quantity_histogram, profiling.QUANTITY_HISTOGRAM_SQL),
    (profiling.basket_density, profiling.BASKET_DENSITY_SQL),
    (profiling.cart_correlations, profiling.CART_CORRELATIONS_SQL),
    (profiling.cart_summary_by_family, profiling.CART_SUMMARY_BY_FAMILY_SQL),
    (profiling.cart_box_stats, profiling.CART_BOX_STATS_SQL),
    (profiling.cart_by_holiday, profiling.CART_BY_HOLIDAY_SQL),
    (profiling.cart_by_month, profiling.CART_BY_MONTH_SQL),
    (profiling.discount_effect, profiling.DISCOUNT_EFFECT_SQL),
    (profiling.table_profile_report, profiling.TABLE_PROFILE_REPORT_SQL),
    (catalog.shelf_life_days, catalog.SHELF_LIFE_DAYS_SQL),
    (catalog.subcategory_codes, catalog.SUBCATEGORY_CODES_SQL),
    (catalog.customer_handles, catalog.CUSTOMER_HANDLES_SQL),
    (catalog.vendor_price_list, catalog.VENDOR_PRICE_LIST_SQL),
    (catalog.staffing_plan, catalog.STAFFING_PLAN_SQL),
    (catalog.store_product_numbers, catalog.STORE_PRODUCT_NUMBERS_SQL),
    (catalog.age_band_profile, catalog.AGE_BAND_PROFILE_SQL),
    (catalog.headcount, catalog.HEADCOUNT_SQL),
    (catalog.wage_by_role, catalog.WAGE_BY_ROLE_SQL),
    (catalog.catalog_counts, catalog.CATALOG_COUNTS_SQL),
    (catalog.customer_mix, catalog.CUSTOMER_MIX_SQL),
    (catalog.membership_by_segment, catalog.MEMBERSHIP_BY_SEGMENT_SQL),
    (catalog.discount_coverage, catalog.DISCOUNT_COVERAGE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_root"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_matches(fn(spark, root), root, sql)


def test_approx_store_day_customers_within_five_percent(spark, sf_mid):
    from tests.oracle import CLEAN_SQL_PREFIX
    got = {(r.store_id, str(r.order_date)): (r.approx_customers, r.exact_lines)
           for r in sales.approx_store_day_customers(spark, sf_mid).collect()}
    _, rows = duck(sf_mid, CLEAN_SQL_PREFIX + """
        SELECT store_id, CAST(order_datetime AS DATE)::VARCHAR, count(DISTINCT customer_id), count(*) FROM clean GROUP BY 1, 2""")
    assert len(rows) == len(got)
    for store, day, exact, lines in rows:
        approx, n = got[(store, day)]
        assert n == lines
        assert abs(approx - exact) <= 0.05 * exact


def test_approx_basket_quantiles_rank_error(spark, sf_mid):
    from tests.oracle import CLEAN_SQL_PREFIX
    _, rows = duck(sf_mid, CLEAN_SQL_PREFIX + "SELECT sum(quantity) FROM clean GROUP BY order_id")
    values = sorted(r[0] for r in rows)
    n = len(values)
    for r in sales.approx_basket_quantiles(spark, sf_mid).collect():
        assert r.basket_count == n
        lo = sum(1 for v in values if v < r.approx_units)
        hi = sum(1 for v in values if v <= r.approx_units)
        target = r.p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_basket_rules_match_brute_force(spark, sf_small):
    from tests.oracle import CLEAN_SQL_PREFIX
    _, rows = duck(sf_small, CLEAN_SQL_PREFIX + """
        SELECT order_id, list(DISTINCT subcategory) FROM clean JOIN products USING (product_id) GROUP BY order_id""")
    baskets = [frozenset(r[1]) for r in rows]
    n = len(baskets)
    items = sorted(set().union(*baskets))

    def support(s):
        return sum(1 for b in baskets if s <= b) / n

    frequent = {}
    size = 1
    level = [frozenset([i]) for i in items if support(frozenset([i])) >= 0.02]
    while level:
        for s in level:
            frequent[s] = support(s)
        size += 1
        cands = {a | b for a, b in itertools.combinations(level, 2) if len(a | b) == size}
        level = [c for c in cands if support(c) >= 0.02]
    expected = {}
    for s, sup in frequent.items():
        if len(s) < 2:
            continue
        for c in s:
            ante = s - {c}
            conf = sup / frequent[ante]
            if conf >= 0.3:
                expected[(tuple(sorted(ante)), c)] = (sup, conf, conf / frequent[frozenset([c])])
    got = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
           for r in sales.basket_rules(spark, sf_small).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert all(abs(a - b) < 1e-9 for a, b in zip(got[k], v))


def test_column_info(spark, sf_small):
    rows = profiling.column_info(spark, sf_small).orderBy("position").collect()
    assert [r.column_name for r in rows][:3] == ["line_order_id", "order_id", "customer_id"]
    types = {r.column_name: r.data_type for r in rows}
    assert types["order_datetime"] == "timestamp_ntz" and types["final_price"] == "decimal(10,2)"
    _, exp = duck(sf_small, "SELECT count(*), count(customer_id) FROM order_lines")
    assert rows[0].rows == exp[0][0] and rows[2].non_null == exp[0][1]


def test_unowned_outputs_run(spark, sf_small):
    for fn in (catalog.assortment_trim, catalog.expand_variants, catalog.flatten_lookup):
        assert fn(spark, sf_small).count() > 0


@pytest.mark.parametrize("which", ["sf_small", "odd_root"])
def test_cart_size_density_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_matches(profiling.cart_size_density(spark, root), root, profiling.CART_SIZE_DENSITY_SQL)


def test_assign_ids_global_and_per_group(spark):
    from aislekit.operators.catalog import assign_ids, store_dimension
    df = spark.range(0, 3000).select((F.col("id") * 7 % 3000).alias("k"), (F.col("id") % 3).alias("g"))
    glob = {r.k: r.assigned_id for r in assign_ids(df, "P", ["k"], width=5).collect()}
    assert glob[0] == "P00001" and glob[2999] == "P03000" and len(set(glob.values())) == 3000
    per = assign_ids(df, "G", ["k"], partition=["g"]).collect()
    for g in range(3):
        ks = sorted(r.k for r in per if r.g == g)
        got = {r.k: r.assigned_id for r in per if r.g == g}
        assert [got[k] for k in ks] == [f"G{i}" for i in range(1, len(ks) + 1)]
    stores = spark.createDataFrame([(1002, "North", "B", 1, "Large", "Limited", 1, "High"),
                                    (1001, "South", "A", 1, "Small", None, 2, "Low")],
                                   "store_id BIGINT, region STRING, neighbourhood STRING, pop_density INT, "
                                   "store_size STRING, parking_space STRING, zip_code INT, category STRING")
    dim = {r.store_id: r.store_code for r in store_dimension(stores).collect()}
    assert dim == {1002: "STR_01", 1001: "STR_02"} and "category" not in store_dimension(stores).columns


def test_load_tables_parents_first(spark):
    from aislekit.sources.tables import load_tables
    seen = []
    frames = [(n, spark.range(1)) for n in ["stores", "employees", "products", "order_lines"]]
    assert load_tables(frames, "jdbc:unused", writer=lambda name, df: seen.append(name)) == seen
    assert seen == ["stores", "employees", "products", "order_lines"]


def test_preview_and_distinct(spark, sf_small):
    from aislekit.operators.profiling import distinct_values, preview
    df = spark.read.parquet(f"{sf_small}/carts.parquet")
    top = preview(df, ["cart_id"], 5).collect()
    assert [r.cart_id for r in top] == sorted(r.cart_id for r in df.collect())[:5]
    assert distinct_values(df, "store_location").count() == df.select("store_location").distinct().count()


def test_generic_helpers(spark, sf_small):
    import datetime as dt

    from aislekit.operators.calendar import with_time_parts
    from aislekit.operators.catalog import flatten_nested
    df = spark.createDataFrame([(dt.datetime(2025, 3, 2, 7, 5, 9),)], "ts TIMESTAMP_NTZ")
    r = with_time_parts(df, "ts").first()
    assert (str(r.date), r.time, r.month_name, r.weekday, r.weekday_name) == ("2025-03-02", "07:05:09", "March", 6, "Sunday")
    nested = spark.createDataFrame([("North", ["b", "a"]), ("South", [])], "region STRING, stores ARRAY<STRING>")
    flat = sorted(tuple(x) for x in flatten_nested(nested, ["region"], "stores").collect())
    assert flat == [("North", 0, "b"), ("North", 1, "a")]


def test_importance_ranking(spark, sf_small):
    from aislekit.operators import models as mops
    d = mops.design(spark.read.parquet(f"{sf_small}/carts.parquet"))
    model, _ = mops.fit_forest(d, trees=5, depth=4)
    ranks = mops.importance_ranking(model, d.names, spark).collect()
    assert [r.rank for r in ranks] == list(range(1, len(d.names) + 1))
    assert abs(sum(r.importance for r in ranks) - 1.0) < 1e-9


def test_profile_deals_large_tables_into_small_parts(spark, monkeypatch):
    monkeypatch.setattr(profile_ops, "PROFILE_ROWS", 100)
    table = spark.range(1000).coalesce(1).selectExpr(
        "id", "cast(id % 7 as decimal(10,2)) / 4 as price", "timestamp_ntz'2025-03-30 00:30:00' + make_dt_interval(0, 0, id) as at",
        "if(id % 2 = 0, null, repeat('x', cast(id % 5 as int))) as text", "id / 3 as share", "date'2025-01-01' + cast(id % 9 as int) as day")
    profile = profile_ops.table_profile(table, "t")
    assert {r.column_name: (r.row_count, r.non_null, r.distinct_count, r.max_length) for r in profile.collect()} == {
        "id": (1000, 1000, 1000, None), "price": (1000, 1000, 7, None), "at": (1000, 1000, 1000, None), "text": (1000, 500, 5, 4),
        "share": (1000, 1000, 1000, None), "day": (1000, 1000, 9, None)}
    assert "REPARTITION_BY_NUM" in profile._jdf.queryExecution().executedPlan().toString()
