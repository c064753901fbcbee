"""Demand-scoring and sampling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.operators import calendar as cal
from aislekit.operators import catalog as cat_ops
from aislekit.operators import demand as ops
from aislekit.operators import inventory as inv
from aislekit.operators import sampling as smp
from aislekit.operators.windows import left_join_nullable
from aislekit.plans.calendar import holidays, promotions
from aislekit.plans.common import accepted_lines, materialize, table
from aislekit.plans.inventory import SNAPSHOT_DATE, stock_run
from aislekit.plans.sql_fragments import HOLIDAY_CALENDAR, PROMO_CALENDAR

SCORE_YEAR = ("2025-01-01", "2025-12-31")


def _tagged_days(spark: SparkSession, root: str) -> DataFrame:
    hol = holidays(spark, root, staged=True)
    return cal.tag_days(cal.day_spine(spark, *SCORE_YEAR), hol, promotions(spark, root, hol))


def expected_footfall(spark: SparkSession, root: str) -> DataFrame:
    """Expected customers per store and day of 2025 from the traffic multipliers."""
    stores = table(spark, root, "stores").select("store_id", "category", "parking_space")
    return ops.expected_footfall(F.broadcast(stores).crossJoin(_tagged_days(spark, root)))


def expected_basket(spark: SparkSession, root: str) -> DataFrame:
    """Expected units of every delivered receipt, from the store, customer and date of its first line."""
    first = F.struct("order_datetime", "line_order_id", "received_at")
    pick = lambda c: F.min_by(c, first).alias(c)
    receipts = table(spark, root, "order_lines").groupBy("order_id").agg(pick("store_id"), pick("customer_id"), F.to_date(F.min("order_datetime")).alias("order_date"))
    members = (table(spark, root, "customers").where(F.col("membership") == 1)
               .select("customer_id").distinct().withColumn("member", F.lit(1)))
    stores = F.broadcast(table(spark, root, "stores").select("store_id", "category"))
    days = F.broadcast(_tagged_days(spark, root).select(F.col("day").alias("order_date"), "discount_flag", "holiday_name"))
    return ops.expected_basket(left_join_nullable(receipts, members, "customer_id").join(stores, "store_id", "left").join(days, "order_date", "left")
                               .withColumn("member", F.coalesce("member", F.lit(0))))


def additive_cart_score(spark: SparkSession, root: str) -> DataFrame:
    """Additive cart-size score per cart, with effects fitted from the labelled carts."""
    factors = ops.cart_factors(table(spark, root, "carts"))
    return ops.additive_cart_score(factors, ops.estimate_cart_effects(factors))


def _category_days(spark: SparkSession, root: str) -> DataFrame:
    categories = table(spark, root, "products").select("category").where(F.col("category").isNotNull())
    days = _tagged_days(spark, root).select("day", "holiday_name", "is_holiday")
    return ops.eligible_categories(days, categories)


def eligible_categories(spark: SparkSession, root: str) -> DataFrame:
    """Per day of 2025, the product categories on sale with availability weights."""
    return _category_days(spark, root)


def category_weights(spark: SparkSession, root: str) -> DataFrame:
    """Per day of 2025, season and holiday weights of the eligible categories, as shares."""
    return ops.category_weights(_category_days(spark, root))


def _units(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per product; materialized because every hierarchy level reads it."""
    return materialize(smp.product_units(accepted_lines(spark, root, ["product_id", "quantity"]),
                                         table(spark, root, "products")))


def hierarchy_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of each subcategory, product and variant within its parent, per store."""
    return smp.hierarchy_shares(_units(spark, root))


def weighted_sample(spark: SparkSession, root: str) -> DataFrame:
    """Five products per store by weighted sampling without replacement (weight = units sold)."""
    u = _units(spark, root).select("store_id", "product_id", F.col("units").alias("weight"))
    return smp.weighted_sample(u)


def weighted_pick(spark: SparkSession, root: str) -> DataFrame:
    """For every accepted line, a product of the same store and category drawn by hierarchy shares."""
    clean = materialize(accepted_lines(spark, root, ["line_order_id", "product_id", "store_id", "quantity"], attach=["category"]))
    products = table(spark, root, "products")
    probs = smp.item_probabilities(smp.product_units(clean, products))
    requests = clean.select(F.col("line_order_id").alias("request_id"), "store_id", F.col("product_id").alias("bought_product_id"), "category")
    return smp.weighted_pick(requests, probs).select(
        "request_id", "store_id", "category", "bought_product_id", "picked_product_id")


def reorder_requests(spark: SparkSession, root: str) -> DataFrame:
    """Reorder requests for products running low at the end of 2025, priced by volume tier."""
    run = stock_run(spark, root, keep_states=True)
    snap = inv.snapshot(run.states, run.ranged, SNAPSHOT_DATE)
    prices = cat_ops.vendor_price_list(table(spark, root, "vendor_offers"), table(spark, root, "products"))
    return inv.reorder_requests(run.states, snap, prices, SNAPSHOT_DATE)


def _cases(column: str, factors: dict) -> str:
    """A SQL expression for the factor of a column's value, 1 if it isn't listed."""
    return f"CASE {column} " + " ".join(f"WHEN {key if isinstance(key, int) else chr(39) + key.replace(chr(39), chr(39) * 2) + chr(39)} THEN {value}" for key, value in factors.items()) + " ELSE 1 END"


EXPECTED_BASKET_SQL = "WITH " + HOLIDAY_CALENDAR + "," + PROMO_CALENDAR + f""",
firsts AS (SELECT order_id, store_id, customer_id, CAST(order_datetime AS DATE) AS date,
             row_number() OVER (PARTITION BY order_id ORDER BY order_datetime, line_order_id, received_at) AS rn FROM order_lines),
tagged AS (SELECT f.*, CASE WHEN year(date) = 2025 THEN h.holiday_name END AS holiday_name,
             year(date) = 2025 AND (h.holiday_date IS NOT NULL OR date IN (SELECT promo_date FROM promo_cal)) AS discount
           FROM firsts f LEFT JOIN holiday_cal h ON h.holiday_date = date WHERE rn = 1)
SELECT order_id, CAST(greatest(trunc(15 * {_cases("isodow(date) - 1", ops.WEEKDAY_BASKET)} * {_cases("s.category", ops.STORE_BASKET)}
    * CASE WHEN customer_id IN (SELECT customer_id FROM customers WHERE membership = 1) THEN 1.15 ELSE 0.90 END
    + 22.5 * ({_cases("holiday_name", ops.HOLIDAY_BASKET)} - 1) + CASE WHEN discount THEN 3.75 ELSE 0 END), 1) AS INTEGER) AS expected_units
FROM tagged LEFT JOIN stores s USING (store_id)"""

HIERARCHY_SHARES_SQL = """
WITH clean_units AS (
  SELECT product_id, sum(quantity) AS units FROM (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY line_order_id ORDER BY received_at DESC) AS rn FROM order_lines) WHERE rn = 1)
  WHERE quantity BETWEEN 1 AND 70 AND product_id IN (SELECT product_id FROM products) GROUP BY product_id),
u AS (SELECT p.store_id, p.category, p.subcategory, p.product_name, coalesce(p.variant, 'N/A') AS variant, c.units
      FROM clean_units c JOIN products p USING (product_id)),
lv AS (
  SELECT 'subcategory' AS level, store_id, category AS parent, subcategory AS child, sum(units) AS units, 1.5 AS k FROM u GROUP BY 2, 3, 4
  UNION ALL SELECT 'product', store_id, category || ' / ' || subcategory, product_name, sum(units), 4.5 FROM u GROUP BY 2, 3, 4
  UNION ALL SELECT 'variant', store_id, category || ' / ' || subcategory || ' / ' || product_name, variant, sum(units), 3.5 FROM u GROUP BY 2, 3, 4)
SELECT level, store_id, parent, child, CAST(units AS BIGINT) AS units,
  pow(units, k) / sum(pow(units, k)) OVER (PARTITION BY level, store_id, parent) AS share FROM lv"""
