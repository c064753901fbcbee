"""Customer jobs: purchase patterns and product suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislekit.operators import customers as ops
from aislekit.plans.calendar import holidays
from aislekit.plans.common import accepted_lines, materialize, table
from aislekit.plans.sql_fragments import CLEAN_LINES, HOLIDAY_CALENDAR


def customer_purchase_patterns(spark: SparkSession, root: str) -> DataFrame:
    """How often, how recently, how much, where and what each customer buys."""
    clean = materialize(accepted_lines(spark, root, ["order_id", "customer_id", "product_id", "store_id", "order_datetime", "quantity", "final_price"]))
    return ops.purchase_patterns(clean, table(spark, root, "products"), holidays(spark, root))


def suggest_products(spark: SparkSession, root: str) -> DataFrame:
    """Ten products for each customer that sell together with their last receipt."""
    return ops.suggest_products(materialize(accepted_lines(spark, root, ["order_id", "customer_id", "product_id", "order_datetime"])))


CUSTOMER_PURCHASE_PATTERNS_SQL = "WITH " + CLEAN_LINES + "," + HOLIDAY_CALENDAR + """,
own AS (SELECT c.*, CAST(order_datetime AS DATE) AS date, p.category FROM clean c JOIN products p USING (product_id) WHERE customer_id IS NOT NULL),
cats AS (SELECT customer_id, category, row_number() OVER (PARTITION BY customer_id ORDER BY sum(quantity) DESC, category) AS rn FROM own GROUP BY 1, 2),
homes AS (SELECT customer_id, store_id, row_number() OVER (PARTITION BY customer_id ORDER BY count(DISTINCT order_id) DESC, store_id) AS rn FROM own GROUP BY 1, 2)
SELECT o.customer_id, count(DISTINCT order_id) AS order_count, CAST(sum(quantity) AS BIGINT) AS units,
  CAST(sum(quantity * final_price) AS DECIMAL(22,2)) AS revenue, min(date) AS first_date, max(date) AS last_date,
  CAST((SELECT max(CAST(order_datetime AS DATE)) FROM clean) - max(date) AS INTEGER) AS days_since_last,
  CASE WHEN count(DISTINCT date) > 1 THEN (max(date) - min(date)) / (count(DISTINCT date) - 1) END AS mean_gap_days,
  sum(CASE WHEN date IN (SELECT holiday_date FROM holiday_cal) THEN quantity ELSE 0 END) / sum(quantity) AS holiday_share,
  any_value(cats.category) AS top_category, any_value(homes.store_id) AS home_store_id
FROM own o JOIN cats ON cats.customer_id = o.customer_id AND cats.rn = 1 JOIN homes ON homes.customer_id = o.customer_id AND homes.rn = 1
GROUP BY o.customer_id"""

SUGGEST_PRODUCTS_SQL = "WITH " + CLEAN_LINES + """,
baskets AS (SELECT DISTINCT order_id, product_id FROM clean),
pairs AS (SELECT a.product_id AS item, b.product_id, count(*) AS together FROM baskets a JOIN baskets b USING (order_id)
          WHERE a.product_id <> b.product_id GROUP BY 1, 2),
own AS (SELECT * FROM clean WHERE customer_id IS NOT NULL),
last AS (SELECT customer_id, order_id, row_number() OVER (PARTITION BY customer_id ORDER BY order_datetime DESC, order_id DESC) AS rn FROM own),
items AS (SELECT DISTINCT own.customer_id, own.product_id AS item FROM own JOIN last ON own.customer_id = last.customer_id AND own.order_id = last.order_id AND rn = 1),
scores AS (SELECT customer_id, product_id, sum(together) AS score FROM items JOIN pairs USING (item)
           WHERE (customer_id, product_id) NOT IN (SELECT (customer_id, product_id) FROM own) GROUP BY 1, 2)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_id, CAST(score AS BIGINT) AS score
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank FROM scores) WHERE rank <= 10"""
