"""Sales, basket and customer report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.operators import sales as ops
from aislekit.plans.calendar import holidays
from aislekit.plans.common import accepted_lines, materialize, table
from aislekit.plans.sql_fragments import CLEAN_LINES, HOLIDAY_CALENDAR
from aislekit.sources.tables import write_csv

MEASURE_COLUMNS = ["order_id", "store_id", "customer_id", "product_id", "order_datetime", "quantity", "final_price"]


def _clean(spark, root, cols=MEASURE_COLUMNS, attach=None):
    return accepted_lines(spark, root, cols, attach)


def daily_line_trend(spark: SparkSession, root: str) -> DataFrame:
    """Lines per day with a least-squares trend through the daily counts."""
    return ops.daily_line_trend(_clean(spark, root, ["order_datetime"]))


def daily_revenue_trend(spark: SparkSession, root: str) -> DataFrame:
    """Unit-price sum and revenue per day, each with a least-squares trend."""
    return ops.daily_revenue_trend(_clean(spark, root, ["order_datetime", "quantity", "final_price"]))


def basket_totals(spark: SparkSession, root: str) -> DataFrame:
    """Units, lines, unit-price sum and revenue per receipt."""
    return ops.basket_totals(_clean(spark, root, ["order_id", "order_datetime", "quantity", "final_price"]))


def baskets_by_day_type(spark: SparkSession, root: str) -> DataFrame:
    """Basket size on holiday dates against other dates."""
    return ops.baskets_by_day_type(basket_totals(spark, root), holidays(spark, root))


def sales_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Sales per calendar month, years pooled, all twelve months."""
    return ops.sales_by_month(_clean(spark, root))


def sales_by_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Sales per weekday, Monday first, all seven days."""
    return ops.sales_by_weekday(_clean(spark, root))


def store_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Stores ranked by unit-price sum with lines, units, revenue and receipts."""
    return ops.store_kpis(_clean(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """Ten best customers by units, unit-price sum and line count."""
    return ops.top_customers(_clean(spark, root, ["customer_id", "quantity", "final_price"]))


def category_store_sales(spark: SparkSession, root: str) -> DataFrame:
    """Store x category sales with store subtotals and a grand total."""
    return ops.category_store_sales(_clean(spark, root, attach=["category"]))


def approx_store_day_customers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct customers per store and day (HyperLogLog++)."""
    return ops.approx_store_day_customers(_clean(spark, root, ["store_id", "customer_id", "order_datetime"]))


def approx_basket_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate deciles of basket units."""
    baskets = _clean(spark, root, ["order_id", "quantity"]).groupBy("order_id").agg(
        F.sum("quantity").cast("long").alias("units"))
    return ops.approx_basket_quantiles(baskets)


def basket_rules(spark: SparkSession, root: str) -> DataFrame:
    """Association rules between subcategories bought on the same receipt."""
    baskets = ops.basket_item_sets(_clean(spark, root, ["order_id"], attach=["subcategory"]))
    # FP-growth passes over its input several times (item counts, then the trees).
    return ops.basket_rules(materialize(baskets))


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Receipt-count segment of each buying customer beside the stated segment."""
    return ops.customer_segments(_clean(spark, root, ["customer_id", "order_id"]), table(spark, root, "customers"))


def export_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with at least one accepted line, all columns unchanged."""
    return ops.active_customers(table(spark, root, "customers"), _clean(spark, root, ["customer_id"]))


def write_active_customers(customers: DataFrame, path: str) -> None:
    """Export as delimited text with a header, quoting values with commas or quotes."""
    write_csv(customers, path)


_W = "WITH " + CLEAN_LINES

DAILY_LINE_TREND_SQL = _W + """,
d AS (SELECT CAST(order_datetime AS DATE) AS order_date, count(*) AS line_count FROM clean GROUP BY 1),
n AS (SELECT *, CAST(row_number() OVER (ORDER BY order_date) - 1 AS INTEGER) AS x FROM d),
f AS (SELECT coalesce(regr_slope(line_count, x), 0) AS slope, coalesce(regr_intercept(line_count, x), avg(line_count)) AS intercept FROM n)
SELECT order_date, x, line_count, slope, intercept, intercept + slope * x AS fitted FROM n, f"""

DAILY_REVENUE_TREND_SQL = _W + """,
d AS (SELECT CAST(order_datetime AS DATE) AS order_date, CAST(coalesce(sum(final_price), 0) AS DOUBLE) AS price_sum,
        CAST(coalesce(sum(quantity * final_price), 0) AS DOUBLE) AS revenue FROM clean GROUP BY 1),
n AS (SELECT *, CAST(row_number() OVER (ORDER BY order_date) - 1 AS INTEGER) AS x FROM d),
f AS (SELECT coalesce(regr_slope(price_sum, x), 0) AS ps, coalesce(regr_intercept(price_sum, x), avg(price_sum)) AS pi,
             coalesce(regr_slope(revenue, x), 0) AS rs, coalesce(regr_intercept(revenue, x), avg(revenue)) AS ri FROM n)
SELECT order_date, x, price_sum, revenue, ps AS price_slope, pi AS price_intercept, rs AS revenue_slope, ri AS revenue_intercept FROM n, f"""

_BASKETS = """,
baskets AS (SELECT order_id, CAST(min(order_datetime) AS DATE) AS order_date, count(*) AS line_count,
  CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(final_price) AS DECIMAL(20,2)) AS price_sum,
  CAST(sum(quantity * final_price) AS DECIMAL(22,2)) AS revenue FROM clean GROUP BY order_id)"""

BASKET_TOTALS_SQL = _W + _BASKETS + "\nSELECT order_id, order_date, line_count, units, price_sum, revenue FROM baskets"

BASKETS_BY_DAY_TYPE_SQL = _W + "," + HOLIDAY_CALENDAR + _BASKETS + """
SELECT order_date IN (SELECT holiday_date FROM holiday_cal) AS is_holiday, count(*) AS order_count,
  avg(units) AS mean_units, quantile_cont(units, 0.5) AS median_units, avg(CAST(price_sum AS DOUBLE)) AS mean_price_sum
FROM baskets GROUP BY 1"""

_MEASURES = """count(*) AS line_count, CAST(sum(final_price) AS DECIMAL(20,2)) AS price_sum,
  CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(quantity * final_price) AS DECIMAL(22,2)) AS revenue,
  count(DISTINCT order_id) AS order_count"""

SALES_BY_MONTH_SQL = _W + f""",
a AS (SELECT month(order_datetime) AS month, {_MEASURES} FROM clean GROUP BY 1)
SELECT CAST(m AS INTEGER) AS month, strftime(make_date(2001, CAST(m AS INTEGER), 1), '%B') AS month_name,
  line_count, price_sum, units, revenue, order_count
FROM range(1, 13) t(m) LEFT JOIN a ON a.month = t.m"""

SALES_BY_WEEKDAY_SQL = _W + f""",
a AS (SELECT isodow(order_datetime) - 1 AS weekday, {_MEASURES} FROM clean GROUP BY 1)
SELECT CAST(w AS INTEGER) AS weekday, strftime(DATE '2024-01-01' + CAST(w AS INTEGER), '%A') AS weekday_name,
  line_count, price_sum, units, revenue, order_count
FROM range(0, 7) t(w) LEFT JOIN a ON a.weekday = t.w"""

STORE_KPIS_SQL = _W + f""",
a AS (SELECT store_id, {_MEASURES} FROM clean GROUP BY store_id)
SELECT store_id, line_count, price_sum, units, revenue, order_count,
  CAST(row_number() OVER (ORDER BY price_sum DESC NULLS LAST, store_id) AS INTEGER) AS price_rank FROM a"""

TOP_CUSTOMERS_SQL = _W + """,
per AS (SELECT customer_id, CAST(sum(quantity) AS DOUBLE) AS units, CAST(coalesce(sum(final_price), 0) AS DOUBLE) AS price_sum,
          CAST(count(*) AS DOUBLE) AS line_count FROM clean WHERE customer_id IS NOT NULL GROUP BY customer_id),
u AS (SELECT 'units' AS measure, customer_id, units AS value FROM per
      UNION ALL SELECT 'price_sum', customer_id, price_sum FROM per
      UNION ALL SELECT 'line_count', customer_id, line_count FROM per),
r AS (SELECT measure, CAST(row_number() OVER (PARTITION BY measure ORDER BY value DESC, customer_id) AS INTEGER) AS rank,
        customer_id, value FROM u)
SELECT measure, rank, customer_id, value FROM r WHERE rank <= 10"""

CATEGORY_STORE_SALES_SQL = _W + """
SELECT CASE WHEN GROUPING(store_id) = 1 THEN 'all' WHEN GROUPING(category) = 1 THEN 'store' ELSE 'store_category' END AS level,
  store_id, category, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(final_price) AS DECIMAL(20,2)) AS price_sum,
  CAST(sum(quantity * final_price) AS DECIMAL(22,2)) AS revenue, count(*) AS line_count
FROM clean JOIN (SELECT product_id, category FROM products) p USING (product_id)
GROUP BY ROLLUP (store_id, category)"""

CUSTOMER_SEGMENTS_SQL = _W + """,
c AS (SELECT customer_id, count(DISTINCT order_id) AS order_count FROM clean WHERE customer_id IS NOT NULL GROUP BY 1),
s AS (SELECT *, CASE WHEN order_count = 1 THEN 'One Time Customer' WHEN order_count <= 11 THEN 'Non-Recurring' ELSE 'Recurring' END AS segment FROM c)
SELECT s.customer_id, order_count, segment, cu.recurring AS stated_segment, coalesce(segment = cu.recurring, false) AS agrees
FROM s LEFT JOIN customers cu USING (customer_id)"""

EXPORT_ACTIVE_CUSTOMERS_SQL = _W + """
SELECT * FROM customers WHERE customer_id IN (SELECT customer_id FROM clean WHERE customer_id IS NOT NULL)"""


def return_rates(spark: SparkSession, root: str) -> DataFrame:
    """Returns per store and month under the seven-day rule: returned lines, refunds and the return rate."""
    from aislekit.operators.lines import with_return_rule

    clean = _clean(spark, root, ["store_id", "order_datetime", "quantity", "final_price", "return_time", "money_return"])
    r = with_return_rule(clean)
    returned = F.col("return_time").isNotNull()
    refund = F.when(F.col("money_return"), F.col("quantity") * F.col("final_price"))
    return (r.groupBy("store_id", F.date_format("order_datetime", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("line_count"), F.count_if(returned).alias("returned_lines"),
                 F.count_if(F.col("money_return")).alias("refunded_lines"),
                 F.coalesce(F.sum(refund), F.lit(0)).cast("decimal(22,2)").alias("refund_value"))
            .withColumn("return_rate", F.col("returned_lines") / F.col("line_count")))


RETURN_RATES_SQL = _W + """,
r AS (SELECT *, coalesce(return_time <> TIMESTAMP '1900-01-01 00:00:00'
                  AND epoch_us(return_time) - epoch_us(order_datetime) < 604800000000, false) AS ok FROM clean)
SELECT store_id, strftime(order_datetime, '%Y-%m') AS month, count(*) AS line_count,
  count(*) FILTER (WHERE ok) AS returned_lines, count(*) FILTER (WHERE ok AND money_return) AS refunded_lines,
  CAST(coalesce(sum(CASE WHEN ok AND money_return THEN quantity * final_price END), 0) AS DECIMAL(22,2)) AS refund_value,
  count(*) FILTER (WHERE ok) / count(*) AS return_rate
FROM r GROUP BY 1, 2"""
