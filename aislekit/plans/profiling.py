"""Profiling jobs: summaries of the delivered tables and of the cart records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.operators import profiling as ops
from aislekit.plans.common import accepted_lines, table
from aislekit.plans.sql_fragments import CLEAN_LINES
from aislekit.sources.schemas import SCHEMAS

CUSTOMER_TEXT = ["name", "gender", "phone_number", "email", "address", "recurring"]
CONTACT_COLUMNS = ["customer_id", "name", "phone_number", "email", "address"]
MASTER_TABLES = ["stores", "employees", "products", "customers", "vendor_offers"]
PROFILED_TABLES = ["stores", "staff_roles", "employees", "products", "pricing_rules", "vendor_offers",
                   "holiday_rules", "promo_windows", "customers", "order_lines", "carts"]
CART_NUMERIC = ["income", "family_size", "discount_flag", "cart_size"]
NORMAL_DAY = "Normal Day"


def describe_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of delivered quantity and unit price, repeats included."""
    return ops.describe_numeric(table(spark, root, "order_lines"), ["quantity", "final_price"])


def describe_customer_strings(spark: SparkSession, root: str) -> DataFrame:
    """Count, distinct count, most common value and its count per customer text column."""
    return ops.describe_strings(table(spark, root, "customers"), CUSTOMER_TEXT)


def duplicate_contact_counts(spark: SparkSession, root: str) -> DataFrame:
    """Repeated ids, names, phones, emails and addresses among customers."""
    return ops.duplicate_counts(table(spark, root, "customers"), CONTACT_COLUMNS)


def column_info(spark: SparkSession, root: str) -> DataFrame:
    """Type and non-NULL count of every delivered till-line column."""
    return ops.column_info(table(spark, root, "order_lines"))


def longest_values(spark: SparkSession, root: str) -> DataFrame:
    """Longest value of every text column of the master tables."""
    parts = [ops.longest_values(table(spark, root, t), t) for t in MASTER_TABLES]
    return reduce(DataFrame.unionByName, parts)


def quantity_value_counts(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of each delivered line quantity, most common first."""
    return ops.value_counts(table(spark, root, "order_lines"), "quantity")


def quantity_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fifteen equal-width bins of accepted-line quantity with the mean."""
    h = ops.histogram(accepted_lines(spark, root, ["quantity"]), "quantity", 15)
    return h.withColumnRenamed("mean_value", "mean_quantity")


def basket_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian density of basket units with the bandwidth widened 1.5 times."""
    baskets = (accepted_lines(spark, root, ["order_id", "quantity"])
               .groupBy("order_id").agg(F.sum("quantity").alias("units")))
    return ops.gaussian_kde(baskets, "units", bw_adjust=1.5)


def cart_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlations between the carts' numeric columns."""
    return ops.correlation_matrix(table(spark, root, "carts"), CART_NUMERIC)


def cart_summary_by_family(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median and deviation of cart size overall and per family size."""
    return ops.summary_by(table(spark, root, "carts"), "cart_size", "family_size")


def cart_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of cart size by holiday flag and by family size."""
    carts = table(spark, root, "carts")
    flag = F.when(F.col("holiday") != NORMAL_DAY, "true").otherwise("false")
    return ops.box_stats(carts, "cart_size", {"holiday_flag": flag, "family_size": F.col("family_size")})


def table_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Type, rows, non-NULL and distinct counts and longest text of every column of every table."""
    return reduce(DataFrame.unionByName, [ops.table_profile(table(spark, root, t), t) for t in PROFILED_TABLES])


def cart_by_holiday(spark: SparkSession, root: str) -> DataFrame:
    """Mean cart size per holiday name, largest first."""
    return (table(spark, root, "carts").groupBy("holiday")
            .agg(F.avg("cart_size").alias("mean_cart_size"), F.count(F.lit(1)).alias("cart_count"))
            .orderBy(F.col("mean_cart_size").desc(), "holiday"))


def cart_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Mean cart size per month, with and without holiday dates."""
    c = table(spark, root, "carts")
    return (c.groupBy(F.month("date").alias("month"))
            .agg(F.avg("cart_size").alias("mean_all"),
                 F.avg(F.when(F.col("holiday") == NORMAL_DAY, F.col("cart_size"))).alias("mean_normal"),
                 F.count(F.lit(1)).alias("cart_count")))


def discount_effect(spark: SparkSession, root: str) -> DataFrame:
    """Mean and median cart size on holiday, promotion and plain days."""
    c = table(spark, root, "carts")
    day_type = (F.when(F.col("holiday") != NORMAL_DAY, "holiday")
                 .when(F.col("discount_flag") == 1, "promo").otherwise("plain"))
    return c.groupBy(day_type.alias("day_type")).agg(
        F.count(F.lit(1)).alias("cart_count"), F.avg("cart_size").alias("mean_cart_size"),
        F.percentile(F.col("cart_size").cast("double"), F.lit(0.5)).alias("median_cart_size"))


def _text_columns(name):
    return [f.name for f in SCHEMAS[name].fields if f.dataType.simpleString() == "string"]


CODED_COLUMNS = {
    "stores": ["region", "store_size", "parking_space", "category"],
    "employees": ["gender", "department", "role"],
    "products": ["category", "subcategory", "variant"],
    "customers": ["gender", "recurring"],
    "carts": ["store_location", "holiday"],
}


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Every value that each coded text column takes."""
    return ops.coded_values({name: (table(spark, root, name), columns) for name, columns in CODED_COLUMNS.items()})


DISTINCT_VALUES_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{name}' AS table_name, '{column}' AS column_name, {column} AS value FROM {name}"
    for name, columns in CODED_COLUMNS.items() for column in columns)

DESCRIBE_ORDER_LINES_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, round(avg({c}::DOUBLE), 2) AS mean,
  round(CASE WHEN count({c}) >= 2 THEN stddev_samp({c}::DOUBLE) END, 2) AS std, round(min({c})::DOUBLE, 2) AS min,
  round(quantile_cont({c}::DOUBLE, 0.25), 2) AS q25, round(quantile_cont({c}::DOUBLE, 0.5), 2) AS q50,
  round(quantile_cont({c}::DOUBLE, 0.75), 2) AS q75, round(max({c})::DOUBLE, 2) AS max FROM order_lines"""
    for c in ["quantity", "final_price"])

_CUSTOMER_UNPIVOT = ("u AS (UNPIVOT (SELECT " + ", ".join(CUSTOMER_TEXT) + " FROM customers) ON "
                     + ", ".join(CUSTOMER_TEXT) + " INTO NAME column_name VALUE value)")

DESCRIBE_CUSTOMER_STRINGS_SQL = "WITH " + _CUSTOMER_UNPIVOT + """,
f AS (SELECT column_name, value, count(*) AS n FROM u GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn FROM f),
s AS (SELECT column_name, CAST(sum(n) AS BIGINT) AS count, count(*) AS distinct_count,
        max(CASE WHEN rn = 1 THEN value END) AS top, max(CASE WHEN rn = 1 THEN n END) AS freq FROM r GROUP BY 1),
names AS (SELECT * FROM (VALUES """ + ", ".join(f"('{c}')" for c in CUSTOMER_TEXT) + """) v(column_name))
SELECT column_name, coalesce(count, 0) AS count, coalesce(distinct_count, 0) AS distinct_count, top, freq
FROM names LEFT JOIN s USING (column_name)"""

DUPLICATE_CONTACT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) - count(DISTINCT {c}) AS duplicates FROM customers"
    for c in CONTACT_COLUMNS)

LONGEST_VALUES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
  (SELECT {c} FROM {t} WHERE {c} IS NOT NULL ORDER BY length({c}) DESC, {c} LIMIT 1) AS longest,
  CAST((SELECT max(length({c})) FROM {t}) AS INTEGER) AS max_length"""
    for t in MASTER_TABLES for c in _text_columns(t))

QUANTITY_VALUE_COUNTS_SQL = """
SELECT quantity, count(*) AS line_count, count(*) / sum(count(*)) OVER () AS share
FROM order_lines WHERE quantity IS NOT NULL GROUP BY quantity ORDER BY line_count DESC, quantity"""

QUANTITY_HISTOGRAM_SQL = "WITH " + CLEAN_LINES + """,
s AS (SELECT min(quantity)::DOUBLE AS lo, max(quantity)::DOUBLE AS hi, avg(quantity) AS m FROM clean),
b AS (SELECT CASE WHEN hi = lo THEN 1 ELSE least(floor((quantity - lo) / ((hi - lo) / 15.0)) + 1, 15) END AS bin FROM clean, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(g.bin AS INTEGER) AS bin,
  CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * ((hi - lo) / 15.0) END AS bin_lo,
  CASE WHEN hi = lo THEN hi ELSE lo + g.bin * ((hi - lo) / 15.0) END AS bin_hi,
  coalesce(n, 0) AS line_count, m AS mean_quantity
FROM range(1, 16) g(bin) CROSS JOIN s LEFT JOIN c ON c.bin = g.bin"""

BASKET_DENSITY_SQL = "WITH " + CLEAN_LINES + """,
b AS (SELECT order_id, sum(quantity)::DOUBLE AS x FROM clean GROUP BY order_id),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM b),
h AS (SELECT *, sd * pow(n, -0.2) * 1.5 AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT CAST(p AS INTEGER) AS point, lo - 3 * h + p * ((hi - lo + 6 * h) / 199.0) AS t, n, h FROM range(0, 200) r(p), h)
SELECT point, t AS units, sum(exp(-0.5 * ((t - x) / h) * ((t - x) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g, b GROUP BY point, t, n, h"""

CART_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN {'1.0' if a == b else f'corr({a}, {b})'} END::DOUBLE AS r FROM carts"""
    for a in CART_NUMERIC for b in CART_NUMERIC)

CART_SUMMARY_BY_FAMILY_SQL = """
SELECT family_size, count(*) AS cart_count, avg(cart_size) AS mean, quantile_cont(cart_size, 0.5) AS median,
  stddev_samp(cart_size) AS std FROM carts GROUP BY ROLLUP (family_size)"""

CART_BOX_STATS_SQL = """
WITH p AS (SELECT 'holiday_flag' AS grouping, CASE WHEN holiday <> 'Normal Day' THEN 'true' ELSE 'false' END AS group_value, cart_size FROM carts
           UNION ALL SELECT 'family_size', CAST(family_size AS VARCHAR), cart_size FROM carts),
q AS (SELECT grouping, group_value, quantile_cont(cart_size, 0.25) AS q1, quantile_cont(cart_size, 0.5) AS median,
        quantile_cont(cart_size, 0.75) AS q3 FROM p GROUP BY 1, 2)
SELECT grouping, group_value, q1, median, q3,
  CAST(min(CASE WHEN cart_size >= q1 - 1.5 * (q3 - q1) THEN cart_size END) AS INTEGER) AS lower_whisker,
  CAST(max(CASE WHEN cart_size <= q3 + 1.5 * (q3 - q1) THEN cart_size END) AS INTEGER) AS upper_whisker,
  count(CASE WHEN cart_size < q1 - 1.5 * (q3 - q1) OR cart_size > q3 + 1.5 * (q3 - q1) THEN 1 END) AS outlier_count
FROM p JOIN q USING (grouping, group_value) GROUP BY grouping, group_value, q1, median, q3"""

CART_BY_HOLIDAY_SQL = """
SELECT holiday, avg(cart_size) AS mean_cart_size, count(*) AS cart_count FROM carts GROUP BY holiday
ORDER BY mean_cart_size DESC, holiday"""

CART_BY_MONTH_SQL = """
SELECT month(date) AS month, avg(cart_size) AS mean_all, avg(CASE WHEN holiday = 'Normal Day' THEN cart_size END) AS mean_normal,
  count(*) AS cart_count FROM carts GROUP BY 1"""

DISCOUNT_EFFECT_SQL = """
SELECT CASE WHEN holiday <> 'Normal Day' THEN 'holiday' WHEN discount_flag = 1 THEN 'promo' ELSE 'plain' END AS day_type,
  count(*) AS cart_count, avg(cart_size) AS mean_cart_size, quantile_cont(cart_size, 0.5) AS median_cart_size
FROM carts GROUP BY 1"""


def _profile_sql(t: str) -> str:
    parts = []
    for f in SCHEMAS[t].fields:
        c = f.name
        text = f.dataType.simpleString() == "string"
        parts.append(
            f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{f.dataType.simpleString()}' AS data_type,"
            f" count(*) AS row_count, count({c}) AS non_null, count(DISTINCT {c}) AS distinct_count,"
            f" {f'CAST(max(length({c})) AS INTEGER)' if text else 'CAST(NULL AS INTEGER)'} AS max_length FROM {t}")
    return " UNION ALL ".join(parts)


TABLE_PROFILE_REPORT_SQL = " UNION ALL ".join(_profile_sql(t) for t in PROFILED_TABLES)


def cart_size_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian density of cart size on holiday dates and on other dates (200 points each)."""
    carts = table(spark, root, "carts").withColumn(
        "holiday_flag", F.when(F.col("holiday") != NORMAL_DAY, "true").otherwise("false"))
    return ops.grouped_kde(carts, "cart_size", "holiday_flag")


CART_SIZE_DENSITY_SQL = """
WITH c AS (SELECT CASE WHEN holiday <> 'Normal Day' THEN 'true' ELSE 'false' END AS holiday_flag, cart_size::DOUBLE AS x FROM carts),
s AS (SELECT holiday_flag, count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM c GROUP BY 1),
h AS (SELECT *, sd * pow(n, -0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT holiday_flag, CAST(p AS INTEGER) AS point, lo - 3 * h + p * ((hi - lo + 6 * h) / 199.0) AS t, n, h FROM range(0, 200) r(p), h)
SELECT g.holiday_flag, point, t AS cart_size, sum(exp(-0.5 * ((t - x) / h) * ((t - x) / h))) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN c USING (holiday_flag) GROUP BY g.holiday_flag, point, t, n, h"""
