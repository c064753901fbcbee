"""Master-data jobs: catalog, vendors, staffing, customers and workforce reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.operators import catalog as ops
from aislekit.operators import pricing as pricing_ops
from aislekit.operators.profiling import share_crosstab
from aislekit.plans.common import table
from aislekit.plans.sql_fragments import RATES, SHELF_LIFE
from aislekit.sources.tables import write_table

HEADCOUNT_DIMENSIONS = ["store_id", "department", "role", "gender"]
MIX_DIMENSIONS = ["gender", "recurring", "membership", "neighbourhood", "region"]


def shelf_life_days(spark: SparkSession, root: str) -> DataFrame:
    """Shelf-life text of each product parsed to days."""
    return ops.with_shelf_life_days(table(spark, root, "products"))


def subcategory_codes(spark: SparkSession, root: str) -> DataFrame:
    """Short unique consonant code per subcategory."""
    return ops.subcategory_codes(table(spark, root, "products"))


def customer_handles(spark: SparkSession, root: str) -> DataFrame:
    """Unique e-mail handle per customer from name and phone."""
    return ops.contact_handles(table(spark, root, "customers"))


def vendor_price_list(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's price per product of the subcategories it serves."""
    return ops.vendor_price_list(table(spark, root, "vendor_offers"), table(spark, root, "products"))


def write_vendor_prices(prices: DataFrame, path: str) -> None:
    write_table(prices, path)


def staffing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Planned headcount and hourly cost per store and role beside actual staff."""
    return ops.staffing_plan(table(spark, root, "stores"), table(spark, root, "staff_roles"),
                             table(spark, root, "employees"))


def store_product_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive per-store product numbers and readable codes."""
    return ops.store_product_numbers(table(spark, root, "products"))


def age_band_profile(spark: SparkSession, root: str) -> DataFrame:
    """Observed customer age shares against the expected band distribution."""
    return ops.age_band_profile(table(spark, root, "customers"))


def assortment_trim(spark: SparkSession, root: str) -> DataFrame:
    """Each store's assortment from the master catalog, trimmed per subcategory by store size."""
    return ops.assortment_trim(table(spark, root, "stores"), ops.master_catalog(table(spark, root, "products")))


def expand_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every product in all variants of its subcategory, with cost multipliers and store ids."""
    products = table(spark, root, "products")
    return ops.expand_variants(products, ops.variant_multipliers(products))


def flatten_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The region -> stores lookup flattened to rows that keep list position."""
    return ops.flatten_lookup(table(spark, root, "stores"))


def headcount(spark: SparkSession, root: str) -> DataFrame:
    """Staff per store, department, role and gender in one long report."""
    e = table(spark, root, "employees")
    pairs = e.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in HEADCOUNT_DIMENSIONS
    ])).alias("p")).select("p.*")
    return pairs.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("staff_count"))


def wage_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Mean hourly rate per role, lowest first."""
    e = table(spark, root, "employees").where(F.col("role").isNotNull())
    return (e.groupBy("role").agg(F.avg(F.col("hourly_rate").cast("double")).alias("mean_rate"),
                                  F.count(F.lit(1)).alias("staff_count"))
            .orderBy(F.col("mean_rate").asc_nulls_last(), "role"))


def catalog_counts(spark: SparkSession, root: str) -> DataFrame:
    """Products per store and category, stores with products, stores per region (long form)."""
    p = table(spark, root, "products")
    s = table(spark, root, "stores")
    parts = [
        p.groupBy(F.col("store_id").cast("string").alias("group_value")).count()
         .select(F.lit("products_per_store").alias("measure"), "group_value", F.col("count").alias("n")),
        p.groupBy(F.col("category").alias("group_value")).count()
         .select(F.lit("products_per_category").alias("measure"), "group_value", F.col("count").alias("n")),
        p.agg(F.count_distinct("store_id").alias("n"))
         .select(F.lit("stores_with_products").alias("measure"), F.lit(None).cast("string").alias("group_value"), "n"),
        s.groupBy(F.col("region").alias("group_value")).count()
         .select(F.lit("stores_per_region").alias("measure"), "group_value", F.col("count").alias("n")),
    ]
    return reduce(DataFrame.unionByName, parts)


def address_parts(customers: DataFrame) -> DataFrame:
    """Neighbourhood and region: third and second parts from the end of the address; NULL if it has fewer than three."""
    parts = F.split(F.col("address"), ", ")
    return (customers.withColumn("neighbourhood", F.try_element_at(parts, F.lit(-3)))
                     .withColumn("region", F.when(F.size(parts) >= 3, F.try_element_at(parts, F.lit(-2)))))


def customer_mix(spark: SparkSession, root: str) -> DataFrame:
    """Count and share of customers by gender, segment, membership, neighbourhood and region."""
    c = address_parts(table(spark, root, "customers"))
    pairs = c.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in MIX_DIMENSIONS
    ])).alias("p")).select("p.*").where(F.col("value").isNotNull())
    counts = pairs.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("customer_count"))
    totals = counts.groupBy("dimension").agg(F.sum("customer_count").alias("_t"))
    return (counts.join(F.broadcast(totals), "dimension")
            .select("dimension", "value", "customer_count", (F.col("customer_count") / F.col("_t")).alias("share")))


def membership_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Member and non-member share within each stated segment (wide form)."""
    shares = share_crosstab(table(spark, root, "customers"), "recurring", "membership", [1, 0])
    return shares.select(F.col("recurring").alias("segment"), F.col("share_1").alias("member_share"),
                         F.col("share_0").alias("non_member_share"))


def discount_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Products with and without a non-zero promotion and holiday rate."""
    rates = pricing_ops.discount_table(table(spark, root, "products"), table(spark, root, "pricing_rules"))
    wide = rates.agg(F.count_if(F.col("promo_rate") != 0).alias("p1"), F.count_if(F.col("promo_rate") == 0).alias("p0"),
                     F.count_if(F.col("holiday_rate") != 0).alias("h1"), F.count_if(F.col("holiday_rate") == 0).alias("h0"))
    return wide.select(F.explode(F.array(
        F.struct(F.lit("promo").alias("rate_kind"), F.col("p1").alias("with_discount"), F.col("p0").alias("without_discount")),
        F.struct(F.lit("holiday").alias("rate_kind"), F.col("h1").alias("with_discount"), F.col("h0").alias("without_discount")),
    )).alias("s")).select("s.*")


def store_dimension(spark: SparkSession, root: str) -> DataFrame:
    """The stores with readable codes, without their popularity category."""
    return ops.store_dimension(table(spark, root, "stores"))


def catalog_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Category, subcategory and product lists of the whole chain, as rows with their positions."""
    return ops.catalog_lookup(table(spark, root, "products").select("category", "subcategory", "product_name", "store_id"))


SHELF_LIFE_DAYS_SQL = "WITH " + SHELF_LIFE + "SELECT product_id, shelf_life, shelf_life_days FROM shelf_days"

SUBCATEGORY_CODES_SQL = r"""
WITH s AS (SELECT DISTINCT subcategory FROM products WHERE subcategory IS NOT NULL),
a AS (SELECT subcategory, regexp_replace(lower(subcategory), '[^a-z ]', '', 'g') AS t FROM s),
b AS (SELECT subcategory, CASE WHEN t LIKE '%ies' THEN substr(t, 1, length(t) - 3) || 'ys'
                               WHEN t LIKE '%ss' THEN t WHEN t LIKE '%s' THEN substr(t, 1, length(t) - 1) ELSE t END AS t FROM a),
c AS (SELECT subcategory, replace(t, ' ', '') AS t FROM b),
d AS (SELECT subcategory, upper(substr(substr(t, 1, 1) || regexp_replace(substr(t, 2), '[aeiou]', '', 'g'), 1, 4)) AS abbreviation FROM c),
r AS (SELECT *, row_number() OVER (PARTITION BY abbreviation ORDER BY subcategory) AS rn FROM d)
SELECT subcategory, abbreviation, CASE WHEN rn = 1 THEN abbreviation ELSE abbreviation || rn END AS code FROM r"""

CUSTOMER_HANDLES_SQL = r"""
WITH c AS (SELECT customer_id, regexp_replace(lower(name), '\s+', '', 'g')
                   || coalesce(regexp_replace(phone_number, '[^0-9]', '', 'g'), '') AS cand FROM customers),
r AS (SELECT *, row_number() OVER (PARTITION BY cand ORDER BY customer_id) AS n FROM c)
SELECT customer_id, cand || CASE WHEN n = 1 THEN '' ELSE '_' || (n - 1) END || '@mail.example' AS handle FROM r"""

VENDOR_PRICE_LIST_SQL = """
SELECT o.offer_id, p.product_id, o.vendor_code, o.vendor_name, o.delivery_fee,
  CAST(p.cost_price - o.rebate AS DECIMAL(11,2)) AS per_item_cost
FROM products p JOIN vendor_offers o USING (subcategory)"""

STAFFING_PLAN_SQL = """
WITH a AS (SELECT store_id, department, role, count(*) AS actual FROM employees GROUP BY 1, 2, 3)
SELECT s.store_id, r.department, r.role,
  CAST(greatest(r.headcount - CASE s.store_size WHEN 'Large' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END, 1) AS INTEGER) AS planned,
  CAST(greatest(r.headcount - CASE s.store_size WHEN 'Large' THEN 0 WHEN 'Medium' THEN 1 ELSE 2 END, 1) * r.hourly_rate AS DECIMAL(20,2)) AS hourly_cost,
  CAST(coalesce(a.actual, 0) AS BIGINT) AS actual
FROM stores s CROSS JOIN staff_roles r
LEFT JOIN a ON a.store_id = s.store_id AND a.department = r.department AND a.role = r.role
WHERE s.store_size IN ('Large', 'Medium', 'Small')"""

STORE_PRODUCT_NUMBERS_SQL = """
WITH r AS (SELECT product_id, store_id, CAST(row_number() OVER (PARTITION BY store_id ORDER BY product_id) AS INTEGER) AS seq FROM products)
SELECT product_id, store_id, seq, CASE WHEN store_id IS NOT NULL THEN printf('%d-%04d', store_id, seq) END AS product_code FROM r"""

AGE_BAND_PROFILE_SQL = """
WITH bands AS (SELECT * FROM (VALUES (18, 22, 0.22), (23, 30, 0.20), (31, 40, 0.14), (41, 50, 0.16), (51, 60, 0.12), (61, 70, 0.14)) v(lo, hi, w)),
ages AS (SELECT CAST(a AS INTEGER) AS age, lo || '-' || hi AS band, w / (hi - lo + 1) AS raw FROM bands, range(18, 71) t(a) WHERE a BETWEEN lo AND hi),
c AS (SELECT age, count(*) AS n FROM customers WHERE age BETWEEN 18 AND 70 GROUP BY age)
SELECT ages.age, band, raw / sum(raw) OVER () AS expected_share, CAST(coalesce(n, 0) AS BIGINT) AS customer_count,
  coalesce(n / (SELECT count(*) FROM customers WHERE age BETWEEN 18 AND 70), 0.0) AS observed_share
FROM ages LEFT JOIN c USING (age)"""

HEADCOUNT_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, count(*) AS staff_count FROM employees GROUP BY 2"
    for d in HEADCOUNT_DIMENSIONS)

WAGE_BY_ROLE_SQL = """
SELECT role, avg(hourly_rate::DOUBLE) AS mean_rate, count(*) AS staff_count FROM employees WHERE role IS NOT NULL
GROUP BY role ORDER BY mean_rate NULLS LAST, role"""

CATALOG_COUNTS_SQL = """
SELECT 'products_per_store' AS measure, CAST(store_id AS VARCHAR) AS group_value, count(*) AS n FROM products GROUP BY 2
UNION ALL SELECT 'products_per_category', category, count(*) FROM products GROUP BY 2
UNION ALL SELECT 'stores_with_products', NULL, count(DISTINCT store_id) FROM products
UNION ALL SELECT 'stores_per_region', region, count(*) FROM stores GROUP BY 2"""

CUSTOMER_MIX_SQL = """
WITH c AS (SELECT *, string_split(address, ', ') AS parts FROM customers),
a AS (SELECT gender, recurring, CAST(membership AS VARCHAR) AS membership,
        CASE WHEN len(parts) >= 3 THEN parts[len(parts) - 2] END AS neighbourhood,
        CASE WHEN len(parts) >= 3 THEN parts[len(parts) - 1] END AS region FROM c),
u AS (SELECT 'gender' AS dimension, gender AS value FROM a UNION ALL SELECT 'recurring', recurring FROM a
      UNION ALL SELECT 'membership', membership FROM a UNION ALL SELECT 'neighbourhood', neighbourhood FROM a
      UNION ALL SELECT 'region', region FROM a),
n AS (SELECT dimension, value, count(*) AS customer_count FROM u WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT dimension, value, customer_count, customer_count / sum(customer_count) OVER (PARTITION BY dimension) AS share FROM n"""

MEMBERSHIP_BY_SEGMENT_SQL = """
WITH c AS (SELECT recurring, membership FROM customers WHERE recurring IS NOT NULL AND membership IN (0, 1)),
n AS (SELECT recurring, count(*) AS total, count(CASE WHEN membership = 1 THEN 1 END) AS m,
        count(CASE WHEN membership = 0 THEN 1 END) AS nm FROM c GROUP BY recurring)
SELECT recurring AS segment, CASE WHEN m > 0 THEN m / total END AS member_share,
  CASE WHEN nm > 0 THEN nm / total END AS non_member_share FROM n"""

DISCOUNT_COVERAGE_SQL = "WITH " + RATES + """
SELECT 'promo' AS rate_kind, count(CASE WHEN promo_rate <> 0 THEN 1 END) AS with_discount,
  count(CASE WHEN promo_rate = 0 THEN 1 END) AS without_discount FROM rates
UNION ALL SELECT 'holiday', count(CASE WHEN holiday_rate <> 0 THEN 1 END), count(CASE WHEN holiday_rate = 0 THEN 1 END) FROM rates"""


STORE_DIMENSION_SQL = """
WITH n AS (SELECT *, row_number() OVER (ORDER BY region NULLS FIRST, neighbourhood NULLS FIRST, store_id) AS i FROM stores)
SELECT 'STR_' || CASE WHEN i < 10 THEN '0' ELSE '' END || i AS store_code, store_id, region, neighbourhood, pop_density, store_size,
  parking_space, zip_code FROM n"""

CATALOG_LOOKUP_SQL = """
WITH e AS (SELECT category, subcategory, product_name, count(DISTINCT store_id) AS store_count FROM products GROUP BY 1, 2, 3)
SELECT category, subcategory, product_name, CAST(dense_rank() OVER (ORDER BY category) AS INTEGER) AS category_pos,
  CAST(dense_rank() OVER (PARTITION BY category ORDER BY subcategory) AS INTEGER) AS subcategory_pos,
  CAST(row_number() OVER (PARTITION BY category, subcategory ORDER BY product_name) AS INTEGER) AS product_pos, store_count FROM e"""
