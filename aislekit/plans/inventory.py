"""Inventory jobs: ledger, line allocation, expiries, log and end-of-year stock."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.operators import inventory as inv
from aislekit.operators import restock as rs
from aislekit.plans.common import accepted_lines, materialize, table
from aislekit.plans.sql_fragments import CLEAN_LINES, RESTOCK_PLAN, SHELF_LIFE
from aislekit.sources.tables import replace_table_atomically, write_table

LEDGER_LINE_COLUMNS = ["line_order_id", "product_id", "order_datetime", "quantity"]
SNAPSHOT_DATE = "2025-12-31"


@dataclass
class StockRun:
    clean: DataFrame
    ranged: DataFrame
    states: DataFrame


def stock_run(spark: SparkSession, root: str, keep_states: bool = False) -> StockRun:
    """Everything the ledger jobs share: accepted lines, ranged batches and day states.

    The accepted lines, the plan and the ranged batches each feed several
    branches (anchors, trading days, batches, purge days, demand), so each is
    materialized once; all but the lines are small. The due days are a
    cheap aggregate of the staged lines and are simply recomputed.
    ``keep_states`` also materializes the day states for jobs that read them
    more than once.
    """
    clean = materialize(accepted_lines(spark, root, LEDGER_LINE_COLUMNS))
    shelf = rs.product_shelf_lives(table(spark, root, "products"))
    plan = materialize(rs.restock_plan(clean, shelf))
    due = rs.due_days(plan, rs.trading_dates(clean))
    batches = rs.receive_batches(plan, shelf, due)
    ranged = materialize(inv.batch_ranges(batches, due))
    states = inv.ledger_states(inv.product_days(inv.line_demand(clean), ranged))
    return StockRun(clean, ranged, materialize(states) if keep_states else states)


def inventory_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Received, expired, demand, sold, short and on hand per product and day."""
    return inv.ledger(stock_run(spark, root).states)


def allocate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Which batches filled each till line, and by how many units."""
    run = stock_run(spark, root)
    return inv.allocate_lines(run.clean, run.states, run.ranged)


def expired_stock(spark: SparkSession, root: str) -> DataFrame:
    """Units discarded per batch on each purge day."""
    run = stock_run(spark, root)
    return inv.expired_by_batch(run.states, run.ranged)


def inventory_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Units left in each batch at the end of 2025-12-31."""
    run = stock_run(spark, root)
    return inv.snapshot(run.states, run.ranged, SNAPSHOT_DATE)


def inventory_log(spark: SparkSession, root: str) -> DataFrame:
    """Restock and Expired log rows, each naming one vendor offer of the product's subcategory."""
    run = stock_run(spark, root)
    expired_days = run.states.where(F.col("expired") > 0)
    return inv.inventory_log(run.ranged, expired_days, table(spark, root, "products"),
                             table(spark, root, "vendor_offers"))


def run_ledger(spark: SparkSession, root: str, ledger_path: str, stock_path: str) -> None:
    """Write the daily ledger and replace the current-stock-per-batch table."""
    run = stock_run(spark, root, keep_states=True)
    write_table(inv.ledger(run.states), ledger_path)
    replace_table_atomically(spark, inv.snapshot(run.states, run.ranged, SNAPSHOT_DATE), stock_path)


def append_log(spark: SparkSession, log: DataFrame, log_path: str) -> int:
    """Append log rows whose (product, reason, date) is not yet in the table; returns rows added.

    Rerunning with the same rows adds nothing, so a retried job cannot log
    an event twice.
    """
    from aislekit.sources.checks import append_new

    return append_new(spark, log, log_path, ["product_id", "reason", "event_date"])


_BATCHES = "WITH RECURSIVE " + CLEAN_LINES + "," + SHELF_LIFE + "," + RESTOCK_PLAN + """,
trading AS (SELECT DISTINCT CAST(order_datetime AS DATE) AS day FROM clean),
batches AS (
  SELECT p.product_id, p.restock_date, p.plan_qty AS quantity, CAST(p.restock_date + s.shelf_life_days AS DATE) AS expiry_date
  FROM plan p JOIN shelf s USING (product_id) WHERE p.restock_date IN (SELECT day FROM trading)),
due AS (SELECT DISTINCT restock_date AS due_date FROM batches),
ranged AS (
  SELECT *, sum(quantity) OVER (PARTITION BY product_id ORDER BY restock_date) - quantity AS unit_lo,
         sum(quantity) OVER (PARTITION BY product_id ORDER BY restock_date) AS unit_hi,
         (SELECT min(due_date) FROM due WHERE due_date > expiry_date) AS purge_day
  FROM batches),
ev AS (
  SELECT product_id, restock_date AS day, quantity AS r_inc, 0 AS e_inc, 0 AS d FROM ranged
  UNION ALL SELECT product_id, purge_day, 0, quantity, 0 FROM ranged WHERE purge_day IS NOT NULL
  UNION ALL SELECT product_id, CAST(order_datetime AS DATE), 0, 0, quantity FROM clean),
days AS (
  SELECT product_id, day, sum(r_inc) AS r_inc, sum(e_inc) AS e_inc, sum(d) AS d,
         row_number() OVER (PARTITION BY product_id ORDER BY day) AS i
  FROM ev GROUP BY product_id, day),
fold(product_id, i, day, r, e, p_before, a, p_after, received, demand) AS (
  SELECT product_id, i, day, r_inc, e_inc, 0::HUGEINT, greatest(0, e_inc)::HUGEINT,
         (greatest(0, e_inc) + least(d, r_inc - greatest(0, e_inc)))::HUGEINT, r_inc, d
  FROM days WHERE i = 1
  UNION ALL
  SELECT n.product_id, n.i, n.day, f.r + n.r_inc, f.e + n.e_inc, f.p_after, greatest(f.p_after, f.e + n.e_inc),
         greatest(f.p_after, f.e + n.e_inc) + least(n.d, f.r + n.r_inc - greatest(f.p_after, f.e + n.e_inc)),
         n.r_inc, n.d
  FROM fold f JOIN days n ON n.product_id = f.product_id AND n.i = f.i + 1)
"""

INVENTORY_LEDGER_SQL = _BATCHES + """
SELECT product_id, day, CAST(received AS BIGINT) AS received, CAST(a - p_before AS BIGINT) AS expired,
  CAST(demand AS BIGINT) AS demand, CAST(p_after - a AS BIGINT) AS sold, CAST(demand - (p_after - a) AS BIGINT) AS short,
  CAST(r - p_after AS BIGINT) AS on_hand
FROM fold WHERE received > 0 OR a > p_before OR demand > 0"""

EXPIRED_STOCK_SQL = _BATCHES + """
SELECT b.product_id, b.restock_date, b.expiry_date, f.day AS purge_date,
  CAST(least(b.unit_hi, f.a) - greatest(b.unit_lo, f.p_before) AS BIGINT) AS units
FROM fold f JOIN ranged b ON b.product_id = f.product_id AND b.unit_lo < f.a AND b.unit_hi > f.p_before
WHERE f.a > f.p_before"""

INVENTORY_SNAPSHOT_SQL = _BATCHES + """,
last AS (SELECT product_id, arg_max(p_after, day) AS p_after, arg_max(r, day) AS r FROM fold
         WHERE day <= DATE '2025-12-31' GROUP BY product_id)
SELECT b.product_id, b.restock_date, b.expiry_date,
  CAST(least(b.unit_hi, l.r) - greatest(b.unit_lo, l.p_after) AS BIGINT) AS on_hand_qty
FROM ranged b JOIN last l USING (product_id)
WHERE b.restock_date <= DATE '2025-12-31' AND least(b.unit_hi, l.r) - greatest(b.unit_lo, l.p_after) > 0"""

ALLOCATE_LINES_SQL = _BATCHES + """,
lines AS (SELECT line_order_id, product_id, CAST(order_datetime AS DATE) AS day, quantity,
            sum(quantity) OVER (PARTITION BY product_id, CAST(order_datetime AS DATE) ORDER BY order_datetime, line_order_id) AS cum_q
          FROM clean),
x AS (SELECT l.line_order_id, l.product_id, b.restock_date,
        least(f.a + l.cum_q, f.p_after, b.unit_hi) - greatest(f.a + l.cum_q - l.quantity, b.unit_lo) AS units
      FROM lines l JOIN fold f ON f.product_id = l.product_id AND f.day = l.day
      JOIN ranged b ON b.product_id = l.product_id)
SELECT line_order_id, product_id, restock_date, CAST(units AS BIGINT) AS units FROM x WHERE units > 0"""


def expiry_waste_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Units and cost of stock thrown away per store and month (shrinkage from expiry).

    Discarded units per batch come from the ledger; cost is the product's
    cost price (NULL cost counts as unknown and is left out of the value).
    """
    run = stock_run(spark, root)
    expired = inv.expired_by_batch(run.states, run.ranged)
    products = table(spark, root, "products").select("product_id", "store_id", "cost_price")
    x = expired.join(products, "product_id")
    return (x.groupBy("store_id", F.date_format("purge_date", "yyyy-MM").alias("month"))
            .agg(F.sum("units").cast("long").alias("units_discarded"),
                 F.sum(F.col("units") * F.col("cost_price")).cast("decimal(22,2)").alias("cost_discarded"),
                 F.count_distinct("product_id").alias("products_affected")))


def fill_rate_by_store(spark: SparkSession, root: str) -> DataFrame:
    """Share of demand served from stock per store and month, with stock-out product-days."""
    run = stock_run(spark, root)
    led = inv.ledger(run.states).where(F.col("demand") > 0)
    products = table(spark, root, "products").select("product_id", "store_id")
    x = led.join(products, "product_id")
    return (x.groupBy("store_id", F.date_format("day", "yyyy-MM").alias("month"))
            .agg(F.sum("demand").cast("long").alias("demand"), F.sum("sold").cast("long").alias("sold"),
                 F.count_if(F.col("short") > 0).alias("stockout_days"))
            .withColumn("fill_rate", F.col("sold") / F.col("demand")))


EXPIRY_WASTE_BY_STORE_SQL = _BATCHES + """
SELECT p.store_id, strftime(f.day, '%Y-%m') AS month,
  CAST(sum(least(b.unit_hi, f.a) - greatest(b.unit_lo, f.p_before)) AS BIGINT) AS units_discarded,
  CAST(sum((least(b.unit_hi, f.a) - greatest(b.unit_lo, f.p_before)) * p.cost_price) AS DECIMAL(22,2)) AS cost_discarded,
  count(DISTINCT f.product_id) AS products_affected
FROM fold f JOIN ranged b ON b.product_id = f.product_id AND b.unit_lo < f.a AND b.unit_hi > f.p_before
JOIN products p ON p.product_id = f.product_id
WHERE f.a > f.p_before GROUP BY 1, 2"""

FILL_RATE_BY_STORE_SQL = _BATCHES + """
SELECT p.store_id, strftime(f.day, '%Y-%m') AS month, CAST(sum(demand) AS BIGINT) AS demand,
  CAST(sum(p_after - a) AS BIGINT) AS sold, count(*) FILTER (WHERE demand > p_after - a) AS stockout_days,
  sum(p_after - a) / sum(demand) AS fill_rate
FROM fold f JOIN products p ON p.product_id = f.product_id WHERE demand > 0 GROUP BY 1, 2"""


def vendor_spend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Purchasing spend per vendor and month: restocked units at the picked offer's price plus delivery fees.

    Each Restock log row names one offer of the product's subcategory; its
    units are bought at the product's cost less the offer's rebate, and each
    delivery adds the offer's fee. Rows without an offer (subcategories no
    vendor serves) are counted apart as unsourced units.
    """
    log = inventory_log(spark, root).where(F.col("reason") == "Restock")
    products = table(spark, root, "products").select("product_id", "cost_price")
    offers = F.broadcast(table(spark, root, "vendor_offers").select("offer_id", "vendor_code", "delivery_fee", "rebate"))
    x = log.join(products, "product_id", "left").join(offers, "offer_id", "left")
    vendor = F.coalesce(F.col("vendor_code"), F.lit("(unsourced)"))
    unit_cost = F.col("cost_price") - F.col("rebate")
    return (x.groupBy(vendor.alias("vendor_code"), F.date_format("event_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("deliveries"), F.sum("log_quantity").cast("long").alias("units"),
                 F.sum(F.col("log_quantity") * unit_cost).cast("decimal(22,2)").alias("goods_cost"),
                 F.sum("delivery_fee").cast("decimal(22,2)").alias("delivery_fees")))
