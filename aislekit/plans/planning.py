"""Planning jobs: demand forecast, stock trends and stock levels by kind of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.operators import forecast as fc
from aislekit.operators import inventory as inv
from aislekit.operators import restock as rs
from aislekit.plans.calendar import tag_sales_days
from aislekit.plans.common import accepted_lines, materialize, table
from aislekit.plans.inventory import INVENTORY_LEDGER_SQL, INVENTORY_SNAPSHOT_SQL, SNAPSHOT_DATE, stock_run
from aislekit.plans.sql_fragments import CLEAN_LINES, HOLIDAY_CALENDAR, PROMO_CALENDAR, SHELF_LIFE
from aislekit.sources.tables import write_table


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Daily units of every product for the next four weeks, and for the last four forecast without looking at them."""
    daily = inv.daily_demand(accepted_lines(spark, root, ["product_id", "order_datetime", "quantity"])).withColumnRenamed("d", "units")
    return fc.forecast_with_check(materialize(daily))


def inventory_trends(spark: SparkSession, root: str) -> DataFrame:
    """Stock received, expired, asked for, short and on hand per store, category and date."""
    return inv.stock_trends(inv.ledger(stock_run(spark, root).states), table(spark, root, "products"))


def stock_level_by_day_type(spark: SparkSession, root: str) -> DataFrame:
    """Target stock of each product for regular days, promotion days and holidays of 2025, beside the stock on hand."""
    run = stock_run(spark, root)
    daily = materialize(inv.daily_demand(run.clean).withColumnRenamed("d", "units"))
    kind = F.when(F.col("is_holiday"), "holiday").when(F.col("discount_flag") == 1, "promotion").otherwise("regular")
    days = materialize(tag_sales_days(spark, root).select("day", kind.alias("day_type")))
    return rs.stock_levels(daily, rs.product_shelf_lives(table(spark, root, "products")), days,
                           inv.snapshot(run.states, run.ranged, SNAPSHOT_DATE))


def write_stock_levels(levels: DataFrame, path: str) -> None:
    """Replace the stock level table."""
    write_table(levels, path)


INVENTORY_TRENDS_SQL = "WITH ledger AS (" + INVENTORY_LEDGER_SQL + """),
rows AS (SELECT p.store_id, p.category, l.* FROM ledger l JOIN products p USING (product_id)),
dates AS (SELECT CAST(unnest(generate_series(CAST(min(day) AS TIMESTAMP), CAST(max(day) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day FROM rows),
groups AS (SELECT DISTINCT store_id, category FROM rows),
sums AS (SELECT store_id, category, day, sum(received) AS received, sum(expired) AS expired, sum(demand) AS demand, sum(short) AS short,
           sum(received - expired - sold) AS change FROM rows GROUP BY 1, 2, 3)
SELECT g.store_id, g.category, d.day, CAST(coalesce(received, 0) AS BIGINT) AS received, CAST(coalesce(expired, 0) AS BIGINT) AS expired,
  CAST(coalesce(demand, 0) AS BIGINT) AS demand, CAST(coalesce(short, 0) AS BIGINT) AS short,
  CAST(coalesce(sum(change) OVER (PARTITION BY g.store_id, g.category ORDER BY d.day), 0) AS BIGINT) AS on_hand
FROM groups g CROSS JOIN dates d LEFT JOIN sums s ON s.store_id = g.store_id AND s.category = g.category AND s.day = d.day"""

STOCK_LEVEL_BY_DAY_TYPE_SQL = "WITH stock AS (" + INVENTORY_SNAPSHOT_SQL + ")," + CLEAN_LINES + "," + SHELF_LIFE + "," + HOLIDAY_CALENDAR + "," + PROMO_CALENDAR + """,
year AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day),
tagged AS (SELECT day, CASE WHEN day IN (SELECT holiday_date FROM holiday_cal) THEN 'holiday'
                            WHEN day IN (SELECT promo_date FROM promo_cal) THEN 'promotion' ELSE 'regular' END AS day_type FROM year),
types AS (SELECT day_type, count(*) AS days FROM tagged GROUP BY 1),
sold AS (SELECT product_id, day_type, sum(quantity) AS units FROM clean JOIN tagged ON day = CAST(order_datetime AS DATE) GROUP BY 1, 2),
held AS (SELECT product_id, sum(on_hand_qty) AS on_hand FROM stock GROUP BY 1)
SELECT s.product_id, t.day_type, t.days, CAST(coalesce(units, 0) AS BIGINT) AS units,
  CAST((coalesce(units, 0) * period_days * (100 + buffer_pct) + 100 * days - 1) // (100 * days) AS BIGINT) AS target_stock,
  CAST(coalesce(on_hand, 0) AS BIGINT) AS on_hand
FROM shelf s CROSS JOIN types t LEFT JOIN sold ON sold.product_id = s.product_id AND sold.day_type = t.day_type
LEFT JOIN held ON held.product_id = s.product_id
WHERE s.product_id IN (SELECT product_id FROM clean)"""
