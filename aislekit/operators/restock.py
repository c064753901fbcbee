"""Shelf-life-aware restock planning.

Each product falls in a shelf-life tier that fixes a planning period and a
safety buffer. Per tier, periods are counted in whole 24-hour days from the
tier's earliest sale; a product's plan for a period is what it sold in that
period plus the buffer, due on the period's first date. The plan is hindsight:
it restocks what was actually sold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.functions.dates import micros_between
from aislekit.functions.text import shelf_life_days
from aislekit.operators.windows import join_spread
from aislekit.sources.staging import literal_table

# Shelf-life tiers: (lowest days, highest days, period days, buffer percent).
SHELF_LIFE_TIERS = [
    (None, 5, 3, 10),
    (6, 12, 6, 8),
    (13, 30, 15, 10),
    (31, 90, 30, 12),
    (91, None, 90, 15),
]

MICROS_PER_DAY = 86_400_000_000


def tier_table(spark: SparkSession) -> DataFrame:
    """The five tiers as a tiny table (broadcast wherever it is joined)."""
    return literal_table(
        spark,
        [(lo, hi, period, buf) for lo, hi, period, buf in SHELF_LIFE_TIERS],
        "tier_lo INT, tier_hi INT, period_days INT, buffer_pct INT")


def with_tier(products: DataFrame, days_col: str = "shelf_life_days") -> DataFrame:
    """Add ``period_days`` and ``buffer_pct`` from the shelf life in days.

    A broadcast range join against the five-row tier table: the shelf-life
    column is evaluated once per product instead of being inlined into every
    branch of a ``CASE`` chain. Rows without a shelf life get NULL tiers.
    """
    tiers = F.broadcast(tier_table(products.sparkSession))
    d = F.col(days_col)
    cond = ((F.col("tier_lo").isNull() | (d >= F.col("tier_lo")))
            & (F.col("tier_hi").isNull() | (d <= F.col("tier_hi"))))
    return products.join(tiers, cond, "left").drop("tier_lo", "tier_hi")


def product_shelf_lives(products: DataFrame) -> DataFrame:
    """``product_id, shelf_life_days, period_days, buffer_pct`` for products with a parsable shelf life."""
    days = products.select("product_id", shelf_life_days(F.col("shelf_life")).alias("shelf_life_days"))
    return with_tier(days.where(F.col("shelf_life_days").isNotNull()))


def restock_plan(clean: DataFrame, shelf: DataFrame) -> DataFrame:
    """Units to restock per product and period.

    ``clean`` holds accepted lines (``product_id, order_datetime, quantity``);
    ``shelf`` comes from :func:`product_shelf_lives`. Each tier's anchor is
    the earliest sale among its products (a five-row aggregate broadcast back),
    so the sales are scanned once for all tiers and aggregated per product and
    period with a partial (map-side) aggregate before the shuffle.
    Output: ``product_id, restock_date, sold, plan_qty, period_days``.
    """
    sales = join_spread(clean.select("product_id", "order_datetime", "quantity"),
                        shelf.select("product_id", "period_days", "buffer_pct"), "product_id")
    # Both branches read the same cleaned lines; the cleaning shuffle is the
    # same exchange in both, which adaptive execution runs once and reuses.
    anchors = sales.groupBy("period_days").agg(F.min("order_datetime").alias("anchor"))
    sales = sales.join(F.broadcast(anchors), "period_days")
    elapsed_days = F.floor(micros_between(F.col("anchor"), F.col("order_datetime")) / F.lit(MICROS_PER_DAY)).cast("long")
    sales = (sales.withColumn("elapsed_days", elapsed_days)
             .withColumn("period_no", F.expr("elapsed_days div period_days")))
    plan = (sales.groupBy("product_id", "period_days", "buffer_pct", "anchor", "period_no")
            .agg(F.sum("quantity").cast("long").alias("sold")))
    return plan.select(
        "product_id",
        F.date_add(F.to_date("anchor"), (F.col("period_no") * F.col("period_days")).cast("int")).alias("restock_date"),
        "sold",
        F.expr("(sold * (100 + buffer_pct) + 99) div 100").cast("long").alias("plan_qty"),
        F.col("period_days").cast("int").alias("period_days"),
    )


def restock_schedule(plan: DataFrame) -> DataFrame:
    """Distinct restock dates with the number of plan rows on each."""
    return (plan.groupBy("restock_date").agg(F.count(F.lit(1)).alias("product_count"))
            .orderBy("restock_date"))


def trading_dates(clean: DataFrame) -> DataFrame:
    """Distinct dates with at least one accepted line (``trading_date, line_count``)."""
    return (clean.groupBy(F.to_date("order_datetime").alias("trading_date"))
            .agg(F.count(F.lit(1)).alias("line_count")))


def due_days(plan: DataFrame, trading: DataFrame) -> DataFrame:
    """Scheduled restock dates on which the chain also traded.

    Both sides are calendar-sized (one row per date), so the semi join is a
    broadcast of a few hundred rows at any data volume.
    """
    dates = plan.select(F.col("restock_date").alias("due_date")).distinct()
    traded = trading.select(F.col("trading_date").alias("due_date"))
    return dates.join(F.broadcast(traded), "due_date", "left_semi")


def receive_batches(plan: DataFrame, shelf: DataFrame, due: DataFrame) -> DataFrame:
    """One batch per plan row due on a trading day, with its expiry date."""
    return (plan.join(F.broadcast(due.withColumnRenamed("due_date", "restock_date")), "restock_date", "left_semi")
            .join(shelf.select("product_id", "shelf_life_days"), "product_id")
            .select("product_id", "restock_date",
                    F.col("plan_qty").cast("long").alias("quantity"),
                    F.date_add("restock_date", F.col("shelf_life_days")).alias("expiry_date")))


def stock_levels(daily: DataFrame, shelf: DataFrame, days: DataFrame, stock: DataFrame) -> DataFrame:
    """Target stock of each product for regular days, promotion days and holidays.

    ``daily`` has ``product_id, day, units`` sold, ``days`` the year's dates
    with their ``day_type``, ``stock`` the ``on_hand_qty`` of each batch. The
    target is what one restock period made up of such days would sell, plus
    the tier's buffer, rounded up in whole numbers. Products without sales on
    a type of day get a target of 0; those never sold have no row.
    """
    types = days.groupBy("day_type").agg(F.count(F.lit(1)).alias("days"))
    sold = (daily.join(F.broadcast(days.select("day", "day_type")), "day")
            .groupBy("product_id", "day_type").agg(F.sum("units").cast("long").alias("units")))
    held = stock.groupBy("product_id").agg(F.sum("on_hand_qty").cast("long").alias("on_hand"))
    planned = shelf.join(daily.select("product_id").distinct(), "product_id", "left_semi").crossJoin(F.broadcast(types))
    need = F.coalesce("units", F.lit(0))
    return (planned.join(sold, ["product_id", "day_type"], "left").join(held, "product_id", "left").withColumn("units", need)
            .select("product_id", "day_type", "days", "units",
                    F.expr("(units * period_days * (100 + buffer_pct) + 100 * days - 1) div (100 * days)").alias("target_stock"),
                    F.coalesce("on_hand", F.lit(0)).alias("on_hand")))
