"""Restock planning jobs: plan, schedule, trading days, due days and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislekit.operators import restock as ops
from aislekit.plans.common import accepted_lines, materialize, table
from aislekit.plans.sql_fragments import CLEAN_LINES, RESTOCK_PLAN, SHELF_LIFE
from aislekit.sources.tables import write_table

PLAN_COLUMNS = ["product_id", "order_datetime", "quantity"]


def _plan_inputs(spark: SparkSession, root: str):
    """Accepted lines (materialized: the tier anchors and the period sums both read them) and shelf lives."""
    clean = materialize(accepted_lines(spark, root, PLAN_COLUMNS))
    shelf = ops.product_shelf_lives(table(spark, root, "products"))
    return clean, shelf


def restock_plan(spark: SparkSession, root: str) -> DataFrame:
    """How much of each product to restock, and when."""
    clean, shelf = _plan_inputs(spark, root)
    return ops.restock_plan(clean, shelf)


def write_restock_lookup(plan: DataFrame, path: str) -> None:
    """Persist the restock lookup table (product, restock date, quantity)."""
    write_table(plan.select("product_id", "restock_date", "plan_qty"), path)


def restock_schedule(spark: SparkSession, root: str) -> DataFrame:
    """Distinct restock dates of the plan in order, with plan rows per date."""
    return ops.restock_schedule(restock_plan(spark, root))


def write_restock_dates(schedule: DataFrame, path: str) -> None:
    write_table(schedule.select("restock_date"), path)


def trading_days(spark: SparkSession, root: str) -> DataFrame:
    """Dates with at least one accepted till line."""
    return ops.trading_dates(accepted_lines(spark, root, ["order_datetime"]))


def due_restock_days(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled restock dates on which the chain also traded."""
    clean, shelf = _plan_inputs(spark, root)
    plan = ops.restock_plan(clean, shelf)
    return ops.due_days(plan, ops.trading_dates(clean))


def receive_batches(spark: SparkSession, root: str) -> DataFrame:
    """Stock batches received on due restock days, with expiry dates."""
    clean, shelf = _plan_inputs(spark, root)
    plan = materialize(ops.restock_plan(clean, shelf))
    due = ops.due_days(plan, ops.trading_dates(clean))
    return ops.receive_batches(plan, shelf, due)


RESTOCK_PLAN_SQL = ("WITH " + CLEAN_LINES + "," + SHELF_LIFE + "," + RESTOCK_PLAN
                    + "SELECT product_id, restock_date, sold, plan_qty, period_days FROM plan")

RESTOCK_SCHEDULE_SQL = ("WITH " + CLEAN_LINES + "," + SHELF_LIFE + "," + RESTOCK_PLAN
                        + "SELECT restock_date, count(*) AS product_count FROM plan GROUP BY restock_date"
                        " ORDER BY restock_date")

TRADING_DAYS_SQL = ("WITH " + CLEAN_LINES
                    + "SELECT CAST(order_datetime AS DATE) AS trading_date, count(*) AS line_count"
                      " FROM clean GROUP BY 1")

DUE_RESTOCK_DAYS_SQL = ("WITH " + CLEAN_LINES + "," + SHELF_LIFE + "," + RESTOCK_PLAN
                        + "SELECT DISTINCT restock_date AS due_date FROM plan"
                          " WHERE restock_date IN (SELECT CAST(order_datetime AS DATE) FROM clean)")

RECEIVE_BATCHES_SQL = ("WITH " + CLEAN_LINES + "," + SHELF_LIFE + "," + RESTOCK_PLAN
                       + "SELECT p.product_id, p.restock_date, p.plan_qty AS quantity,"
                         " CAST(p.restock_date + s.shelf_life_days AS DATE) AS expiry_date"
                         " FROM plan p JOIN shelf s USING (product_id)"
                         " WHERE p.restock_date IN (SELECT CAST(order_datetime AS DATE) FROM clean)")
