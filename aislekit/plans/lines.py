"""Fact-table jobs: ingest, merge and resume deliveries of till lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.operators import lines as ops
from aislekit.operators.catalog import number_lines
from aislekit.operators.profiling import preview
from aislekit.plans.common import accepted_lines, materialize, table
from aislekit.plans.sql_fragments import CLEAN_LINES
from aislekit.sources.tables import write_table

CLEAN_COLUMNS = ["line_order_id", "order_id", "customer_id", "product_id", "store_id", "cashier_id",
                 "order_datetime", "quantity", "final_price", "return_time", "money_return"]


def ingest(lines: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean fact rows, quarantined rows with a reason)."""
    good, bad = ops.split_lines(lines, products)
    clean = (ops.with_return_rule(good)
             .select(*CLEAN_COLUMNS, F.to_date("order_datetime").alias("order_date")))
    return clean, bad


def ingest_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Clean fact table: latest version per line, checks, 70-unit limit, 7-day returns."""
    clean, _ = ingest(table(spark, root, "order_lines"), table(spark, root, "products"))
    return clean


def run_ingest(spark: SparkSession, root: str, fact_path: str, quarantine_path: str) -> None:
    """Write the fact table by month of order date and the quarantined rows.

    Both writes replace the whole table, so a rerun over the same lines gives
    the same tables.
    """
    clean, bad = ingest(table(spark, root, "order_lines"), table(spark, root, "products"))
    write_table(clean.withColumn("order_month", F.date_format("order_date", "yyyy-MM")), fact_path,
                partition_by=["order_month"])
    write_table(bad, quarantine_path)


def number_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive readable ids for all clean till lines and receipts, in the order of time."""
    return number_lines(materialize(accepted_lines(spark, root, ["line_order_id", "order_id", "order_datetime"])))


def preview_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """The five till lines that arrived first."""
    return preview(table(spark, root, "order_lines"), ["received_at", "line_order_id"], 5)


INGEST_ORDER_LINES_SQL = "WITH " + CLEAN_LINES + """,
r AS (SELECT *, coalesce(return_time <> TIMESTAMP '1900-01-01 00:00:00'
                  AND epoch_us(return_time) - epoch_us(order_datetime) < 604800000000, false) AS ok FROM clean)
SELECT line_order_id, order_id, customer_id, product_id, store_id, cashier_id, order_datetime, quantity, final_price,
  CASE WHEN ok THEN return_time END AS return_time, CASE WHEN ok THEN money_return ELSE false END AS money_return,
  CAST(order_datetime AS DATE) AS order_date
FROM r"""

NUMBER_ORDER_LINES_SQL = "WITH " + CLEAN_LINES + """,
receipts AS (SELECT order_id, row_number() OVER (ORDER BY min(order_datetime), order_id) AS i FROM clean GROUP BY order_id)
SELECT line_order_id, order_id, 'LINE_ID_' || row_number() OVER (ORDER BY order_datetime, line_order_id) AS line_code, 'ORDR_' || i AS order_code
FROM clean JOIN receipts USING (order_id)"""

PREVIEW_ORDER_LINES_SQL = "SELECT * FROM order_lines ORDER BY received_at, line_order_id LIMIT 5"
