"""Export of the chain's whole dataset: thirteen tables built from the raw feeds in one run."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.operators import calendar as cal
from aislekit.operators import restock as rs
from aislekit.plans import calendar, catalog, lines, pricing, quality, restock, sales
from aislekit.plans.common import materialize, table
from aislekit.sources.staging import literal_table, shared_folder
from aislekit.sources.tables import publish_tables


def dataset(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the dataset by name, each built from the raw feeds."""
    loaded = {name: df.where(F.size("reasons") == 0).drop("reasons") for name, df in quality.load_dimensions(spark, root).items()}
    plan = materialize(restock.restock_plan(spark, root))
    holidays = calendar.holidays(spark, root, staged=True)
    return {
        "stores": loaded["stores"].drop("category"),
        "employees": loaded["employees"],
        "products": loaded["products"],
        "customers": sales.export_active_customers(spark, root),
        "orders": lines.ingest_order_lines(spark, root),
        "vendors": catalog.vendor_price_list(spark, root),
        "markup_discount": pricing.discount_table(spark, root),
        "inventory_lookup": plan,
        "restock_dates": rs.restock_schedule(plan),
        "holiday_lookup": holidays,
        "holiday_dates": holidays.select("holiday_date"),
        "discount_dates": calendar.promotions(spark, root, holidays),
        "holiday_restock": cal.holiday_restock_dates(table(spark, root, "holiday_rules")),
    }


def run_export(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Publish the dataset in ``folder`` and list its tables with their rows; a rerun replaces all of them."""
    counts = publish_tables(spark, dataset(spark, root), folder)
    return literal_table(spark, list(counts.items()), "table_name STRING, row_count BIGINT")


def export_dataset(spark: SparkSession, root: str) -> DataFrame:
    """Publish the dataset of the feeds in ``root`` in the shared folder, always under the same name."""
    return run_export(spark, root, f"{shared_folder(spark)}/dataset-{zlib.crc32(root.encode()):08x}")


EXPORT_DATASET_SQL = " UNION ALL ".join(f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in {
    "customers": sales.EXPORT_ACTIVE_CUSTOMERS_SQL,
    "orders": lines.INGEST_ORDER_LINES_SQL,
    "vendors": catalog.VENDOR_PRICE_LIST_SQL,
    "markup_discount": pricing.DISCOUNT_TABLE_SQL,
    "inventory_lookup": restock.RESTOCK_PLAN_SQL,
    "restock_dates": restock.RESTOCK_SCHEDULE_SQL,
    "holiday_lookup": calendar.BUILD_HOLIDAY_CALENDAR_SQL,
    "holiday_dates": calendar.BUILD_HOLIDAY_CALENDAR_SQL,
    "discount_dates": calendar.BUILD_PROMO_CALENDAR_SQL,
    "holiday_restock": calendar.HOLIDAY_RESTOCK_DATES_SQL,
}.items()) + f" UNION ALL SELECT table_name, rows_loaded FROM ({quality.LOAD_DIMENSION_TABLES_SQL}) WHERE table_name <> 'customers'"
