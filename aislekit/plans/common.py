"""Shared readers and the materialization step for the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislekit.operators.lines import clean_lines
from aislekit.sources.staging import materialize
from aislekit.sources.tables import read_table

__all__ = ["table", "accepted_lines", "materialize"]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def accepted_lines(spark: SparkSession, root: str, columns: list[str] | None = None, attach: list[str] | None = None) -> DataFrame:
    """Clean till lines (latest version, checks passed) with the given columns, and those of their product in ``attach``."""
    return clean_lines(table(spark, root, "order_lines"), table(spark, root, "products"), columns, attach)
