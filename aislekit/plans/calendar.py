"""Calendar jobs: holiday lookup, pre-holiday restock dates, promotions, day tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislekit.operators import calendar as cal
from aislekit.plans.common import materialize, table
from aislekit.plans.sql_fragments import HOLIDAY_CALENDAR, PROMO_CALENDAR
from aislekit.sources.tables import write_table

TAG_YEAR_START, TAG_YEAR_END = "2025-01-01", "2025-12-31"


def holidays(spark: SparkSession, root: str, staged: bool = False) -> DataFrame:
    """The holiday calendar; ``staged`` computes it once for jobs that read it in several places."""
    calendar = cal.holiday_calendar(table(spark, root, "holiday_rules"))
    return materialize(calendar) if staged else calendar


def promotions(spark: SparkSession, root: str, hol: DataFrame | None = None) -> DataFrame:
    hol = hol if hol is not None else holidays(spark, root)
    return cal.promo_calendar(table(spark, root, "promo_windows"), hol)


def build_holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Dated holiday lookup for 2024-2026 with overlapping windows resolved."""
    return holidays(spark, root)


def write_holiday_tables(calendar: DataFrame, lookup_path: str, dates_path: str) -> None:
    """Persist the holiday lookup and the distinct holiday dates."""
    write_table(calendar, lookup_path)
    write_table(calendar.select("holiday_date").distinct(), dates_path)


def holiday_restock_dates(spark: SparkSession, root: str) -> DataFrame:
    """Pre-holiday restock date of each rule for each year."""
    return cal.holiday_restock_dates(table(spark, root, "holiday_rules"))


def build_promo_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Promotion dates from proposed windows that touch no holiday."""
    return promotions(spark, root)


def write_promo_dates(promos: DataFrame, path: str) -> None:
    write_table(promos, path)


def tag_sales_days(spark: SparkSession, root: str) -> DataFrame:
    """Every day of 2025 with holiday, promotion flag, season, month and weekday."""
    hol = holidays(spark, root, staged=True)
    pro = promotions(spark, root, hol)
    days = cal.day_spine(spark, TAG_YEAR_START, TAG_YEAR_END)
    tagged = cal.with_date_parts(cal.tag_days(days, hol, pro))
    return tagged.select("day", "discount_flag", "holiday_name", "is_holiday", "season", "month",
                         "month_name", "weekday", "weekday_name")


BUILD_HOLIDAY_CALENDAR_SQL = ("WITH " + HOLIDAY_CALENDAR
                              + "SELECT holiday_date, holiday_name, rule_id FROM holiday_cal")

HOLIDAY_RESTOCK_DATES_SQL = ("WITH " + HOLIDAY_CALENDAR
                             + "SELECT CAST(year AS INTEGER) AS year, CAST(rule_id AS INTEGER) AS rule_id, holiday_name,"
                               " CAST(hday - (lead_days - 1) AS DATE) AS restock_date FROM rule_dates")

BUILD_PROMO_CALENDAR_SQL = ("WITH " + HOLIDAY_CALENDAR + "," + PROMO_CALENDAR
                            + "SELECT promo_date, window_count FROM promo_cal")

TAG_SALES_DAYS_SQL = ("WITH " + HOLIDAY_CALENDAR + "," + PROMO_CALENDAR + """,
days AS (SELECT CAST(d AS DATE) AS day FROM unnest(generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2025-12-31', INTERVAL 1 DAY)) t(d))
SELECT day,
  CASE WHEN h.holiday_name IS NOT NULL OR p.promo_date IS NOT NULL THEN 1 ELSE 0 END AS discount_flag,
  coalesce(h.holiday_name, 'Normal Day') AS holiday_name,
  h.holiday_name IS NOT NULL AS is_holiday,
  CASE WHEN month(day) BETWEEN 3 AND 5 THEN 'Spring' WHEN month(day) BETWEEN 6 AND 8 THEN 'Summer'
       WHEN month(day) BETWEEN 9 AND 11 THEN 'Fall' ELSE 'Winter' END AS season,
  CAST(month(day) AS INTEGER) AS month, strftime(day, '%B') AS month_name,
  CAST(isodow(day) - 1 AS INTEGER) AS weekday, strftime(day, '%A') AS weekday_name
FROM days LEFT JOIN holiday_cal h ON h.holiday_date = days.day LEFT JOIN promo_cal p ON p.promo_date = days.day""")
