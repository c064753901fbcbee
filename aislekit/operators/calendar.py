"""Holiday and promotion calendars and day tags.

All outputs are calendar-sized (a row per date or per rule and year), never
data-sized, so they are safe to broadcast into joins with the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.functions.dates import month_name, season, weekday, weekday_name
from aislekit.sources.staging import literal_table

# Years the holiday lookup covers.
DEFAULT_YEARS = (2024, 2025, 2026)
# A holiday window runs from lead_days before the date to this many days after.
DAYS_AFTER_HOLIDAY = 3
NORMAL_DAY = "Normal Day"


def _years(spark: SparkSession, years) -> DataFrame:
    return literal_table(spark, [(int(y),) for y in years], "year INT")


def rule_dates(rules: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Each rule's date in each year; dates that do not exist (29 February) are skipped."""
    spark = rules.sparkSession
    ry = rules.crossJoin(F.broadcast(_years(spark, years)))
    first = F.make_date(F.col("year"), F.col("month"), F.lit(1))
    hday = F.date_add(first, F.col("day") - 1)
    valid = F.col("month").between(1, 12) & F.col("day").between(1, 31)
    return (ry.where(valid)
            .withColumn("holiday_day", hday)
            .where(F.month("holiday_day") == F.col("month")))


def holiday_calendar(rules: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """``holiday_date, holiday_name, rule_id``: one row per covered date.

    A rule covers ``lead_days`` days before its date to three days after. On
    overlap the later year's rule wins, then the greater ``rule_id``.
    """
    dated = rule_dates(rules, years)
    covered = dated.select(
        "holiday_name", "rule_id", "year",
        F.explode(F.sequence(F.date_sub("holiday_day", F.col("lead_days")),
                             F.date_add("holiday_day", F.lit(DAYS_AFTER_HOLIDAY)))).alias("holiday_date"))
    winner = F.max_by(F.struct("holiday_name", "rule_id"), F.struct("year", "rule_id"))
    return (covered.groupBy("holiday_date").agg(winner.alias("w"))
            .select("holiday_date", "w.holiday_name", F.col("w.rule_id").cast("int").alias("rule_id")))


def holiday_restock_dates(rules: DataFrame, years=DEFAULT_YEARS) -> DataFrame:
    """Pre-holiday restock date per year and rule: the date minus ``lead_days - 1`` days."""
    return rule_dates(rules, years).select(
        "year", F.col("rule_id").cast("int").alias("rule_id"), "holiday_name",
        F.date_sub("holiday_day", F.col("lead_days") - 1).alias("restock_date"))


def promo_window_dates(windows: DataFrame) -> DataFrame:
    """``window_id, promo_date``: every date a proposed window covers."""
    return windows.where(F.col("length_days") >= 1).select(
        "window_id",
        F.explode(F.sequence(F.col("start_date"),
                             F.date_add("start_date", F.col("length_days") - 1))).alias("promo_date"))


def promo_calendar(windows: DataFrame, holidays: DataFrame) -> DataFrame:
    """``promo_date, window_count`` over windows that hold no holiday date.

    A window touching any holiday date is dropped whole (anti join on the
    window id); overlapping kept windows give each date once.
    """
    dates = promo_window_dates(windows)
    hol = F.broadcast(holidays.select(F.col("holiday_date").alias("promo_date")))
    clashing = dates.join(hol, "promo_date", "left_semi").select("window_id").distinct()
    kept = dates.join(F.broadcast(clashing), "window_id", "left_anti")
    return kept.groupBy("promo_date").agg(F.count(F.lit(1)).alias("window_count"))


def day_spine(spark: SparkSession, start: str, end: str, name: str = "day") -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive."""
    return spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias(name))


def tag_days(days: DataFrame, holidays: DataFrame, promos: DataFrame, day_col: str = "day") -> DataFrame:
    """Add discount flag, holiday name and holiday flag to a table of dates.

    Holiday dates get ``(1, name, true)``, promotion dates ``(1, 'Normal Day',
    false)``, other dates ``(0, 'Normal Day', false)``.
    """
    hol = F.broadcast(holidays.select(F.col("holiday_date").alias(day_col), F.col("holiday_name").alias("_hname")))
    pro = F.broadcast(promos.select(F.col("promo_date").alias(day_col)).withColumn("_promo", F.lit(True)))
    tagged = days.join(hol, day_col, "left").join(pro, day_col, "left")
    is_hol = F.col("_hname").isNotNull()
    return (tagged
            .withColumn("discount_flag", F.when(is_hol | F.col("_promo").isNotNull(), 1).otherwise(0))
            .withColumn("holiday_name", F.coalesce(F.col("_hname"), F.lit(NORMAL_DAY)))
            .withColumn("is_holiday", is_hol)
            .drop("_hname", "_promo"))


def with_date_parts(df: DataFrame, day_col: str = "day") -> DataFrame:
    """Season, month number and name, weekday (Monday 0) and weekday name."""
    d = F.col(day_col)
    return (df.withColumn("season", season(d))
              .withColumn("month", F.month(d))
              .withColumn("month_name", month_name(d))
              .withColumn("weekday", weekday(d))
              .withColumn("weekday_name", weekday_name(d)))


def with_time_parts(df: DataFrame, ts_col: str) -> DataFrame:
    """Date, wall-clock time, month number and name, weekday and weekday name of a timestamp column."""
    ts = F.col(ts_col)
    return (df.withColumn("date", F.to_date(ts))
              .withColumn("time", F.date_format(ts, "HH:mm:ss"))
              .withColumn("month", F.month(ts))
              .withColumn("month_name", month_name(ts))
              .withColumn("weekday", weekday(ts))
              .withColumn("weekday_name", weekday_name(ts)))
