"""Daily demand forecasts per product."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sale counts half as much for every so many days that it lies back.
HALF_LIFE = 14
#: The product's mean over its whole history counts as much as so many recent days.
PRIOR_DAYS = 5


def forecast(daily: DataFrame, start: dt.date, end: dt.date, first: dt.date, last: dt.date) -> DataFrame:
    """Expected units of each product on every day from ``first`` to ``last``.

    ``daily`` holds ``product_id``, ``day`` and ``units``; only its days from
    ``start`` to ``end`` are used, and days without a sale count as 0. A
    product's level is the mean of its daily units with recent days weighing
    more, drawn towards its plain mean. The chain's weekday pattern spreads it
    over the week. Products without a sale from ``start`` to ``end`` get 0.
    """
    length = max((end - start).days + 1, 1)
    weight = lambda day: F.pow(F.lit(0.5), F.date_diff(F.lit(end), day) / F.lit(HALF_LIFE))
    all_weights = sum(0.5 ** (k / HALF_LIFE) for k in range(length))
    known = F.col("day").between(F.lit(start), F.lit(end))
    levels = daily.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(known, F.col("units") * weight(F.col("day")))), F.lit(0.0)).alias("recent"),
        F.coalesce(F.sum(F.when(known, F.col("units"))), F.lit(0)).alias("total"))
    level = (F.col("recent") + PRIOR_DAYS * F.col("total") / length) / (all_weights + PRIOR_DAYS)
    counts = Counter((start + dt.timedelta(k)).weekday() for k in range(length))
    sold = {row["weekday"]: row["units"] for row in daily.where(known).groupBy(F.weekday("day").alias("weekday")).agg(F.sum("units").alias("units")).collect()}
    mean = sum(sold.values()) / length
    factors = [sold.get(w, 0) / counts[w] / mean if counts[w] and mean else 1.0 for w in range(7)]
    factor = F.element_at(F.array(*map(F.lit, factors)), F.weekday("day") + 1)
    return (levels.select("product_id", level.alias("level"), F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
            .select("product_id", "day", (F.col("level") * factor).alias("expected_units")))


def forecast_with_check(daily: DataFrame, horizon: int = 28) -> DataFrame:
    """The next ``horizon`` days, and the last ``horizon`` days forecast from the days before them only.

    Returns ``product_id, day, expected_units, actual_units``; the actual
    units are 0 on days without a sale and NULL after the last day with one.
    """
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return daily.select("product_id", "day", F.lit(0.0).alias("expected_units"), F.lit(0).cast("long").alias("actual_units"))
    days = lambda n: last + dt.timedelta(n)
    blind = forecast(daily, first, days(-horizon), days(1 - horizon), last)
    ahead = forecast(daily, first, last, days(1), days(horizon))
    actual = daily.where(F.col("day") > F.lit(days(-horizon))).withColumnRenamed("units", "actual_units")
    return (blind.unionByName(ahead).join(actual, ["product_id", "day"], "left")
            .select("product_id", "day", "expected_units",
                    F.when(F.col("day") <= F.lit(last), F.coalesce("actual_units", F.lit(0))).cast("long").alias("actual_units")))
