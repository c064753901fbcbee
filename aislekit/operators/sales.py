"""Sales, basket and customer analytics over accepted till lines.

Measures follow the chain's reports: ``price_sum`` adds unit prices (what
older sales reports call revenue), ``revenue`` adds quantity x unit price,
``line_count`` counts lines and ``order_count`` counts distinct receipts. Every report
aggregates first (partial aggregation map-side) and only then joins small
spines or dimension rows, so skewed stores or products cost no more than
their share of the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislekit.functions.dates import MONTH_NAMES, WEEKDAY_NAMES
from aislekit.sources.staging import literal_table, materialize


def line_revenue() -> Column:
    return F.col("quantity") * F.col("final_price")


def standard_measures() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("line_count"),
        F.sum("final_price").cast("decimal(20,2)").alias("price_sum"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(line_revenue()).cast("decimal(22,2)").alias("revenue"),
        F.count_distinct("order_id").alias("order_count"),
    ]


def linear_trend(daily: DataFrame, date_col: str, ys: dict[str, tuple[str, str]]) -> DataFrame:
    """Least-squares line of each ``y`` on the 0-based position of the date.

    ``daily`` has one row per date (calendar-sized), so numbering the dates
    with an unpartitioned window and a one-row aggregate broadcast back are
    both small. ``ys`` maps a y column to its (slope, intercept) output names.
    A single date gives slope 0 and intercept equal to its value.
    """
    numbered = materialize(daily.withColumn("x", (F.row_number().over(Window.orderBy(date_col)) - 1).cast("int")))
    aggs = []
    for y, (slope, intercept) in ys.items():
        yd = F.col(y).cast("double")
        xd = F.col("x").cast("double")
        aggs += [F.coalesce(F.regr_slope(yd, xd), F.lit(0.0)).alias(slope),
                 F.coalesce(F.regr_intercept(yd, xd), F.avg(yd)).alias(intercept)]
    fit = numbered.agg(*aggs)
    return numbered.crossJoin(F.broadcast(fit))


def daily_line_trend(clean: DataFrame) -> DataFrame:
    daily = clean.groupBy(F.to_date("order_datetime").alias("order_date")).agg(
        F.count(F.lit(1)).alias("line_count"))
    t = linear_trend(daily, "order_date", {"line_count": ("slope", "intercept")})
    return t.select("order_date", "x", "line_count", "slope", "intercept",
                    (F.col("intercept") + F.col("slope") * F.col("x")).alias("fitted"))


def daily_revenue_trend(clean: DataFrame) -> DataFrame:
    daily = clean.groupBy(F.to_date("order_datetime").alias("order_date")).agg(
        F.coalesce(F.sum("final_price"), F.lit(0)).cast("double").alias("price_sum"),
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast("double").alias("revenue"))
    t = linear_trend(daily, "order_date", {"price_sum": ("price_slope", "price_intercept"),
                                           "revenue": ("revenue_slope", "revenue_intercept")})
    return t.select("order_date", "x", "price_sum", "revenue", "price_slope", "price_intercept",
                    "revenue_slope", "revenue_intercept")


def basket_totals(clean: DataFrame) -> DataFrame:
    """Per receipt: date of its first line, lines, units, unit-price sum and revenue."""
    return clean.groupBy("order_id").agg(
        F.to_date(F.min("order_datetime")).alias("order_date"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("final_price").cast("decimal(20,2)").alias("price_sum"),
        F.sum(line_revenue()).cast("decimal(22,2)").alias("revenue"))


def baskets_by_day_type(baskets: DataFrame, holidays: DataFrame) -> DataFrame:
    """Basket size on holiday dates against other dates.

    The median is Spark's exact percentile, which keeps one counter per
    distinct value (basket units are small integers) and combines map-side.
    """
    hol = F.broadcast(holidays.select(F.col("holiday_date").alias("order_date")).withColumn("_h", F.lit(True)))
    flagged = baskets.join(hol, "order_date", "left").withColumn("is_holiday", F.col("_h").isNotNull())
    return flagged.groupBy("is_holiday").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.avg("units").alias("mean_units"),
        F.percentile(F.col("units").cast("double"), F.lit(0.5)).alias("median_units"),
        F.avg(F.col("price_sum").cast("double")).alias("mean_price_sum"))


def _spine(spark, names, key):
    return literal_table(spark, [(i + (1 if key == "month" else 0), n) for i, n in enumerate(names)],
                                 f"{key} INT, {key}_name STRING")


def sales_by_month(clean: DataFrame) -> DataFrame:
    agg = clean.groupBy(F.month("order_datetime").alias("month")).agg(*standard_measures())
    spine = F.broadcast(_spine(clean.sparkSession, MONTH_NAMES, "month"))
    return spine.join(agg, "month", "left").select(
        "month", "month_name", "line_count", "price_sum", "units", "revenue", "order_count")


def sales_by_weekday(clean: DataFrame) -> DataFrame:
    agg = clean.groupBy(F.weekday("order_datetime").alias("weekday")).agg(*standard_measures())
    spine = F.broadcast(_spine(clean.sparkSession, WEEKDAY_NAMES, "weekday"))
    return spine.join(agg, "weekday", "left").select(
        "weekday", "weekday_name", "line_count", "price_sum", "units", "revenue", "order_count")


def store_kpis(clean: DataFrame) -> DataFrame:
    """Per-store measures ranked by unit-price sum (ties by store id, NULL last).

    The ranking window runs over one row per store, after aggregation.
    """
    agg = clean.groupBy("store_id").agg(*standard_measures())
    w = Window.orderBy(F.col("price_sum").desc_nulls_last(), F.col("store_id").asc())
    return agg.withColumn("price_rank", F.row_number().over(w).cast("int")).select(
        "store_id", "line_count", "price_sum", "units", "revenue", "order_count", "price_rank")


def top_customers(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best customers by units, unit-price sum and line count.

    Each measure is a distributed top-k (``orderBy().limit()`` keeps k rows
    per partition before merging), never a global sort of all customers.
    """
    per = materialize(clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.sum("quantity").cast("double").alias("units"),
        F.coalesce(F.sum("final_price"), F.lit(0)).cast("double").alias("price_sum"),
        F.count(F.lit(1)).cast("double").alias("line_count")))
    parts = []
    for measure in ("units", "price_sum", "line_count"):
        top = per.select("customer_id", F.col(measure).alias("value")) \
                 .orderBy(F.col("value").desc(), F.col("customer_id").asc()).limit(k)
        w = Window.orderBy(F.col("value").desc(), F.col("customer_id").asc())
        parts.append(top.select(F.lit(measure).alias("measure"),
                                F.row_number().over(w).cast("int").alias("rank"), "customer_id", "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def category_store_sales(clean: DataFrame) -> DataFrame:
    """Store x category sales with store subtotals and a grand total (one rollup); lines carry their ``category``."""
    r = clean.rollup("store_id", "category").agg(
        F.grouping_id().alias("_g"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum("final_price").cast("decimal(20,2)").alias("price_sum"),
        F.sum(line_revenue()).cast("decimal(22,2)").alias("revenue"),
        F.count(F.lit(1)).alias("line_count"))
    level = F.when(F.col("_g") == 0, "store_category").when(F.col("_g") == 1, "store").otherwise("all")
    return r.select(level.alias("level"), "store_id", "category", "units", "price_sum", "revenue", "line_count")


def approx_store_day_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per store and day, with exact line counts."""
    return clean.groupBy("store_id", F.to_date("order_datetime").alias("order_date")).agg(
        F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"),
        F.count(F.lit(1)).alias("exact_lines"))


def approx_basket_quantiles(baskets: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Deciles of basket units from a mergeable quantile sketch (rank error about 1/accuracy)."""
    probs = [round(0.1 * i, 1) for i in range(1, 10)]
    q = baskets.agg(F.percentile_approx("units", probs, accuracy).alias("q"),
                    F.count(F.lit(1)).alias("basket_count"))
    return q.select(F.posexplode("q").alias("i", "approx_units"), "basket_count").select(
        F.round((F.col("i") + 1) / 10.0, 1).alias("p"), F.col("approx_units").cast("long"), "basket_count")


def customer_segments(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Receipt-count segment of each buying customer beside the stated one."""
    counts = clean.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"))
    seg = (F.when(F.col("order_count") == 1, "One Time Customer")
            .when(F.col("order_count") <= 11, "Non-Recurring")
            .otherwise("Recurring"))
    stated = customers.select("customer_id", F.col("recurring").alias("stated_segment"))
    return (counts.withColumn("segment", seg).join(stated, "customer_id", "left")
            .withColumn("agrees", F.coalesce(F.col("segment") == F.col("stated_segment"), F.lit(False)))
            .select("customer_id", "order_count", "segment", "stated_segment", "agrees"))


def active_customers(customers: DataFrame, clean: DataFrame) -> DataFrame:
    """Customers with at least one accepted line (a semi join; each customer once)."""
    buyers = clean.select("customer_id").where(F.col("customer_id").isNotNull())
    return customers.join(buyers, "customer_id", "left_semi")


def basket_item_sets(clean: DataFrame, item_col: str = "subcategory") -> DataFrame:
    """Per receipt, the distinct items (subcategories) bought; lines carry the item."""
    return (clean.where(F.col(item_col).isNotNull())
            .groupBy("order_id").agg(F.array_sort(F.collect_set(item_col)).alias("items")))


def basket_rules(baskets: DataFrame, min_support: float = 0.02, min_confidence: float = 0.3) -> DataFrame:
    """Association rules between subcategories with MLlib's parallel FP-growth."""
    from pyspark.ml.fpm import FPGrowth

    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules
    return rules.select(F.array_sort("antecedent").alias("antecedent"),
                        F.col("consequent")[0].alias("consequent"),
                        F.col("support").cast("double"), F.col("confidence").cast("double"),
                        F.col("lift").cast("double"))
