"""How customers buy, and what they're likely to buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislekit.operators.sales import line_revenue
from aislekit.sources.staging import materialize


def most_frequent(amounts: DataFrame, key: str, value: str, amount: str, out: str) -> DataFrame:
    """For each ``key`` the ``value`` with the greatest ``amount``, ties to the least value.

    ``amounts`` has one row per key and value, so a hot key costs its
    distinct values and not its lines.
    """
    return amounts.groupBy(key).agg(F.min_by(F.col(value), F.struct(-F.col(amount), F.col(value))).alias(out))


def purchase_patterns(clean: DataFrame, products: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per customer: how often, how recently, how much, where and what they buy.

    ``clean`` holds accepted lines; guests (no ``customer_id``) are left out.
    ``mean_gap_days`` is the mean time between days with a purchase, NULL for
    a single day. ``holiday_share`` is the share of units bought on dates of
    ``holidays``.
    """
    dated = clean.withColumn("date", F.to_date("order_datetime"))
    newest = dated.agg(F.max("date").alias("newest"))
    own = dated.where(F.col("customer_id").isNotNull())
    on_holiday = F.broadcast(holidays.select(F.col("holiday_date").alias("date"), F.lit(True).alias("on_holiday")).distinct())
    totals = own.join(on_holiday, "date", "left").groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("order_count"), F.sum("quantity").cast("long").alias("units"),
        F.sum(line_revenue()).cast("decimal(22,2)").alias("revenue"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"), F.sum(F.when(F.col("on_holiday"), F.col("quantity")).otherwise(0)).alias("holiday_units"))
    # Units are summed per customer and product first: the category join then sees each pair once, however often it was bought.
    bought = own.groupBy("customer_id", "product_id").agg(F.sum("quantity").alias("units"))
    categories = (bought.join(products.select("product_id", "category"), "product_id")
                  .groupBy("customer_id", "category").agg(F.sum("units").alias("units")))
    visits = own.groupBy("customer_id", "store_id").agg(F.count_distinct("order_id").alias("orders"))
    return (totals.join(most_frequent(categories, "customer_id", "category", "units", "top_category"), "customer_id")
            .join(most_frequent(visits, "customer_id", "store_id", "orders", "home_store_id"), "customer_id")
            .crossJoin(F.broadcast(newest))
            .select("customer_id", "order_count", "units", "revenue", "first_date", "last_date",
                    F.date_diff("newest", "last_date").alias("days_since_last"),
                    F.when(F.col("days") > 1, F.date_diff("last_date", "first_date") / (F.col("days") - 1)).alias("mean_gap_days"),
                    (F.col("holiday_units") / F.col("units")).alias("holiday_share"), "top_category", "home_store_id"))


def bought_together(baskets: DataFrame) -> DataFrame:
    """``product_id``, ``other_id`` and ``together``: how many receipts hold both products.

    ``baskets`` has each receipt's products once. Receipts meet themselves on
    ``order_id``, so the work follows the receipts' length and not the square
    of the catalog, and both sides come from one shuffle. Each pair is counted
    once, then turned around.
    """
    right = baskets.select("order_id", F.col("product_id").alias("other_id"))
    pairs = (baskets.join(right, "order_id").where(F.col("product_id") < F.col("other_id"))
             .groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("together")))
    pairs = materialize(pairs)
    return pairs.unionByName(pairs.select(F.col("other_id").alias("product_id"), F.col("product_id").alias("other_id"), "together"))


def last_receipt_items(clean: DataFrame) -> DataFrame:
    """``customer_id`` and ``product_id``: what each customer bought on their latest receipt (ties to the greater ``order_id``)."""
    own = clean.where(F.col("customer_id").isNotNull())
    last = own.groupBy("customer_id").agg(F.max(F.struct("order_datetime", "order_id"))["order_id"].alias("order_id"))
    return own.join(last, ["customer_id", "order_id"], "left_semi").select("customer_id", "product_id").distinct()


def likely_partners(items: DataFrame, pairs: DataFrame, known: DataFrame, count: int) -> DataFrame:
    """``customer_id`` and ``other_id``: products new to the customer, among them surely the ``count`` with the highest score.

    A best seller has most of the catalog as partners, nearly all of them far
    from the best, so they are left out before customers meet them. Of an
    item's first ``count`` + ``known`` partners at least ``count`` are new to
    the customer. The weakest of them sets a floor that the score of every
    product worth suggesting reaches, and one of the ``size`` items must give
    it a ``size``-th of that floor, the ``cutoff``. To find those partners by
    key, they are dealt into levels by the binary digits of ``together``.
    What the found partners score at least then raises the floor, and who
    can't reach it with less than the cutoff from each other item drops out.
    """
    pairs = pairs.withColumn("level", F.length(F.bin("together")))
    down = Window.partitionBy("product_id").orderBy(F.desc("level"))
    levels = (pairs.groupBy("product_id", "level").agg(F.count(F.lit(1)).alias("partners"), F.min("together").alias("least"), F.max("together").alias("most"))
              .withColumn("partners", F.sum("partners").over(down)))
    customer = Window.partitionBy("customer_id")
    floor = F.max(F.when(F.col("partners") >= F.col("known") + count, F.col("least"))).over(customer)
    wanted = (items.withColumn("size", F.count(F.lit(1)).over(customer))
              .join(known.groupBy("customer_id").agg(F.count(F.lit(1)).alias("known")), "customer_id")
              .join(levels, "product_id")
              .withColumn("cutoff", F.coalesce(F.ceil(floor / F.col("size")), F.lit(1)))
              .where(F.col("most") >= F.col("cutoff")).select("customer_id", "product_id", "level", "size", "cutoff"))
    met = (wanted.join(pairs, ["product_id", "level"]).where(F.col("together") >= F.col("cutoff"))
           .select("customer_id", "other_id", "together", "size", "cutoff"))
    # Known products come along as rows without ``together``, so that one shuffle by customer serves all steps below.
    found = (met.unionByName(known.withColumnRenamed("product_id", "other_id"), allowMissingColumns=True).repartition("customer_id")
             .groupBy("customer_id", "other_id").agg(
                 F.sum("together").alias("least"), (F.sum("together") + (F.max("size") - F.count("together")) * (F.max("cutoff") - 1)).alias("most"),
                 F.bool_or(F.col("together").isNull()).alias("known"))
             .where(~F.col("known")))
    ranked = found.withColumn("rank", F.row_number().over(customer.orderBy(F.desc("least"))))
    reached = F.coalesce(F.max(F.when(F.col("rank") == count, F.col("least"))).over(customer), F.lit(0))
    return ranked.withColumn("floor", reached).where(F.col("most") >= F.col("floor")).select("customer_id", "other_id")


def suggest_products(clean: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` products that sell best together with each customer's last receipt, among those new to them.

    A product's ``score`` is the number of receipts that it shares with each
    item of the last receipt, summed; ties go to the smaller ``product_id``.
    Only products that can be among the best are scored
    (:func:`likely_partners`), which loses none of them.
    """
    items = materialize(last_receipt_items(clean))
    # Dealt by receipt before copies are dropped, so that both sides of the receipts' self-join read this one shuffle.
    pairs = materialize(bought_together(clean.select("order_id", "product_id").repartition("order_id").distinct()))
    known = materialize(clean.select("customer_id", "product_id").where(F.col("customer_id").isNotNull()).distinct())
    scores = (likely_partners(items, pairs, known, count).join(items, "customer_id").join(pairs, ["product_id", "other_id"])
              .groupBy("customer_id", F.col("other_id").alias("product_id")).agg(F.sum("together").alias("score")))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return (scores.withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= count).select("customer_id", "rank", "product_id", "score"))
