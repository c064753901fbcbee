"""Weighted sampling: hierarchy shares, per-request weighted picks, k picks per group.

Random choices use hash draws keyed by the row (seed, ids), so results are
the same on every run and partitioning, and no group is ever pulled into a
single task or the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislekit.functions.hashing import unit_draw

# Skew powers applied to units sold at each level of the product hierarchy.
LEVEL_SKEWS = {"subcategory": 1.5, "product": 4.5, "variant": 3.5}
MAX_COPIES = 3
PICKS = 5
SEED = 42


def product_units(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Units sold per product (products without sales left out), with hierarchy columns."""
    units = clean.groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units"))
    p = products.select("product_id", "store_id", "category", "subcategory", "product_name",
                        F.coalesce(F.col("variant"), F.lit("N/A")).alias("variant"))
    return units.join(p, "product_id")


def hierarchy_shares(units: DataFrame, skews: dict[str, float] = LEVEL_SKEWS) -> DataFrame:
    """Share of each child within its parent per store and level, from units raised to skew powers."""
    sep = F.lit(" / ")
    levels = {
        "subcategory": (F.col("category"), F.col("subcategory")),
        "product": (F.concat(F.col("category"), sep, F.col("subcategory")), F.col("product_name")),
        "variant": (F.concat(F.col("category"), sep, F.col("subcategory"), sep, F.col("product_name")),
                    F.col("variant")),
    }
    parts = []
    for level, (parent, child) in levels.items():
        g = (units.groupBy("store_id", parent.alias("parent"), child.alias("child"))
             .agg(F.sum("units").cast("long").alias("units"))
             .withColumn("weight", F.pow(F.col("units").cast("double"), F.lit(skews[level]))))
        total = F.sum("weight").over(Window.partitionBy("store_id", "parent"))
        parts.append(g.select(F.lit(level).alias("level"), "store_id", "parent", "child", "units",
                              (F.col("weight") / total).alias("share")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def item_probabilities(units: DataFrame, skews: dict[str, float] = LEVEL_SKEWS) -> DataFrame:
    """Probability of each product row within its store and category: product of its three shares."""
    shares = hierarchy_shares(units, skews)
    sep = F.lit(" / ")

    def level(name):
        return shares.where(F.col("level") == name).select(
            "store_id", "parent", "child", F.col("share").alias(f"{name}_share"))

    u = units.withColumn("p1", F.col("category")) \
             .withColumn("p2", F.concat(F.col("category"), sep, F.col("subcategory"))) \
             .withColumn("p3", F.concat(F.col("category"), sep, F.col("subcategory"), sep, F.col("product_name")))
    s1 = level("subcategory").withColumnRenamed("parent", "p1").withColumnRenamed("child", "subcategory")
    s2 = level("product").withColumnRenamed("parent", "p2").withColumnRenamed("child", "product_name")
    s3 = level("variant").withColumnRenamed("parent", "p3").withColumnRenamed("child", "variant")
    x = (u.join(s1, ["store_id", "p1", "subcategory"]).join(s2, ["store_id", "p2", "product_name"])
         .join(s3, ["store_id", "p3", "variant"]))
    return x.select("store_id", "category", "product_id",
                    (F.col("subcategory_share") * F.col("product_share") * F.col("variant_share")).alias("prob"))


def weighted_pick(requests: DataFrame, probs: DataFrame, seed: int = SEED, buckets: int = 256) -> DataFrame:
    """One product per request ``(request_id, store_id, category)``, chosen with its probability.

    Each group's items own consecutive ranges of [0, 1); a request's hash
    draw falls in exactly one. To avoid pairing every request with every
    item of its group, ranges are exploded over ``buckets`` equal slices of
    [0, 1) and requests join on (store, category, slice) before the range
    test, so each request meets only the one or two items in its slice.
    """
    order = Window.partitionBy("store_id", "category").orderBy("product_id")
    w = order.rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("prob").over(Window.partitionBy("store_id", "category"))
    ranged = (probs.withColumn("hi", F.sum("prob").over(w) / total)
              .withColumn("lo", F.coalesce(F.lag("hi").over(order), F.lit(0.0))))
    first = F.floor(F.col("lo") * buckets).cast("int")
    last = F.least(F.floor(F.col("hi") * buckets), F.lit(buckets - 1)).cast("int")
    sliced = ranged.select("store_id", "category", "product_id", "lo", "hi",
                           F.explode(F.sequence(first, last)).alias("slice"))
    r = requests.withColumn("u", unit_draw(seed, "pick", F.col("request_id"))) \
                .withColumn("slice", F.least(F.floor(F.col("u") * buckets), F.lit(buckets - 1)).cast("int"))
    hit = r.join(sliced, ["store_id", "category", "slice"]) \
           .where((F.col("u") >= F.col("lo")) & ((F.col("u") < F.col("hi")) | (F.col("hi") >= 1.0)))
    picked = hit.groupBy("request_id").agg(F.min_by("product_id", "lo").alias("picked_product_id"))
    return requests.join(picked, "request_id", "left")


def weighted_sample(weights: DataFrame, group: str = "store_id", item: str = "product_id",
                    weight: str = "weight", k: int = PICKS, max_copies: int = MAX_COPIES,
                    seed: int = SEED) -> DataFrame:
    """``k`` weighted picks per group without replacement, then repeats up to ``max_copies`` each.

    Efraimidis-Spirakis keys: copy ``c`` of an item gets ``-ln(u_c) / w``.
    Ordering a group's copies by (copy number, key) takes every item once,
    in weighted-without-replacement order, before any item repeats; picks
    are the first ``min(k, copies * m)``. Groups are bounded by the catalog.
    """
    items = weights.where(F.col(weight) > 0)
    copies = items.select(group, item, weight, F.explode(F.sequence(F.lit(1), F.lit(max_copies))).alias("copy"))
    key = -F.log(unit_draw(seed, "sample", F.col(group), F.col(item), F.col("copy"))) / F.col(weight)
    w = Window.partitionBy(group).orderBy(F.col("copy"), key, F.col(item))
    ranked = copies.withColumn("pick", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("pick") <= k).select(group, "pick", item)
