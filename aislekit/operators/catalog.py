"""Master data: shelf lives, codes, handles, vendor prices, staffing, numbering, assortments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislekit.functions.hashing import unit_draw
from aislekit.functions.text import abbreviation, shelf_life_days
from aislekit.operators.windows import number_rows, number_within, ordinal_within, quantile_buckets
from aislekit.sources.staging import literal_table

# Domain of generated contact handles.
HANDLE_DOMAIN = "mail.example"
# Expected customer age bands: (lowest age, highest age, weight).
AGE_BANDS = [(18, 22, 0.22), (23, 30, 0.20), (31, 40, 0.14), (41, 50, 0.16), (51, 60, 0.12), (61, 70, 0.14)]
# Positions removed per subcategory when trimming an assortment, by store size (inclusive ranges).
TRIM_BY_SIZE = {"Large": (1, 2), "Medium": (3, 4), "Small": (4, 5)}
# Staff planned per role, relative to a Large store's headcount.
STAFF_REDUCTION = {"Large": 0, "Medium": 1, "Small": 2}


def with_shelf_life_days(products: DataFrame) -> DataFrame:
    return products.select("product_id", "shelf_life", shelf_life_days(F.col("shelf_life")).alias("shelf_life_days"))


def subcategory_codes(products: DataFrame) -> DataFrame:
    """Unique short code per subcategory: abbreviation, then 2, 3, ... on collisions.

    Subcategories are a small, bounded set; the numbering window is
    partitioned by abbreviation.
    """
    subs = products.select("subcategory").where(F.col("subcategory").isNotNull()).distinct()
    abbr = subs.withColumn("abbreviation", abbreviation(F.col("subcategory")))
    w = Window.partitionBy("abbreviation").orderBy("subcategory")
    n = F.row_number().over(w)
    return abbr.withColumn("code", F.when(n == 1, F.col("abbreviation"))
                           .otherwise(F.concat(F.col("abbreviation"), n.cast("string")))) \
               .select("subcategory", "abbreviation", "code")


def contact_handles(customers: DataFrame, domain: str = HANDLE_DOMAIN) -> DataFrame:
    """Unique handle from the lowercased name without white space and the phone digits.

    Equal candidates are numbered in customer-id order with a skew-safe
    ordinal (a common name without a phone may be a very large group).
    """
    candidate = F.concat(F.regexp_replace(F.lower("name"), r"\s+", ""),
                         F.coalesce(F.regexp_replace("phone_number", "[^0-9]", ""), F.lit("")))
    c = customers.select("customer_id", candidate.alias("candidate"))
    bucket = quantile_buckets(c, "customer_id")
    numbered = ordinal_within(c, ["candidate"], ["customer_id"], bucket, "n")
    suffix = F.when(F.col("n") == 1, F.lit("")).otherwise(F.concat(F.lit("_"), (F.col("n") - 1).cast("string")))
    return numbered.select("customer_id", F.concat("candidate", suffix, F.lit("@" + domain)).alias("handle"))


def vendor_price_list(offers: DataFrame, products: DataFrame) -> DataFrame:
    """Each offer against each product of its subcategory: cost less the rebate.

    The offer list is a fixed-size table (one row per vendor and
    subcategory), broadcast into the product scan.
    """
    o = offers.select("offer_id", "vendor_code", "vendor_name", "delivery_fee", "subcategory", "rebate")
    p = products.select("product_id", "subcategory", "cost_price")
    return p.join(F.broadcast(o), "subcategory").select(
        "offer_id", "product_id", "vendor_code", "vendor_name", "delivery_fee",
        (F.col("cost_price") - F.col("rebate")).cast("decimal(11,2)").alias("per_item_cost"))


def staffing_plan(stores: DataFrame, roles: DataFrame, employees: DataFrame) -> DataFrame:
    """Planned headcount and hourly cost per store and role, beside actual staff."""
    reduction = F.create_map(*[x for k, v in STAFF_REDUCTION.items() for x in (F.lit(k), F.lit(v))])
    s = stores.select("store_id", "store_size").where(F.col("store_size").isin(*STAFF_REDUCTION))
    plan = s.crossJoin(F.broadcast(roles.select("department", "role", "headcount", "hourly_rate")))
    planned = F.greatest(F.col("headcount") - F.element_at(reduction, F.col("store_size")), F.lit(1)).cast("int")
    actual = employees.groupBy("store_id", "department", "role").agg(F.count(F.lit(1)).alias("actual"))
    return (plan.withColumn("planned", planned)
            .join(actual, ["store_id", "department", "role"], "left")
            .select("store_id", "department", "role", "planned",
                    (F.col("planned") * F.col("hourly_rate")).cast("decimal(20,2)").alias("hourly_cost"),
                    F.coalesce(F.col("actual"), F.lit(0)).cast("long").alias("actual")))


def store_product_numbers(products: DataFrame) -> DataFrame:
    """Consecutive number of each product within its store and a ``store-0007`` code."""
    p = products.select("product_id", "store_id")
    numbered = ordinal_within(p, ["store_id"], ["product_id"], quantile_buckets(p, "product_id"), "seq")
    code = F.when(F.col("store_id").isNotNull(),
                  F.format_string("%d-%04d", F.col("store_id"), F.col("seq")))
    return numbered.select("product_id", "store_id", "seq", code.alias("product_code"))


def age_band_profile(customers: DataFrame, bands=AGE_BANDS) -> DataFrame:
    """Observed age shares beside band weights spread evenly over each band's ages."""
    spark = customers.sparkSession
    rows = []
    for lo, hi, weight in bands:
        for age in range(lo, hi + 1):
            rows.append((age, f"{lo}-{hi}", weight / (hi - lo + 1)))
    total_w = sum(r[2] for r in rows)
    spine = literal_table(spark, [(a, b, w / total_w) for a, b, w in rows],
                                  "age INT, band STRING, expected_share DOUBLE")
    lo_age, hi_age = bands[0][0], bands[-1][1]
    counts = (customers.where(F.col("age").between(lo_age, hi_age))
              .groupBy("age").agg(F.count(F.lit(1)).alias("customer_count")))
    total = counts.agg(F.sum("customer_count").alias("_total"))
    return (F.broadcast(spine).join(counts, "age", "left").crossJoin(F.broadcast(total))
            .select("age", "band", "expected_share",
                    F.coalesce(F.col("customer_count"), F.lit(0)).cast("long").alias("customer_count"),
                    F.coalesce(F.col("customer_count") / F.col("_total"), F.lit(0.0)).alias("observed_share")))


def master_catalog(products: DataFrame) -> DataFrame:
    """Distinct catalog entries with their position within the subcategory (by name)."""
    cat = products.select("category", "subcategory", "product_name").where(
        F.col("product_name").isNotNull()).distinct()
    w = Window.partitionBy("category", "subcategory").orderBy("product_name")
    return (cat.withColumn("ordinal", F.row_number().over(w))
            .withColumn("subcategory_size", F.count(F.lit(1)).over(Window.partitionBy("category", "subcategory"))))


def assortment_trim(stores: DataFrame, catalog: DataFrame, seed: int = 42) -> DataFrame:
    """Per store and subcategory keep the first ``max(0, n - trim)`` catalog products.

    ``trim`` is drawn repeatably per store and subcategory from the size's
    range (Large 1-2, Medium 3-4, Small 4-5). Stores are a small fixed table
    broadcast against the catalog.
    """
    s = stores.select("store_id", "store_size").where(F.col("store_size").isin(*TRIM_BY_SIZE))
    lo = F.create_map(*[x for k, (a, _) in TRIM_BY_SIZE.items() for x in (F.lit(k), F.lit(a))])
    hi = F.create_map(*[x for k, (_, b) in TRIM_BY_SIZE.items() for x in (F.lit(k), F.lit(b))])
    span = F.element_at(hi, F.col("store_size")) - F.element_at(lo, F.col("store_size")) + 1
    trim = (F.element_at(lo, F.col("store_size"))
            + F.floor(unit_draw(seed, "trim", F.col("store_id"), F.col("subcategory")) * span)).cast("int")
    x = catalog.crossJoin(F.broadcast(s)).withColumn("trim", trim)
    keep = F.greatest(F.col("subcategory_size") - F.col("trim"), F.lit(0))
    return (x.where(F.col("ordinal") <= keep)
            .select("store_id", "store_size", "category", "subcategory", "product_name", "ordinal",
                    "subcategory_size", "trim"))


def variant_multipliers(products: DataFrame) -> DataFrame:
    """Cost multiplier of each variant against the typical cost in its subcategory.

    The multiplier is the median cost of the variant's products over the
    median cost of all products of the subcategory, rounded to 2 places (at
    least 0.01). The plain version counts as the variant ``N/A``. Variants
    without any known cost get 1.
    """
    p = products.select("subcategory", F.coalesce("variant", F.lit("N/A")).alias("variant"), F.col("cost_price").cast("double").alias("c"))
    typical = p.groupBy("subcategory").agg(F.percentile("c", F.lit(0.5)).alias("typical"))
    ratio = F.when(F.col("typical") > 0, F.col("m") / F.col("typical"))
    return (p.groupBy("subcategory", "variant").agg(F.percentile("c", F.lit(0.5)).alias("m")).join(typical, "subcategory")
            .select("subcategory", "variant", F.greatest(F.round(F.coalesce(ratio, F.lit(1.0)), 2), F.lit(0.01)).cast("decimal(10,2)").alias("multiplier")))


def expand_variants(products: DataFrame, multipliers: DataFrame) -> DataFrame:
    """Every product of a store in all variants of its subcategory, costed and numbered per store.

    A product's base cost is the mean of its known costs, each divided by the
    multiplier of the variant it was priced for.
    """
    own = products.withColumn("variant", F.coalesce("variant", F.lit("N/A"))).join(multipliers, ["subcategory", "variant"])
    base = (own.groupBy("store_id", "category", "subcategory", "product_name")
            .agg(F.avg(F.col("cost_price").cast("double") / F.col("multiplier").cast("double")).alias("base_cost")))
    expanded = base.join(multipliers, "subcategory").select(
        "store_id", "category", "subcategory", "product_name", "variant", "multiplier",
        F.round(F.col("base_cost") * F.col("multiplier").cast("double"), 2).cast("decimal(10,2)").alias("cost_price"))
    numbered = ordinal_within(expanded, ["store_id"], ["product_name", "variant", "subcategory", "category"],
                              F.coalesce(F.ascii("product_name"), F.lit(-1)), "store_seq")
    return numbered.withColumn(
        "variant_product_id", F.format_string("%d-%05d", F.col("store_id"), F.col("store_seq")))


def flatten_lookup(stores: DataFrame) -> DataFrame:
    """Region -> stores nested lookup, flattened back to rows that keep list position.

    The nested form (one row per region holding its stores ordered by id) is
    how the chain's lookup is kept; ``posexplode`` turns it back into rows.
    """
    nested = stores.groupBy("region").agg(
        F.array_sort(F.collect_list(F.struct("store_id", "neighbourhood"))).alias("stores"))
    w = Window.orderBy(F.col("region").asc_nulls_last())
    ranked = nested.withColumn("region_position", F.row_number().over(w) - 1)
    return ranked.select("region", "region_position", F.posexplode("stores").alias("store_position", "s")) \
                 .select("region", "region_position", "store_position", "s.store_id", "s.neighbourhood")


def assign_ids(df: DataFrame, prefix: str, order: list[str], partition: list[str] | None = None,
               width: int = 0, out: str = "assigned_id") -> DataFrame:
    """Consecutive prefixed ids in ``order``: global, or restarting per ``partition``.

    ``order`` may hold columns of any type, text too, and should tell all
    rows apart. ``width`` pads the number with zeros (wider numbers are not cut).
    """
    numbered = number_within(df, partition, order, "_n") if partition else number_rows(df, order, "_n")
    number = F.col("_n").cast("string")
    padded = F.when(F.length(number) < width, F.lpad(number, width, "0")).otherwise(number) if width else number
    return numbered.withColumn(out, F.concat(F.lit(prefix), padded)).drop("_n")


def store_dimension(stores: DataFrame) -> DataFrame:
    """The store table for export: readable codes by region and neighbourhood, without the popularity ``category``.

    Popularity is an input to demand scores, not an attribute of the store.
    """
    coded = assign_ids(stores.drop("category"), "STR_", ["region", "neighbourhood", "store_id"], width=2, out="store_code")
    return coded.select("store_code", *[c for c in stores.columns if c != "category"])


def number_lines(clean: DataFrame) -> DataFrame:
    """Readable ids for till lines and receipts, both counted over the whole chain in the order of time."""
    lines = assign_ids(clean.select("line_order_id", "order_id", "order_datetime"), "LINE_ID_", ["order_datetime", "line_order_id"], out="line_code")
    receipts = clean.groupBy("order_id").agg(F.min("order_datetime").alias("first"))
    receipts = assign_ids(receipts, "ORDR_", ["first", "order_id"], out="order_code").select("order_id", "order_code")
    return lines.join(receipts, "order_id").select("line_order_id", "order_id", "line_code", "order_code")


def catalog_lookup(products: DataFrame) -> DataFrame:
    """Categories, their subcategories and their products as rows with list positions from 1, in binary text order."""
    entries = products.groupBy("category", "subcategory", "product_name").agg(F.count_distinct("store_id").alias("store_count"))
    entries = number_within(entries, ["category", "subcategory"], ["product_name"], "product_pos")
    # Categories and subcategories are few: their lists are numbered on their own and looked up.
    subcategories = products.select("category", "subcategory").distinct().select(
        F.col("category").alias("_c"), F.col("subcategory").alias("_s"),
        F.dense_rank().over(Window.orderBy("category")).alias("category_pos"),
        F.row_number().over(Window.partitionBy("category").orderBy("subcategory")).alias("subcategory_pos"))
    here = [F.col("category").eqNullSafe(F.col("_c")), F.col("subcategory").eqNullSafe(F.col("_s"))]
    return entries.join(F.broadcast(subcategories), here).select(
        "category", "subcategory", "product_name", "category_pos", "subcategory_pos", F.col("product_pos").cast("int").alias("product_pos"), "store_count")


def flatten_nested(df: DataFrame, keys: list[str], array_col: str, position: str = "position") -> DataFrame:
    """One row per element of a nested list column, keeping the element's 0-based position.

    Struct elements are spread into columns; map columns can be passed through
    ``map_entries`` first. Work is per row (``posexplode``), with no shuffle.
    """
    exploded = df.select(*keys, F.posexplode(array_col).alias(position, "_item"))
    item_type = exploded.schema["_item"].dataType
    if hasattr(item_type, "fieldNames"):
        return exploded.select(*keys, position, "_item.*")
    return exploded.withColumnRenamed("_item", "value")
