"""Perishable-stock ledger: receipts, purges and sales in expiry order.

Each day a product is touched runs three steps: receive the day's batches;
on a due day, discard units still held in batches that expired strictly
before the day; then sell the day's demand from the batch expiring first.
Unmet demand is lost (``short``), and expired stock keeps selling until a
purge removes it.

A product's shelf life is fixed, so expiry order equals receipt order. Number
the product's units in receipt order and its whole state is one integer
``P``, the units gone so far (sold or discarded). With ``R`` the units
received so far and ``E`` the units in batches purged so far, a day runs::

    A = max(P, E); expired = A - P; sold = min(demand, R - A); P' = A + sold

So the ledger is built as:

1. pre-aggregate lines to product-days (a hot product costs days, not lines);
2. give each batch its purge day (first due day after its expiry) through a
   calendar-sized lookup, never a product x date cross product;
3. fold each product's days in date order with ``aggregate`` over a sorted
   array (one product's days are calendar-bounded);
4. answer per-batch questions (allocation, expiry, remaining stock) as
   overlaps of unit ranges joined on ``product_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislekit.functions.hashing import unit_draw
from aislekit.operators.windows import running_total
from aislekit.sources.staging import literal_table, materialize

LEDGER_COLUMNS = ["product_id", "day", "received", "expired", "demand", "sold", "short", "on_hand"]


def purge_days(batches: DataFrame, due: DataFrame) -> DataFrame:
    """``expiry_date -> purge_day``: the first due day strictly after each expiry date.

    Both sides are calendar-sized (distinct dates), so the inequality join
    between them is small and its result is broadcast back into the batches.
    Expiries after the last due day have no purge day.
    """
    expiries = batches.select("expiry_date").distinct()
    d = F.broadcast(due.select(F.col("due_date").alias("purge_day")))
    return (expiries.join(d, F.col("purge_day") > F.col("expiry_date"))
            .groupBy("expiry_date").agg(F.min("purge_day").alias("purge_day")))


def batch_ranges(batches: DataFrame, due: DataFrame) -> DataFrame:
    """Batches with their unit range ``(unit_lo, unit_hi]`` in receipt order and purge day.

    The window runs per product over its batches, which are bounded by the
    number of restock dates, not by sales volume.
    """
    w = Window.partitionBy("product_id").orderBy("restock_date").rowsBetween(Window.unboundedPreceding, 0)
    ranged = (batches.withColumn("unit_hi", F.sum("quantity").over(w).cast("long"))
              .withColumn("unit_lo", F.col("unit_hi") - F.col("quantity")))
    return ranged.join(F.broadcast(purge_days(batches, due)), "expiry_date", "left")


def daily_demand(clean: DataFrame) -> DataFrame:
    """Demand per product and day from accepted lines (map-side partial aggregation)."""
    return clean.groupBy("product_id", F.to_date("order_datetime").alias("day")).agg(
        F.sum("quantity").cast("long").alias("d"))


def line_demand(clean: DataFrame) -> DataFrame:
    """``product_id, day, d`` per accepted line, for :func:`product_days` to aggregate."""
    return clean.select("product_id", F.to_date("order_datetime").alias("day"), F.col("quantity").cast("long").alias("d"))


def product_days(demand: DataFrame, ranged: DataFrame) -> DataFrame:
    """Receipts, purged units and demand per product and day (one row per touched day).

    ``demand`` may be line-level (:func:`line_demand`) or already daily
    (:func:`daily_demand`): receipts, purges and demand rows are unioned and
    aggregated once, so line-level input costs a single shuffle with a
    map-side partial aggregate.
    """
    receipts = ranged.select("product_id", F.col("restock_date").alias("day"),
                             F.col("quantity").cast("long").alias("r_inc"))
    purges = ranged.where(F.col("purge_day").isNotNull()).select(
        "product_id", F.col("purge_day").alias("day"), F.col("quantity").cast("long").alias("e_inc"))
    dem = demand.select("product_id", "day", "d")
    events = (receipts.unionByName(purges, allowMissingColumns=True)
              .unionByName(dem, allowMissingColumns=True))
    return sum_product_days(events)


def sum_product_days(events: DataFrame) -> DataFrame:
    """One row per product and day from rows of received (``r_inc``), purged (``e_inc``) and demanded (``d``) units."""
    return events.groupBy("product_id", "day").agg(
        F.coalesce(F.sum("r_inc"), F.lit(0)).cast("long").alias("r_inc"),
        F.coalesce(F.sum("e_inc"), F.lit(0)).cast("long").alias("e_inc"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("long").alias("d"))


def _fold_step(acc: Column, x: Column) -> Column:
    """One day of the fold; remembers the units gone before the day (``pb``)."""
    r = acc["r"] + x["r_inc"]
    e = acc["e"] + x["e_inc"]
    a = F.greatest(acc["p"], e)
    return F.struct((a + F.least(x["d"], r - a)).alias("p"), r.alias("r"), e.alias("e"),
                    F.concat(acc["pb"], F.array(acc["p"])).alias("pb"))


def ledger_states(days: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Run the day fold per product; one row per product-day with the unit positions.

    ``start`` optionally gives each product's positions before the first day
    (``product_id, p, r, e``: units gone, received and purged so far), as
    returned by :func:`closing_positions`. The fold's array work grows with
    the square of a product's active days, so a long history is folded one
    period (a year) at a time, carrying the positions forward.

    The fold carries three counters and a primitive array of the units gone
    before each day; everything else follows per row: cumulative receipts and
    purges are window sums over the product's days (already partitioned by
    product, so no extra shuffle), then ``a = max(p_before, E)`` and
    ``p_after = a + sold``. Columns: ledger columns plus ``p_before``, ``a``,
    ``p_after`` and ``r_cum``.
    """
    per_product = days.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("day", "r_inc", "e_inc", "d"))).alias("xs"))
    if start is None:
        per_product = per_product.select("product_id", "xs", *[F.lit(0).cast("long").alias(c) for c in ("p0", "r0", "e0")])
    else:
        s0 = start.select("product_id", F.col("p").alias("p0"), F.col("r").alias("r0"), F.col("e").alias("e0"))
        per_product = (per_product.join(s0, "product_id", "left")
                       .select("product_id", "xs", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                                     for c in ("p0", "r0", "e0")]))
    init = F.struct(F.col("p0").alias("p"), F.col("r0").alias("r"), F.col("e0").alias("e"),
                    F.array().cast("array<bigint>").alias("pb"))
    folded = per_product.select("product_id", "xs", "r0", "e0",
                                F.aggregate("xs", init, _fold_step)["pb"].alias("pb"))
    rows = folded.select("product_id", "r0", "e0", F.posexplode("xs").alias("i", "x"), "pb").select(
        "product_id", "r0", "e0", "x.*", F.col("pb")[F.col("i")].alias("p_before"))
    w = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    rows = (rows.withColumn("r_cum", (F.col("r0") + F.sum("r_inc").over(w)).cast("long"))
            .withColumn("e_cum", (F.col("e0") + F.sum("e_inc").over(w)).cast("long"))
            .withColumn("a", F.greatest("p_before", "e_cum"))
            .withColumn("sold", F.least(F.col("d"), F.col("r_cum") - F.col("a")))
            .withColumn("p_after", F.col("a") + F.col("sold")))
    return rows.select("product_id", "day", F.col("r_inc").alias("received"),
                       (F.col("a") - F.col("p_before")).alias("expired"), F.col("d").alias("demand"), "sold",
                       (F.col("d") - F.col("sold")).alias("short"), (F.col("r_cum") - F.col("p_after")).alias("on_hand"),
                       "p_before", "a", "p_after", "r_cum", "e_cum")


def closing_positions(states: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Each product's positions after its last day (``product_id, p, r, e``), to start the next period.

    Products with no day in the period keep their ``start`` positions.
    """
    last = states.groupBy("product_id").agg(F.max_by(F.struct("p_after", "r_cum", "e_cum"), F.col("day")).alias("s"))
    out = last.select("product_id", F.col("s.p_after").alias("p"), F.col("s.r_cum").alias("r"),
                      F.col("s.e_cum").alias("e"))
    if start is None:
        return out
    return out.unionByName(start.select("product_id", "p", "r", "e").join(out, "product_id", "left_anti"))


def ledger(states: DataFrame) -> DataFrame:
    """Ledger rows: product-days with a receipt, an expiry or demand."""
    touched = (F.col("received") > 0) | (F.col("expired") > 0) | (F.col("demand") > 0)
    return states.where(touched).select(*LEDGER_COLUMNS)


def stock_trends(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Stock movements and balance per store, category and date, quiet dates included.

    ``rows`` are ledger rows. Movements are summed per group and date before
    any date is filled in, so the table of all dates has a row per group and
    never one per product. A balance is the running sum of the movements.
    """
    moves = (rows.join(products.select("product_id", "store_id", "category"), "product_id")
             .groupBy("store_id", "category", "day").agg(*[F.sum(c).cast("long").alias(c) for c in ("received", "expired", "demand", "short")]))
    moves = materialize(moves)
    span = moves.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first is not null")
    dates = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    every = moves.select("store_id", "category").distinct().crossJoin(F.broadcast(dates))
    filled = (every.select(F.col("store_id").alias("_store"), F.col("category").alias("_category"), F.col("day").alias("_day"))
              .join(moves, F.col("_store").eqNullSafe(F.col("store_id")) & F.col("_category").eqNullSafe(F.col("category")) & (F.col("_day") == F.col("day")), "left")
              .select(F.col("_store").alias("store_id"), F.col("_category").alias("category"), F.col("_day").alias("day"),
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in ("received", "expired", "demand", "short")]))
    so_far = Window.partitionBy("store_id", "category").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    change = F.col("received") - F.col("expired") - F.col("demand") + F.col("short")
    return filled.withColumn("on_hand", F.sum(change).over(so_far))


def _overlap(lo1: Column, hi1: Column, lo2: Column, hi2: Column) -> Column:
    return F.least(hi1, hi2) - F.greatest(lo1, lo2)


def expired_by_batch(states: DataFrame, ranged: DataFrame) -> DataFrame:
    """Units discarded per batch and purge day: the day's range ``(p_before, a]`` over batch ranges."""
    purged = states.where(F.col("expired") > 0).select("product_id", F.col("day").alias("purge_date"),
                                                       "p_before", "a")
    b = ranged.select("product_id", "restock_date", "expiry_date", "unit_lo", "unit_hi")
    cond = ((purged["product_id"] == b["product_id"]) & (b["unit_lo"] < purged["a"])
            & (b["unit_hi"] > purged["p_before"]))
    return purged.join(b, cond).select(
        purged["product_id"], "restock_date", "expiry_date", "purge_date",
        _overlap(F.col("p_before"), F.col("a"), F.col("unit_lo"), F.col("unit_hi")).alias("units"))


def allocate_lines(clean: DataFrame, states: DataFrame, ranged: DataFrame) -> DataFrame:
    """Units each line took from each batch.

    Lines of a product-day are served in ``(order_datetime, line_order_id)``
    order from the day's sales range ``(a, p_after]``. Each line's cumulative
    demand comes from a skew-safe running total bucketed by minute of the day
    (a hot product's day is spread over up to 1,440 sorts); the day's
    sales range is first cut into batch segments (calendar-bounded), and lines
    join those segments on ``(product_id, day)``.
    """
    lines = clean.select("line_order_id", "product_id", "order_datetime", "quantity") \
                 .withColumn("day", F.to_date("order_datetime"))
    minute_of_day = F.hour("order_datetime") * 60 + F.minute("order_datetime")
    cum = running_total(lines, ["product_id", "day"], ["order_datetime", "line_order_id"], "quantity",
                        minute_of_day, "cum_q")
    sales = states.where(F.col("sold") > 0).select("product_id", "day", "a", "p_after")
    b = ranged.select("product_id", "restock_date", "unit_lo", "unit_hi")
    seg_cond = ((sales["product_id"] == b["product_id"]) & (b["unit_lo"] < sales["p_after"])
                & (b["unit_hi"] > sales["a"]))
    segments = sales.join(b, seg_cond).select(
        sales["product_id"], "day", "a", "p_after", "restock_date",
        F.greatest(F.col("unit_lo"), F.col("a")).alias("seg_lo"),
        F.least(F.col("unit_hi"), F.col("p_after")).alias("seg_hi"))
    want_lo = F.col("a") + F.col("cum_q") - F.col("quantity")
    want_hi = F.col("a") + F.col("cum_q")
    joined = cum.join(segments, ["product_id", "day"])
    units = _overlap(want_lo, want_hi, F.col("seg_lo"), F.col("seg_hi"))
    return (joined.withColumn("units", units).where(F.col("units") > 0)
            .select("line_order_id", "product_id", "restock_date", F.col("units").cast("long")))


def snapshot(states: DataFrame, ranged: DataFrame, as_of) -> DataFrame:
    """Units left in each batch at the end of ``as_of``; empty and purged batches left out."""
    upto = states.where(F.col("day") <= F.lit(as_of).cast("date"))
    last = upto.groupBy("product_id").agg(F.max_by(F.struct("p_after", "r_cum"), F.col("day")).alias("s")) \
               .select("product_id", "s.p_after", "s.r_cum")
    b = ranged.where(F.col("restock_date") <= F.lit(as_of).cast("date")) \
              .select("product_id", "restock_date", "expiry_date", "unit_lo", "unit_hi")
    left = b.join(last, "product_id")
    qty = _overlap(F.col("p_after"), F.col("r_cum"), F.col("unit_lo"), F.col("unit_hi"))
    return (left.withColumn("on_hand_qty", qty).where(F.col("on_hand_qty") > 0)
            .select("product_id", "restock_date", "expiry_date", F.col("on_hand_qty").cast("long")))


def pick_offer(events: DataFrame, products: DataFrame, offers: DataFrame, seed: int = 42) -> DataFrame:
    """Attach one vendor offer of the product's subcategory to each event row, or NULL.

    The pick is the offer with the smallest hash of (event, offer), so it is
    random across rows yet the same on every run. Offers per subcategory are
    few, so the candidate join stays small; the offer table is broadcast.
    """
    key_cols = list(events.columns)
    with_sub = events.join(products.select("product_id", "subcategory"), "product_id", "left")
    o = F.broadcast(offers.select("offer_id", F.col("subcategory").alias("_osub")))
    cand = with_sub.join(o, with_sub["subcategory"] == o["_osub"], "left")
    draw = unit_draw(seed, "vendor", F.col("product_id"), F.col("reason"), F.col("event_date"), F.col("offer_id"))
    return (cand.groupBy(*key_cols)
            .agg(F.min_by(F.col("offer_id"), F.when(F.col("offer_id").isNotNull(), draw)).alias("offer_id")))


def inventory_log(ranged: DataFrame, expired_days: DataFrame, products: DataFrame, offers: DataFrame) -> DataFrame:
    """Restock rows per batch and Expired rows per product and purge day, each with a vendor offer."""
    restock = ranged.select("product_id", F.lit("Restock").alias("reason"), F.col("restock_date").alias("event_date"),
                            F.col("restock_date").alias("restocked_date"), F.lit(None).cast("date").alias("discarded_date"),
                            F.col("quantity").cast("long").alias("log_quantity"))
    expired = expired_days.select("product_id", F.lit("Expired").alias("reason"), F.col("day").alias("event_date"),
                                  F.lit(None).cast("date").alias("restocked_date"), F.col("day").alias("discarded_date"),
                                  F.col("expired").cast("long").alias("log_quantity"))
    events = restock.unionByName(expired)
    return pick_offer(events, products, offers).select(
        "product_id", "reason", "event_date", "restocked_date", "discarded_date", "log_quantity", "offer_id")


# Reorder policy: cover this many days of average demand, reorder below the lead-time cover.
REORDER_LOOKBACK_DAYS = 28
REORDER_LEAD_DAYS = 7
REORDER_TARGET_DAYS = 14
# Volume price breaks on a vendor's per-item cost: (minimum units, discount).
VOLUME_TIERS = [(1, 0.0), (50, 0.03), (200, 0.05), (1000, 0.08)]


def reorder_requests(states: DataFrame, snapshot_rows: DataFrame, vendor_prices: DataFrame, as_of,
                     lookback_days: int = REORDER_LOOKBACK_DAYS, lead_days: int = REORDER_LEAD_DAYS,
                     target_days: int = REORDER_TARGET_DAYS, tiers=VOLUME_TIERS) -> DataFrame:
    """Low-stock reorder requests priced at the cheapest vendor's volume tier.

    Average daily demand over the look-back window sets a reorder point
    (lead-time cover) and a target (``target_days`` of cover). Products held
    below the reorder point order up to the target. Each request is priced
    against every offer for its product: the volume tier is a range lookup
    on a tiny broadcast table, and the offer with the lowest total cost
    (units x tier price + delivery fee) wins, ties by offer id. A product
    without a priced offer is requested too, with the vendor left open.
    """
    end = F.lit(as_of).cast("date")
    recent = states.where((F.col("day") > F.date_sub(end, lookback_days)) & (F.col("day") <= end))
    demand = recent.groupBy("product_id").agg((F.sum("demand") / F.lit(float(lookback_days))).alias("daily_demand"))
    stock = snapshot_rows.groupBy("product_id").agg(F.sum("on_hand_qty").alias("on_hand"))
    need = (demand.join(stock, "product_id", "left")
            .withColumn("on_hand", F.coalesce(F.col("on_hand"), F.lit(0)).cast("long"))
            .withColumn("reorder_point", F.ceil(F.col("daily_demand") * lead_days).cast("long"))
            .withColumn("target", F.ceil(F.col("daily_demand") * target_days).cast("long"))
            .where(F.col("on_hand") < F.col("reorder_point"))
            .withColumn("order_qty", F.col("target") - F.col("on_hand"))
            .where(F.col("order_qty") > 0))
    t = F.broadcast(literal_table(
        need.sparkSession,
        [(lo, (tiers[i + 1][0] - 1) if i + 1 < len(tiers) else None, float(d)) for i, (lo, d) in enumerate(tiers)],
        "tier_min LONG, tier_max LONG, tier_discount DOUBLE"))
    offers = vendor_prices.select("product_id", "offer_id", "vendor_code", "delivery_fee", "per_item_cost") \
                          .where(F.col("per_item_cost").isNotNull())
    x = need.join(offers, "product_id", "left").join(
        t, (F.col("order_qty") >= F.col("tier_min")) & (F.col("tier_max").isNull() | (F.col("order_qty") <= F.col("tier_max"))))
    unit = F.round(F.col("per_item_cost").cast("double") * (1 - F.col("tier_discount")), 2)
    x = x.withColumn("unit_price", unit).withColumn(
        "total_cost", F.round(F.col("unit_price") * F.col("order_qty") + F.col("delivery_fee").cast("double"), 2))
    best = x.groupBy("product_id", "on_hand", "daily_demand", "reorder_point", "order_qty").agg(
        F.min_by(F.struct("offer_id", "vendor_code", "tier_discount", "unit_price", "total_cost"),
                 F.struct("total_cost", "offer_id")).alias("b"))
    return best.select("product_id", "on_hand", F.round("daily_demand", 3).alias("daily_demand"), "reorder_point",
                       "order_qty", "b.offer_id", "b.vendor_code", "b.tier_discount", "b.unit_price", "b.total_cost")
