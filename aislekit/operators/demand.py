"""Noise-free demand scores: expected footfall, expected basket, additive cart score,
category eligibility and category weights.

The factor tables are plain inputs with the chain's published defaults; a
user's own table replaces any of them. Every score is a column expression
over broadcast lookup maps, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislekit.functions.dates import season
from aislekit.sources.staging import literal_table

# Expected customers per store-day: base and multipliers.
FOOTFALL_BASE = 50
STORE_TRAFFIC = {"High": 1.20, "Medium": 0.85, "Low": 0.65}
PARKING_TRAFFIC = {"Very Limited": 0.95, "Limited": 0.97, "Moderate": 1.0, "Adequate": 1.03, "Spacious": 1.07}
MONTH_TRAFFIC = {1: 0.70, 2: 0.68, 3: 0.72, 4: 0.75, 5: 0.70, 6: 0.80, 7: 0.82, 8: 0.88, 9: 0.93, 10: 1.00,
                 11: 1.05, 12: 1.10}
WEEKDAY_TRAFFIC = {0: 1.0, 1: 0.85, 2: 0.90, 3: 1.05, 4: 1.1, 5: 1.2, 6: 1.15}
# Holiday traffic multipliers by holiday name; a holiday not listed gets the default.
HOLIDAY_TRAFFIC = {
    "Labor Day": 1.02, "Father's Day": 1.03, "Veterans Day": 1.08, "Back to School": 1.10, "Memorial Day": 1.10,
    "Valentine's Day": 1.12, "Mother's Day": 1.13, "St. Patrick's Day": 1.15, "Independence Day": 1.15,
    "Superbowl": 1.17, "Cinco de Mayo": 1.22, "Easter": 1.27, "New Year": 1.48, "Halloween": 1.52,
    "Thanksgiving & Black Friday": 1.60, "Christmas": 1.75,
}
HOLIDAY_TRAFFIC_DEFAULT = 0.80
DISCOUNT_TRAFFIC = {1: 1.2, 0: 0.85}

# Expected units per receipt: base, weights and impacts.
BASKET_BASE = 15
BASKET_HOLIDAY_WEIGHT = 1.5
BASKET_DISCOUNT_WEIGHT = 1.25
HOLIDAY_BASKET = {
    "Father's Day": 0.90, "Independence Day": 1.00, "Back to School": 0.95, "Mother's Day": 1.00,
    "Veterans Day": 0.95, "Labor Day": 0.98, "Valentine's Day": 0.90, "St. Patrick's Day": 0.92,
    "Memorial Day": 0.95, "Superbowl": 1.05, "Cinco de Mayo": 0.98, "Easter": 1.30, "Halloween": 1.40,
    "Thanksgiving & Black Friday": 1.50, "New Year": 1.35, "Christmas": 1.60,
}
WEEKDAY_BASKET = {0: 0.95, 1: 0.90, 2: 0.95, 3: 1.00, 4: 1.05, 5: 1.15, 6: 1.20}
STORE_BASKET = {"High": 1.15, "Medium": 1.00, "Low": 0.85}
MEMBER_BASKET = {1: 1.15, 0: 0.90}
DISCOUNT_BASKET = {1: 1.20, 0: 1.00}

# Additive cart score: base and the fixed parts of the rule.
CART_BASE = 8
CART_NO_HOLIDAY_EFFECT = -0.5
CART_NOISE_MEAN = 0.3
INCOME_BANDS = [(None, 50_000, "Low"), (50_000, 100_000, "Medium"), (100_000, None, "High")]

# Category rules: seasonal categories, season weights, holiday boosts, availability.
SEASONAL_CATEGORY = {"Winter": "Winter Seasonal", "Spring": "Spring Seasonal", "Summer": "Summer Seasonal",
                     "Fall": "Fall Seasonal"}
SEASON_WEIGHTS = {"Winter": {"Winter Seasonal": 1.75, "Summer Seasonal": 0}, "Spring": {"Spring Seasonal": 1.5},
                  "Summer": {"Summer Seasonal": 1.75, "Winter Seasonal": 0}, "Fall": {"Fall Seasonal": 1.5}}
HOLIDAY_CATEGORY_BOOST = 1.4
# Holidays and the categories they boost; the combined key applies to both holidays.
HOLIDAY_CATEGORIES = {
    "Thanksgiving & Black Friday": ["Grocery", "Pantry and Dry Goods", "Bakery & Desserts", "Meat and Seafood", "Gifts"],
    "Christmas/New Year": ["Gifts", "Bakery & Desserts", "Meat and Seafood"],
    "Easter": ["Grocery", "Candy", "Bakery & Desserts"],
    "Halloween": ["Candy", "Snacks"],
    "Independence Day": ["Meat and Seafood", "Snacks", "Beverages & Water"],
    "Valentine's Day": ["Gifts", "Bakery & Desserts", "Candy"],
}
GIFTS = "Gifts"
CHILLED_SNACKS = "Chilled Snacks"
WINTER_CHILLED_AVAILABILITY = 0.2
HOLIDAY_GIFTS_AVAILABILITY = 0.9
NORMAL_DAY = "Normal Day"


@dataclass(frozen=True)
class FootfallFactors:
    """What expected footfall is multiplied from; replace any table by your own."""

    base: float = FOOTFALL_BASE
    store: dict = field(default_factory=lambda: STORE_TRAFFIC)
    parking: dict = field(default_factory=lambda: PARKING_TRAFFIC)
    month: dict = field(default_factory=lambda: MONTH_TRAFFIC)
    weekday: dict = field(default_factory=lambda: WEEKDAY_TRAFFIC)
    holiday: dict = field(default_factory=lambda: HOLIDAY_TRAFFIC)
    other_holiday: float = HOLIDAY_TRAFFIC_DEFAULT
    discount: dict = field(default_factory=lambda: DISCOUNT_TRAFFIC)


@dataclass(frozen=True)
class BasketFactors:
    """What expected basket sizes are scored from; replace any table by your own."""

    base: float = BASKET_BASE
    weekday: dict = field(default_factory=lambda: WEEKDAY_BASKET)
    store: dict = field(default_factory=lambda: STORE_BASKET)
    member: dict = field(default_factory=lambda: MEMBER_BASKET)
    holiday: dict = field(default_factory=lambda: HOLIDAY_BASKET)
    discount: dict = field(default_factory=lambda: DISCOUNT_BASKET)
    holiday_weight: float = BASKET_HOLIDAY_WEIGHT
    discount_weight: float = BASKET_DISCOUNT_WEIGHT


@dataclass(frozen=True)
class CategoryRules:
    """Season factors by season and category, and the categories that a holiday boosts."""

    season: dict = field(default_factory=lambda: SEASON_WEIGHTS)
    holiday: dict = field(default_factory=lambda: HOLIDAY_CATEGORIES)
    boost: float = HOLIDAY_CATEGORY_BOOST


def exact(number: float) -> Column:
    """A factor as a decimal, so that products of factors aren't rounded."""
    return F.lit(Decimal(str(number))).cast("decimal(8,4)")


def exact_lookup(mapping: dict, key: Column) -> Column:
    """The factor of ``key`` as a decimal, 1 if it isn't listed."""
    factors = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), exact(v))])
    return F.coalesce(F.try_element_at(factors, key), exact(1))


def lookup(mapping: dict, key: Column, default=None) -> Column:
    """Value of ``key`` in a literal map, or ``default``."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(float(v)))])
    value = F.try_element_at(m, key)
    return value if default is None else F.coalesce(value, F.lit(float(default)))


def expected_footfall(store_days: DataFrame, factors: FootfallFactors = FootfallFactors()) -> DataFrame:
    """Expected customers per store and day.

    ``store_days``: ``store_id, category, parking_space, day, discount_flag,
    is_holiday, holiday_name``. A store without a parking class scores with
    the neutral factor 1.0 and is flagged.
    """
    d = F.col("day")
    hol = F.when(F.col("is_holiday"), lookup(factors.holiday, F.col("holiday_name"), factors.other_holiday)) \
           .otherwise(F.lit(1.0))
    parking = lookup(factors.parking, F.col("parking_space"))
    score = (F.lit(float(factors.base)) * lookup(factors.store, F.col("category"))
             * F.coalesce(parking, F.lit(1.0)) * lookup(factors.month, F.month(d))
             * lookup(factors.weekday, F.weekday(d)) * hol
             * lookup(factors.discount, F.col("discount_flag")))
    return store_days.select(
        "store_id", "day", "category", "parking_space", "discount_flag", "holiday_name",
        F.greatest(F.floor(score), F.lit(0)).cast("long").alias("expected_customers"),
        parking.isNull().alias("parking_unknown"))


def expected_basket(receipts: DataFrame, factors: BasketFactors = BasketFactors()) -> DataFrame:
    """Expected units per receipt, in exact decimals cut to a whole number, at least 1.

    ``receipts``: ``order_id, order_date, category`` (the store's popularity),
    ``member`` (1 or 0), ``discount_flag`` and ``holiday_name``. A factor that
    isn't listed counts as 1.
    """
    core = (exact(factors.base) * exact_lookup(factors.weekday, F.weekday("order_date")) * exact_lookup(factors.store, F.col("category"))
            * exact_lookup(factors.member, F.col("member")))
    extra = (exact(factors.base * factors.holiday_weight) * (exact_lookup(factors.holiday, F.col("holiday_name")) - 1)
             + exact(factors.base * factors.discount_weight) * (exact_lookup(factors.discount, F.col("discount_flag")) - 1))
    return receipts.select("order_id", F.greatest((core + extra).cast("int"), F.lit(1)).alias("expected_units"))


def income_band(income: Column) -> Column:
    out = None
    for lo, hi, name in INCOME_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (income >= lo)
        if hi is not None:
            cond = cond & (income < hi)
        out = F.when(cond, name) if out is None else out.when(cond, name)
    return out


def cart_factors(carts: DataFrame) -> DataFrame:
    """Cart records with the factor levels the additive score uses."""
    return carts.select(
        "cart_id", "cart_size",
        F.col("family_size").cast("string").alias("family"), income_band(F.col("income")).alias("income_band"),
        F.month("date").cast("string").alias("month"), F.weekday("date").cast("string").alias("weekday"),
        F.col("store_location").alias("store"), F.col("holiday"), F.col("discount_flag").cast("string").alias("discount"))


CART_FACTORS = ["family", "income_band", "month", "weekday", "store", "holiday", "discount"]


def estimate_cart_effects(factors: DataFrame) -> DataFrame:
    """Effects ``(factor, level, effect)`` fitted by least squares from labelled carts.

    The rule is ``size = 8 * (1 + sum of effects + noise)``, so the target
    is ``size / 8 - 1 - 0.3`` (0.3 is the mean of the noise terms). Effects
    are identified against each factor's first level; the intercept is kept
    as factor ``'intercept'``. The normal equations aggregate across the
    cluster (MLlib), and the levels are few.
    """
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import LinearRegression

    levels = {f: sorted(r[0] for r in factors.select(f).distinct().collect() if r[0] is not None)
              for f in CART_FACTORS}
    cols, names = [], []
    for f in CART_FACTORS:
        for lv in levels[f][1:]:
            cols.append((F.col(f) == F.lit(lv)).cast("double"))
            names.append((f, lv))
    target = F.col("cart_size") / CART_BASE - 1 - CART_NOISE_MEAN
    data = factors.select(array_to_vector(F.array(*cols)).alias("x"), target.alias("y"))
    model = LinearRegression(featuresCol="x", labelCol="y", solver="normal", regParam=0.0,
                             standardization=False).fit(data)
    rows = [("intercept", None, float(model.intercept))]
    rows += [(f, None if lv is None else str(lv), float(c)) for (f, lv), c in zip(names, model.coefficients)]
    rows += [(f, str(levels[f][0]), 0.0) for f in CART_FACTORS if levels[f]]
    return literal_table(factors.sparkSession, rows, "factor STRING, level STRING, effect DOUBLE")


def additive_cart_score(factors: DataFrame, effects: DataFrame) -> DataFrame:
    """``8 * (1 + intercept + sum of factor effects)``, truncated, at least 1.

    Effects are a small table (one row per factor level), broadcast as a map.
    A level missing from the table contributes 0.
    """
    entries = F.collect_list(F.struct(F.concat_ws("=", "factor", "level").alias("k"), F.col("effect").alias("v")))
    m = effects.where(F.col("factor") != "intercept").agg(F.map_from_entries(entries).alias("m"))
    b0 = effects.where(F.col("factor") == "intercept").agg(F.coalesce(F.sum("effect"), F.lit(0.0)).alias("b0"))
    eff = F.broadcast(m.crossJoin(b0))
    total = F.col("b0")
    for f in CART_FACTORS:
        total = total + F.coalesce(F.try_element_at(F.col("m"), F.concat(F.lit(f + "="), F.col(f))), F.lit(0.0))
    # A tiny epsilon keeps float noise in the summed effects from dropping a whole unit.
    score = F.greatest(F.floor(F.lit(float(CART_BASE)) * (F.lit(1.0) + total + CART_NOISE_MEAN) + F.lit(1e-9)),
                       F.lit(1))
    return factors.crossJoin(eff).select("cart_id", *CART_FACTORS, score.cast("long").alias("score"),
                                         F.col("cart_size").alias("actual"))


def eligible_categories(days: DataFrame, categories: DataFrame) -> DataFrame:
    """Categories on sale per day, with availability weights.

    ``days``: ``day, holiday_name, is_holiday``; ``categories``: ``category``.
    Other seasons' seasonal categories and Gifts outside holidays are
    removed. Chilled snacks in winter keep availability 0.2 and Gifts on
    holidays 0.9 (the chance they are stocked); everything else 1. Days and
    categories are both small (calendar and taxonomy sized).
    """
    s = season(F.col("day"))
    x = days.withColumn("season", s).crossJoin(F.broadcast(categories.select("category").distinct()))
    seasonal = F.create_map(*[x for k, v in SEASONAL_CATEGORY.items() for x in (F.lit(v), F.lit(k))])
    own_season = F.try_element_at(seasonal, F.col("category"))
    keep = (own_season.isNull() | (own_season == F.col("season"))) & \
        ~((F.col("category") == GIFTS) & ~F.col("is_holiday"))
    avail = (F.when((F.col("category") == CHILLED_SNACKS) & (F.col("season") == "Winter"), WINTER_CHILLED_AVAILABILITY)
              .when((F.col("category") == GIFTS) & F.col("is_holiday"), HOLIDAY_GIFTS_AVAILABILITY)
              .otherwise(1.0))
    return x.where(keep).select("day", "season", "holiday_name", "category", avail.alias("availability"))


def _holiday_boosts(spark, categories: dict) -> DataFrame:
    rows = []
    for key, cats in categories.items():
        for name in key.split("/"):
            for c in cats:
                rows.append((name, c))
    return literal_table(spark, rows, "holiday_name STRING, category STRING").distinct()


def category_weights(eligible: DataFrame, rules: CategoryRules = CategoryRules()) -> DataFrame:
    """Season and holiday weights per day and category, normalized to shares per day.

    Weight starts at 1, is multiplied by the season factor and by 1.4 for
    the holiday's categories; ``share`` divides weight x availability by its
    day total (a window over one day's handful of categories).
    """
    spark = eligible.sparkSession
    season_rows = [(s, c, float(f)) for s, m in rules.season.items() for c, f in m.items()]
    sw = F.broadcast(literal_table(spark, season_rows, "season STRING, category STRING, season_factor DOUBLE"))
    boost = F.broadcast(_holiday_boosts(spark, rules.holiday).withColumn("boost", F.lit(float(rules.boost))))
    x = eligible.join(sw, ["season", "category"], "left").join(boost, ["holiday_name", "category"], "left")
    weight = F.coalesce(F.col("season_factor"), F.lit(1.0)) * F.coalesce(F.col("boost"), F.lit(1.0))
    x = x.withColumn("weight", weight).withColumn("_w", F.col("weight") * F.col("availability"))
    total = F.sum("_w").over(Window.partitionBy("day"))
    return x.select("day", "season", "holiday_name", "category", "availability", "weight",
                    F.when(total > 0, F.col("_w") / total).otherwise(F.lit(0.0)).alias("share"))
