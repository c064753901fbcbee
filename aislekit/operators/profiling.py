"""Data profiling and summary statistics.

Column-wise profiles unpivot a table into ``(column, value)`` pairs and
aggregate per pair first, so each column's distinct values are counted with
a map-side partial aggregate and one shuffle, however many columns there are.
Exact quantiles use Spark's ``percentile`` (linear interpolation between order
statistics, as pandas does); ``summary()`` is approximate and would not match.
"""

from __future__ import annotations

from functools import reduce
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aislekit.functions.dates import micros_between
from aislekit.sources.staging import literal_table, materialize


def _r2(c: Column) -> Column:
    return F.round(c.cast("double"), 2)


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per column, rounded to 2 places."""
    rows = []
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
                 F.min(x).alias(f"min{i}"),
                 F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
                 F.max(x).alias(f"max{i}")]
    wide = df.agg(*aggs)
    for i, c in enumerate(columns):
        rows.append(F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"),
                             _r2(F.col(f"mean{i}")).alias("mean"),
                             _r2(F.when(F.col(f"n{i}") >= 2, F.col(f"std{i}"))).alias("std"),
                             _r2(F.col(f"min{i}")).alias("min"),
                             _r2(F.col(f"q{i}")[0]).alias("q25"), _r2(F.col(f"q{i}")[1]).alias("q50"),
                             _r2(F.col(f"q{i}")[2]).alias("q75"), _r2(F.col(f"max{i}")).alias("max")))
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def unpivot_text(df: DataFrame, columns: list[str], name: str = "column_name",
                 value: str = "value") -> DataFrame:
    """``(column_name, value)`` pairs of the given columns, each rendered as text."""
    cast = df.select(*[F.col(c).cast("string").alias(c) for c in columns])
    return cast.unpivot([], columns, name, value)


def value_frequencies(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name, value, n``: count of each non-NULL value of each column."""
    pairs = unpivot_text(df, columns).where(F.col("value").isNotNull())
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def describe_strings(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, distinct count, most frequent value (ties: smallest) and its count."""
    freq = value_frequencies(df, columns)
    stats = freq.groupBy("column_name").agg(
        F.sum("n").cast("long").alias("count"),
        F.count(F.lit(1)).alias("distinct_count"),
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), F.col("value"))).alias("top"))
    names = F.broadcast(literal_table(df.sparkSession, [(c, i) for i, c in enumerate(columns)],
                                                        "column_name STRING, pos INT"))
    return names.join(stats, "column_name", "left").orderBy("pos").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
        F.col("top.value").alias("top"), F.col("top.n").cast("long").alias("freq"))


def duplicate_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Non-NULL values minus distinct non-NULL values, per column."""
    d = describe_strings(df, columns)
    return d.select("column_name", (F.col("count") - F.col("distinct_count")).alias("duplicates"))


def column_info(df: DataFrame) -> DataFrame:
    """Position, name, Spark SQL type and non-NULL count of every column, in one pass."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_c{i}")
                                                        for i, c in enumerate(df.columns)])
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col(f"_c{i}").alias("non_null"), F.col("_rows").alias("rows"))
            for i, f in enumerate(df.schema.fields)]
    return counts.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def longest_values(df: DataFrame, table_name: str) -> DataFrame:
    """Longest non-NULL value of each text column (ties: smallest) and its length."""
    cols = string_columns(df)
    pairs = unpivot_text(df, cols).where(F.col("value").isNotNull())
    best = pairs.groupBy("column_name").agg(
        F.min_by(F.col("value"), F.struct((-F.length("value")).alias("k"), F.col("value"))).alias("longest"))
    names = F.broadcast(literal_table(df.sparkSession, [(c,) for c in cols], "column_name STRING"))
    return names.join(best, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "longest",
        F.length("longest").cast("int").alias("max_length"))


def value_counts(df: DataFrame, col: str, count_name: str = "line_count") -> DataFrame:
    """Count and share of each non-NULL value, most common first."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    # One row per distinct value, so the total over an unpartitioned window is small.
    total = F.sum(count_name).over(Window.partitionBy())
    return (counts.select(col, count_name, (F.col(count_name) / total).alias("share"))
            .orderBy(F.col(count_name).desc(), F.col(col).asc()))


def histogram(df: DataFrame, col: str, bins: int = 15) -> DataFrame:
    """Equal-width bins from min to max (last bin closed), empty bins included, with the mean.

    The column is first counted per distinct value (one pass, partial
    aggregation); range, mean and bin counts all come from that small table.
    """
    x = F.col(col).cast("double")
    values = materialize(df.where(F.col(col).isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("w")))
    stats = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                       (F.sum(F.col("v") * F.col("w")) / F.sum("w")).alias("mean_value"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / width) + 1, F.lit(bins))).cast("int")
    counted = (values.crossJoin(F.broadcast(stats))
               .groupBy(b.alias("bin")).agg(F.sum("w").alias("line_count")))
    spine = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    same = F.col("hi") == F.col("lo")
    return (spine.crossJoin(F.broadcast(stats)).join(counted, "bin", "left")
            .select("bin",
                    F.when(same, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
                    F.when(same, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("bin_hi"),
                    F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
                    F.col("mean_value")))


def gaussian_kde(df: DataFrame, col: str, bw_adjust: float = 1.0, points: int = 200,
                 cut: float = 3.0) -> DataFrame:
    """Gaussian density on ``points`` evenly spaced values reaching ``cut`` bandwidths past the data.

    Bandwidth is Scott's rule ``std * n^(-1/5)`` times ``bw_adjust``. Values
    are first counted per distinct value, so the work is distinct values x
    grid points, not rows x grid points. No rows if n < 2 or std = 0.
    """
    x = F.col(col).cast("double")
    distinct = materialize(df.where(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("w")))
    n = F.sum("w")
    mean = F.sum(F.col("w") * F.col("v")) / n
    var = (F.sum(F.col("w") * F.col("v") * F.col("v")) - n * mean * mean) / (n - 1)
    stats = distinct.agg(n.alias("n"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("s"),
                         F.min("v").alias("lo"), F.max("v").alias("hi")) \
                    .where((F.col("n") >= 2) & (F.col("s") > 0)) \
                    .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)) * F.lit(bw_adjust))
    step = (F.col("hi") - F.col("lo") + 2 * cut * F.col("h")) / F.lit(points - 1)
    spread = (distinct.crossJoin(F.broadcast(stats))
              .select("v", "w", "n", "h", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
              .withColumn("t", F.col("lo") - cut * F.col("h") + F.col("point") * step))
    z = (F.col("t") - F.col("v")) / F.col("h")
    norm = F.col("n") * F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5)
    return (spread.groupBy("point", "t", "n", "h")
            .agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("k"))
            .select(F.col("point").cast("int"), F.col("t").alias(col), (F.col("k") / norm).alias("density")))


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every ordered pair, in one aggregate; NULL for a constant column."""
    aggs = [F.stddev_pop(F.col(c).cast("double")).alias(f"sd_{c}") for c in columns]
    for a in columns:
        for b in columns:
            aggs.append(F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"r_{a}__{b}"))
    wide = df.agg(*aggs)
    rows = []
    for a in columns:
        for b in columns:
            ok = (F.col(f"sd_{a}") > 0) & (F.col(f"sd_{b}") > 0)
            r = F.when(ok, F.lit(1.0) if a == b else F.col(f"r_{a}__{b}"))
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.cast("double").alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def summary_by(df: DataFrame, col: str, by: str) -> DataFrame:
    """Count, mean, median and sample std of ``col``, overall (``by`` NULL) and per value."""
    x = F.col(col).cast("double")
    return df.rollup(by).agg(
        F.count(F.lit(1)).alias("cart_count"), F.avg(x).alias("mean"),
        F.percentile(x, F.lit(0.5)).alias("median"), F.stddev_samp(x).alias("std")
    ).select(by, "cart_count", "mean", "median", "std")


def box_stats(df: DataFrame, col: str, groupings: dict[str, Column]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per grouping and value.

    Rows are unpivoted into ``(grouping, group_value)`` once, quartiles are
    computed per group, broadcast back (one row per group), and a second
    aggregate finds the whiskers and outliers.
    """
    pairs = df.select(F.col(col).alias("_x"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("grouping"), expr.cast("string").alias("group_value"))
        for name, expr in groupings.items()])).alias("g")).select("g.*", "_x")
    xd = F.col("_x").cast("double")
    q = pairs.groupBy("grouping", "group_value").agg(
        F.percentile(xd, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"))
    q = q.select("grouping", "group_value", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                 F.col("q")[2].alias("q3")).withColumn("iqr", F.col("q3") - F.col("q1"))
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    joined = pairs.join(F.broadcast(q), ["grouping", "group_value"])
    return joined.groupBy("grouping", "group_value", "q1", "median", "q3").agg(
        F.min(F.when(xd >= lo, F.col("_x"))).cast("int").alias("lower_whisker"),
        F.max(F.when(xd <= hi, F.col("_x"))).cast("int").alias("upper_whisker"),
        F.count(F.when((xd < lo) | (xd > hi), 1)).alias("outlier_count"))


#: A task that counts distinct values of whole tables gets about this many rows.
PROFILE_ROWS = 250_000


def as_number(name: str, kind: T.DataType) -> Column | None:
    """A column of fixed width as a long that tells the same values apart; None for other types."""
    if isinstance(kind, (T.IntegralType, T.BooleanType)):
        return F.col(name).cast("long")
    if isinstance(kind, T.DateType):
        return F.unix_date(name).cast("long")
    if isinstance(kind, T.TimestampNTZType):
        return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(name))
    if isinstance(kind, T.DecimalType) and kind.precision <= 18:
        return (F.col(name) * F.lit(10 ** kind.scale)).cast("long")
    return None


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Type, rows, non-NULL count, distinct count and longest text length per column.

    One pass: values are unpivoted, counted per distinct value (partial
    aggregation), then rolled up per column. Each task holds the distinct
    values of its rows, so a large table is dealt into parts of about
    ``PROFILE_ROWS`` rows first, whatever the size of its files. Numbers,
    dates and times are kept as numbers and not as text.
    """
    rows = df.agg(F.count(F.lit(1)).alias("row_count"))
    cells = []
    for i, field in enumerate(df.schema.fields):
        number = as_number(field.name, field.dataType)
        cells.append(F.struct(F.lit(i).alias("pos"), (F.lit(None).cast("long") if number is None else number).alias("number"),
                              (F.col(field.name) if number is None else F.lit(None)).cast("string").alias("value")))
    parts = df.count() // PROFILE_ROWS
    dealt = df.repartition(parts, *df.columns) if parts > 1 else df
    freq = (dealt.select(F.explode(F.array(*cells)).alias("cell")).select("cell.*").where("number is not null or value is not null")
            .groupBy("pos", "number", "value").agg(F.count(F.lit(1)).alias("n")))
    per_col = freq.groupBy("pos").agg(
        F.sum("n").cast("long").alias("non_null"), F.count(F.lit(1)).alias("distinct_count"),
        F.max(F.length("value")).cast("int").alias("_maxlen"))
    meta = literal_table(
        df.sparkSession,
        [(i, f.name, f.dataType.simpleString(), isinstance(f.dataType, T.StringType)) for i, f in enumerate(df.schema.fields)],
        "pos INT, column_name STRING, data_type STRING, is_text BOOLEAN")
    return (F.broadcast(meta).join(per_col, "pos", "left").crossJoin(F.broadcast(rows))
            .select(F.lit(table_name).alias("table_name"), "column_name", "data_type", "row_count",
                    F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"),
                    F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
                    F.when(F.col("is_text"), F.col("_maxlen")).alias("max_length")))


def grouped_kde(df: DataFrame, col: str, by: str, bw_adjust: float = 1.0, points: int = 200,
                cut: float = 3.0) -> DataFrame:
    """:func:`gaussian_kde` per value of ``by`` (each group has its own bandwidth and grid).

    Work is distinct (group, value) pairs x grid points; groups with fewer
    than two values or no spread are left out.
    """
    x = F.col(col).cast("double")
    distinct = materialize(df.where(x.isNotNull()).groupBy(F.col(by), x.alias("v")).agg(F.count(F.lit(1)).alias("w")))
    n = F.sum("w")
    mean = F.sum(F.col("w") * F.col("v")) / n
    var = (F.sum(F.col("w") * F.col("v") * F.col("v")) - n * mean * mean) / (n - 1)
    stats = (distinct.groupBy(by).agg(n.alias("n"), F.sqrt(F.greatest(var, F.lit(0.0))).alias("s"),
                                      F.min("v").alias("lo"), F.max("v").alias("hi"))
             .where((F.col("n") >= 2) & (F.col("s") > 0))
             .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)) * F.lit(bw_adjust)))
    step = (F.col("hi") - F.col("lo") + 2 * cut * F.col("h")) / F.lit(points - 1)
    spread = (distinct.join(F.broadcast(stats), by)
              .select(by, "v", "w", "n", "h", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
              .withColumn("t", F.col("lo") - cut * F.col("h") + F.col("point") * step))
    z = (F.col("t") - F.col("v")) / F.col("h")
    norm = F.col("n") * F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5)
    return (spread.groupBy(by, "point", "t", "n", "h")
            .agg(F.sum(F.col("w") * F.exp(-0.5 * z * z)).alias("k"))
            .select(by, F.col("point").cast("int"), F.col("t").alias(col), (F.col("k") / norm).alias("density")))


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of one column, in order."""
    return df.select(col).distinct().orderBy(col)


def coded_values(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """``table_name, column_name, value``: every value of the given columns once, NULL included.

    Each table is scanned once for all of its columns; values are told apart
    inside the tasks before they are shuffled.
    """
    parts = [df.select(F.explode(F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("v"))
             .select("v.*").distinct() for name, (df, columns) in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def share_crosstab(df: DataFrame, row: str, col: str, values: list) -> DataFrame:
    """Row-normalized shares in wide form: one row per ``row`` value, one column per ``values`` entry.

    Counts are aggregated per (row, col) first; the pivot uses the explicit
    value list (no extra pass to discover values). A pair without rows is
    NULL, not 0.
    """
    counts = df.where(F.col(row).isNotNull() & F.col(col).isin(*values)).groupBy(row).pivot(col, values).count()
    total = None
    for v in values:
        c = F.coalesce(F.col(f"`{v}`"), F.lit(0))
        total = c if total is None else total + c
    return counts.select(row, *[(F.col(f"`{v}`") / total).alias(f"share_{v}") for v in values])
