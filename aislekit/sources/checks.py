"""Load checks: declared lengths and keys, orphans, cascading deletes, idempotent appends."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.sources.tables import exists


def length_violations(df: DataFrame, limits: dict[str, int]) -> Column:
    """Array of reasons for text values longer than their column's limit (characters)."""
    reasons = [F.when(F.length(F.col(c)) > n, F.lit(f"{c} longer than {n}")) for c, n in limits.items()]
    return F.filter(F.array(*reasons), lambda r: r.isNotNull()) if reasons else F.array().cast("array<string>")


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row (each offending value once)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col(key).isNull() | (F.col("rows") > 1))


def flag_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Add ``_key_ok``: false for a NULL key or a key shared with another row.

    The duplicate count is a grouped aggregate joined back on the key (one
    shuffle), not a window that would sort every row of a hot key together.
    """
    dup = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
           .where(F.col("_n") > 1).select(key, F.lit(True).alias("_dup")))
    return (df.join(dup, key, "left")
            .withColumn("_key_ok", F.col(key).isNotNull() & F.col("_dup").isNull())
            .drop("_dup"))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """``orphan_value, row_count``: non-NULL references with no parent row.

    References are counted per value before they meet the parents, so a hot
    value is one row by then.
    """
    parents = parent.select(F.col(parent_key).alias(column)).where(F.col(column).isNotNull()).distinct()
    refs = child.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    return refs.join(parents, column, "left_anti").select(F.col(column).alias("orphan_value"), "row_count")


def orphans_by_column(child: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """``child_column, orphan_value, row_count`` for several reference columns in one scan.

    The child's reference columns are unpivoted to ``(column, value)`` pairs
    in a single pass; the parents' keys (one small table per reference,
    tagged with the column they serve) are unioned. Pairs are counted first
    and then anti-joined on ``(column, value)``, so a hot value is one row.
    """
    pairs = child.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("child_column"), F.col(c).cast("long").alias("orphan_value")) for c in parents
    ])).alias("p")).select("p.*").where(F.col("orphan_value").isNotNull())
    keys = None
    for c, keys_df in parents.items():
        k = keys_df.select(F.lit(c).alias("child_column"), F.col(keys_df.columns[0]).cast("long").alias("orphan_value"))
        keys = k if keys is None else keys.unionByName(k)
    counted = pairs.groupBy("child_column", "orphan_value").agg(F.count(F.lit(1)).alias("row_count"))
    return counted.join(keys.distinct(), ["child_column", "orphan_value"], "left_anti")


def surviving(child: DataFrame, column: str, deleted_keys: DataFrame) -> DataFrame:
    """Rows of ``child`` whose ``column`` is not a deleted key; NULL references survive."""
    keys = deleted_keys.select(F.col(deleted_keys.columns[0]).alias(column)).where(F.col(column).isNotNull())
    return child.join(keys, column, "left_anti")


def append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str]) -> int:
    """Append rows whose keys are not yet stored at ``path``; return how many were added.

    Rows are deduplicated on ``keys`` first, then anti-joined against the keys
    already stored, so repeating the same append adds nothing.
    """
    fresh = rows.dropDuplicates(keys)
    if exists(spark, path):
        stored = spark.read.parquet(path).select(*keys)
        fresh = fresh.join(stored, keys, "left_anti")
    fresh = fresh.cache()
    added = fresh.count()
    if added:
        fresh.write.mode("append").parquet(path)
    fresh.unpersist()
    return added


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
