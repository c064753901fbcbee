"""Skew-safe ordered numbering, running totals, lookups and nullable-key joins.

A window partitioned by a hot key sorts all of that key's rows in one task.
These helpers split each key into ordered sub-buckets: totals per (key,
bucket) are small, their prefix sums give each bucket an offset, and the
running total inside a bucket only sorts that bucket's rows. The bucket
expression must be non-decreasing in the sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislekit.sources.staging import materialize


def quantile_buckets(df: DataFrame, col: str, buckets: int = 64, rel_error: float = 0.001) -> Column:
    """Bucket number of ``col`` from approximate quantile boundaries.

    Only ``buckets - 1`` boundary values reach the driver; the bucket is the
    count of boundaries at or below the value, so it never decreases with it.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(b for b in df.approxQuantile(col, probs, rel_error) if b is not None))
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(float(b)) for b in bounds])
    return F.size(F.filter(arr, lambda b: b <= F.col(col).cast("double")))


def running_total(df: DataFrame, keys: list[str], order: list[str], value: str,
                  bucket: Column, out: str = "running_total") -> DataFrame:
    """Add ``out`` = sum of ``value`` over rows of the same ``keys`` up to this row.

    ``order`` must give a total order within a key (ties broken by an id).
    """
    with_bucket = df.withColumn("_bucket", bucket)
    totals = (with_bucket.groupBy(*keys, "_bucket").agg(F.sum(value).alias("_bucket_total")))
    prior = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(prior), F.lit(0))) \
                    .drop("_bucket_total")
    inner = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    renamed = offsets.select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_bucket", "_offset") \
                     .withColumnRenamed("_bucket", "_b")
    cond = [with_bucket[k].eqNullSafe(renamed[f"_k_{k}"]) for k in keys] + [with_bucket["_bucket"] == renamed["_b"]]
    return (with_bucket.join(renamed, cond)
            .withColumn(out, F.col("_offset") + F.sum(value).over(inner))
            .drop("_bucket", "_b", "_offset", *[f"_k_{k}" for k in keys]))


def ordinal_within(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                   out: str = "ordinal") -> DataFrame:
    """1-based position of each row among rows with the same ``keys`` in ``order``."""
    return (running_total(df.withColumn("_one", F.lit(1)), keys, order, "_one", bucket, out)
            .withColumn(out, F.col(out).cast("int")).drop("_one"))


def number_rows(df: DataFrame, order: list[str], out: str = "position") -> DataFrame:
    """Number all rows from 1 in ``order``, without gaps and without sorting them in one task.

    The rows are dealt to range partitions and sorted there; each partition
    starts where the ones before it end. Columns of any type that sorts will
    do. The numbered rows are staged, so that they stay the same for all readers.
    """
    placed = F.monotonically_increasing_id()
    dealt = materialize(df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_placed", placed))
    part = F.shiftright("_placed", 33)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
              .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")))
    return (dealt.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .withColumn(out, F.col("_before") + F.col("_placed").bitwiseAND((1 << 33) - 1) + 1).drop("_part", "_placed", "_before"))


def number_within(df: DataFrame, groups: list[str], order: list[str], out: str = "position") -> DataFrame:
    """Number the rows of each group from 1 in ``order``; a large group spreads over many tasks."""
    numbered = number_rows(df, groups + order, out)
    firsts = numbered.groupBy(*groups).agg((F.min(out) - 1).alias("_first")).select(*[F.col(g).alias(f"_g_{g}") for g in groups], "_first")
    same = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups]
    return numbered.join(firsts, same).withColumn(out, F.col(out) - F.col("_first")).drop("_first", *[f"_g_{g}" for g in groups])


#: Over how many tasks :func:`join_spread` deals the rows of one key.
SPREAD = 8


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join many ``rows`` with a much smaller ``lookup`` on a key that a few values may dominate.

    Adaptive execution splits a hot key only while nothing after the join
    needs its rows in one place, and an aggregate on the same key does. Here
    the lookup repeats its rows for ``SPREAD`` parts and each row meets one of
    them, chosen by a hash of all its columns. An aggregate that follows then
    sums up within the tasks before it shuffles. Rows should differ in some
    column (an id), since equal ones share a part.
    """
    part = F.pmod(F.xxhash64(*[F.col(c) for c in rows.columns]), F.lit(SPREAD)).cast("int")
    parts = F.explode(F.array(*[F.lit(i) for i in range(SPREAD)]))
    return rows.withColumn("_part", part).join(lookup.withColumn("_part", parts), [key, "_part"], how).drop("_part")


def left_join_nullable(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on a nullable key without sending every NULL-key row to one partition.

    NULL keys cannot match, but a shuffled join still hashes them all to the
    same partition. Here a NULL key is replaced by a hash of the row and the
    join also compares a ``NULL key`` flag that is false on the right side,
    so those rows spread over all partitions and still match nothing. The
    left side is read once (no split and union).
    """
    is_null = F.col(key).isNull()
    spread = F.xxhash64(*[F.col(c) for c in left.columns])
    lk = (left.withColumn("_jk", F.when(is_null, spread).otherwise(F.col(key).cast("long")))
              .withColumn("_jn", is_null))
    rk = right.withColumn("_jk", F.col(key).cast("long")).withColumn("_jn", F.lit(False)).drop(key)
    return lk.join(rk, ["_jk", "_jn"], "left").drop("_jk", "_jn")
