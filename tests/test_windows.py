from pyspark.sql import Window
from pyspark.sql import functions as F

from aislekit.operators.windows import left_join_nullable, ordinal_within, quantile_buckets, running_total


def test_running_total_matches_plain_window(spark):
    # Made-up rows: one hot key, some NULL keys, ties in the sort column broken by id.
    df = spark.range(0, 5000).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.when(F.col("id") % 5 == 0, 2).otherwise(1)).alias("k"),
        (F.col("id") % 97).alias("t"), F.col("id"), (F.col("id") % 7 + 1).alias("q"))
    got = running_total(df, ["k"], ["t", "id"], "q", F.floor(F.col("t") / 10), "cum")
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("cum", F.sum("q").over(w))
    def key(r):
        return tuple((v is None, v if v is not None else 0) for v in r)
    assert sorted((tuple(r) for r in got.collect()), key=key) == sorted((tuple(r) for r in want.collect()), key=key)


def test_ordinal_within_global(spark):
    df = spark.range(0, 2000).select(((F.col("id") * 37) % 2000).alias("v"))
    got = ordinal_within(df, [], ["v"], quantile_buckets(df, "v", 16), "n").collect()
    assert sorted((r.v, r.n) for r in got) == [(v, v + 1) for v in range(2000)]


def test_left_join_nullable_keeps_rows_and_never_matches_nulls(spark):
    left = spark.range(0, 3000).select(F.when(F.col("id") % 2 == 0, F.lit(None)).otherwise(F.col("id") % 10).alias("c"),
                                       F.col("id"))
    right = spark.createDataFrame([(1, "a"), (3, "b")], "c BIGINT, tag STRING")
    out = left_join_nullable(left, right, "c")
    assert out.count() == 3000
    assert out.where(F.col("c").isNull() & F.col("tag").isNotNull()).count() == 0
    assert out.where(F.col("c") == 1).where(F.col("tag") == "a").count() == left.where(F.col("c") == 1).count()
