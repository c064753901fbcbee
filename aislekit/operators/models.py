"""Basket-size regression with MLlib.

Cart records become a design matrix: family size, discount flag and one-hot
store location and holiday (the alphabetically first level of each dropped).
Rows split 80/20 by a hash of the cart id, so the split never depends on
row order or partitioning. Fits run as distributed MLlib jobs: the normal
equations aggregate a d x d matrix across the cluster, and tree learners
aggregate split statistics per node.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.functions.hashing import unit_draw
from aislekit.sources.staging import literal_table, staged_path

SPLIT_SEED = 42
TEST_SHARE = 0.2
NUMERIC_FEATURES = ["family_size", "discount_flag"]
CATEGORICAL_FEATURES = ["store_location", "holiday"]


def split_flag(df: DataFrame, key: str = "cart_id", seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``is_test``: the row's MD5 draw of ``seed:key`` is under ``test_share``."""
    return df.withColumn("is_test", unit_draw(seed, F.col(key)) < F.lit(test_share))


@dataclass
class Design:
    rows: DataFrame           # cart_id, features (array<double>), label, is_test
    names: list[str]


def design(carts: DataFrame) -> Design:
    """One-hot design matrix of the cart records.

    Category levels are read from the data (a handful of distinct values per
    column reach the driver, as a fitted encoder would keep them).
    """
    cols = [F.col(c).cast("double") for c in NUMERIC_FEATURES]
    names = list(NUMERIC_FEATURES)
    for c in CATEGORICAL_FEATURES:
        levels = sorted(r[0] for r in carts.select(c).distinct().collect() if r[0] is not None)
        for level in levels[1:]:
            cols.append((F.col(c) == F.lit(level)).cast("double"))
            names.append(f"{c}_{level}")
    rows = split_flag(carts).select("cart_id", F.array(*cols).alias("features"),
                                    F.col("cart_size").cast("double").alias("label"), "is_test")
    return Design(rows, names)


def standardize(d: Design) -> DataFrame:
    """Scale each feature by its training mean and population deviation (0 when constant).

    The per-feature statistics are one aggregate over the training rows.
    """
    train = d.rows.where(~F.col("is_test"))
    aggs = []
    for i in range(len(d.names)):
        x = F.col("features")[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    stats = train.agg(*aggs).first()
    scaled = []
    for i in range(len(d.names)):
        m, s = stats[f"m{i}"] or 0.0, stats[f"s{i}"] or 0.0
        scaled.append(((F.col("features")[i] - F.lit(m)) / F.lit(s)) if s > 0 else F.lit(0.0))
    return d.rows.withColumn("scaled", F.array(*scaled))


def _vectors(df: DataFrame, col: str) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    return df.withColumn("vec", array_to_vector(F.col(col)))


def fit_linear(d: Design):
    """Ordinary least squares with intercept on standardized features; returns (model, scored rows)."""
    from pyspark.ml.regression import LinearRegression

    data = _vectors(standardize(d), "scaled")
    lr = LinearRegression(featuresCol="vec", labelCol="label", solver="normal", regParam=0.0,
                          elasticNetParam=0.0, standardization=False, fitIntercept=True)
    model = lr.fit(data.where(~F.col("is_test")))
    return model, model.transform(data)


def fit_forest(d: Design, trees: int = 100, depth: int = 10, seed: int = SPLIT_SEED):
    from pyspark.ml.regression import RandomForestRegressor

    data = _vectors(d.rows, "features")
    rf = RandomForestRegressor(featuresCol="vec", labelCol="label", numTrees=trees, maxDepth=depth,
                               featureSubsetStrategy="all", seed=seed)
    model = rf.fit(data.where(~F.col("is_test")))
    return model, model.transform(data)


def fit_boosted(d: Design, rounds: int = 100, rate: float = 0.1, depth: int = 3, seed: int = SPLIT_SEED):
    from pyspark.ml.regression import GBTRegressor

    data = _vectors(d.rows, "features")
    gbt = GBTRegressor(featuresCol="vec", labelCol="label", maxIter=rounds, stepSize=rate, maxDepth=depth,
                       lossType="squared", seed=seed)
    model = gbt.fit(data.where(~F.col("is_test")))
    return model, model.transform(data)


def test_errors(scored: DataFrame) -> DataFrame:
    """``train_rows, test_rows, mae, mse, rmse`` with errors over the test rows, in one aggregate."""
    err = F.col("label") - F.col("prediction")
    out = scored.agg(F.count_if(~F.col("is_test")).alias("train_rows"), F.count_if(F.col("is_test")).alias("test_rows"),
                     F.avg(F.when(F.col("is_test"), F.abs(err))).alias("mae"),
                     F.avg(F.when(F.col("is_test"), err * err)).alias("mse"))
    return out.select("train_rows", "test_rows", "mae", "mse", F.sqrt("mse").alias("rmse"))


def residuals(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("is_test")).select(
        "cart_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted"),
        (F.col("label") - F.col("prediction")).alias("residual"))


def coefficient_ranking(model, names: list[str], spark) -> DataFrame:
    """Coefficients on standardized features ranked by absolute size (ties by name)."""
    coefs = [float(c) for c in model.coefficients]
    ranked = sorted(zip(names, coefs), key=lambda nc: (-abs(nc[1]), nc[0]))
    return literal_table(spark, [(n, c, i + 1) for i, (n, c) in enumerate(ranked)],
                                 "feature STRING, coefficient DOUBLE, rank INT")


def split_gains(model) -> DataFrame:
    """``feature_index`` and ``gain``: how much each feature's splits lower the squared error, over all trees of an ensemble.

    The fitted trees are saved as a table of nodes, which Spark reads and adds
    up. A split's gain is the fall in variance times the rows it splits. A
    tree that counts with weight w removes w * (2 - w) of the error that it
    explains.
    """
    spark = SparkSession.active()
    path = staged_path(spark)
    model.save(path)
    trees = spark.read.parquet(f"{path}/treesMetadata").select(F.col("_1").alias("treeID"), F.col("_3").alias("weight"))
    nodes = spark.read.parquet(f"{path}/data").where("nodeData.leftChild >= 0")
    share = F.col("weight") * (2 - F.col("weight")) if model.__class__.__name__.startswith("GBT") else F.lit(1.0)
    return (nodes.join(F.broadcast(trees), "treeID").groupBy(F.col("nodeData.split.featureIndex").alias("feature_index"))
            .agg(F.sum(F.col("nodeData.gain") * F.col("nodeData.impurityStats")[0] * share).alias("gain")))


def importance_ranking(model, names: list[str], spark: SparkSession) -> DataFrame:
    """Each feature's share in the error that a tree ensemble removes, from the largest (ties by name); unused features have 0."""
    gains = {row["feature_index"]: row["gain"] for row in split_gains(model).collect()}
    total = sum(gains.values()) or 1.0
    ranked = sorted(((name, gains.get(i, 0.0) / total) for i, name in enumerate(names)), key=lambda f: (-f[1], f[0]))
    return literal_table(spark, [(n, v, i + 1) for i, (n, v) in enumerate(ranked)],
                         "feature STRING, importance DOUBLE, rank INT")
