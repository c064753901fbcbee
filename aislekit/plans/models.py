"""Basket-size model jobs over the labelled cart records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.operators import models as ops
from aislekit.plans.common import table


def _design(spark: SparkSession, root: str) -> ops.Design:
    return ops.design(table(spark, root, "carts"))


def cart_split(spark: SparkSession, root: str) -> DataFrame:
    """80/20 train/test flag per cart from a hash of its id."""
    return ops.split_flag(table(spark, root, "carts").select("cart_id"))


def cart_features(spark: SparkSession, root: str) -> DataFrame:
    """Feature array, feature names and label per cart."""
    d = _design(spark, root)
    names = F.array(*[F.lit(n) for n in d.names])
    return d.rows.select("cart_id", "features", names.alias("feature_names"), "label")


def cart_linear_model(spark: SparkSession, root: str) -> DataFrame:
    """Test error of least squares on standardized cart features."""
    _, scored = ops.fit_linear(_design(spark, root))
    return ops.test_errors(scored)


def cart_residuals(spark: SparkSession, root: str) -> DataFrame:
    """Actual, predicted and residual cart size of each test cart under least squares."""
    _, scored = ops.fit_linear(_design(spark, root))
    return ops.residuals(scored)


def cart_feature_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Features ranked by the absolute size of their standardized coefficient."""
    d = _design(spark, root)
    model, _ = ops.fit_linear(d)
    return ops.coefficient_ranking(model, d.names, spark)


def cart_forest_model(spark: SparkSession, root: str) -> DataFrame:
    """Test error of a 100-tree random forest."""
    _, scored = ops.fit_forest(_design(spark, root))
    return ops.test_errors(scored)


def cart_boosted_model(spark: SparkSession, root: str) -> DataFrame:
    """Test error of gradient-boosted trees: 100 rounds, rate 0.1, depth 3."""
    _, scored = ops.fit_boosted(_design(spark, root))
    return ops.test_errors(scored)


def cart_tree_importances(spark: SparkSession, root: str) -> DataFrame:
    """Cart features ranked by their importance in the random forest and in the boosted trees."""
    d = _design(spark, root)
    ranked = [ops.importance_ranking(fit(d)[0], d.names, spark).withColumn("model", F.lit(name))
              for name, fit in (("forest", ops.fit_forest), ("boosted", ops.fit_boosted))]
    return ranked[0].unionByName(ranked[1]).select("model", "feature", "importance", "rank")


CART_SPLIT_SQL = """
SELECT cart_id, ((('0x' || substr(md5('42:' || cart_id), 1, 8))::BIGINT + 0.5) / 4294967296.0) < 0.2 AS is_test FROM carts"""
