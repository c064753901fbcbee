"""Hash-drawn results do not depend on partitioning or row order."""

import os

from pyspark.sql import functions as F
from aislekit.operators.catalog import contact_handles, store_product_numbers


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def read(spark, root, name):
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def test_ordinals_are_stable_under_repartitioning(spark, odd_root):
    customers = read(spark, odd_root, "customers")
    assert rows(contact_handles(customers)) == rows(contact_handles(customers.repartition(6).orderBy(F.rand(2))))
    products = read(spark, odd_root, "products")
    assert rows(store_product_numbers(products)) == rows(store_product_numbers(products.repartition(4).orderBy(F.rand(4))))
