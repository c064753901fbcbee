import os

from pyspark.sql import functions as F

from aislekit.plans import inventory, lines, restock
from aislekit.sources.tables import write_table


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_rerun_gives_same_table(spark, odd_root, scratch_dir):
    fact, bad = os.path.join(scratch_dir, "fact"), os.path.join(scratch_dir, "quarantine")
    lines.run_ingest(spark, odd_root, fact, bad)
    first = rows(spark.read.parquet(fact))
    lines.run_ingest(spark, odd_root, fact, bad)
    assert rows(spark.read.parquet(fact)) == first
    reasons = {r.reason for r in spark.read.parquet(bad).select("reason").distinct().collect()}
    assert reasons <= {"null quantity", "quantity below 1", "over 70", "unknown product"}
    months = {r.order_month for r in spark.read.parquet(fact).select("order_month").distinct().collect()}
    assert all(len(m) == 7 for m in months)


def test_full_rewrite_drops_emptied_months(spark, scratch_dir):
    path = os.path.join(scratch_dir, "by_month")
    write_table(spark.createDataFrame([(1, "2025-01"), (2, "2025-02")], "id long, month string"), path, partition_by=["month"])
    write_table(spark.createDataFrame([(1, "2025-02"), (2, "2025-02")], "id long, month string"), path, partition_by=["month"])
    assert sorted(r.id for r in spark.read.parquet(path).collect()) == [1, 2]


def test_ledger_and_stock_tables(spark, sf_small, scratch_dir):
    led, stock = os.path.join(scratch_dir, "ledger"), os.path.join(scratch_dir, "stock")
    inventory.run_ledger(spark, sf_small, led, stock)
    inventory.run_ledger(spark, sf_small, led, stock)
    assert rows(spark.read.parquet(led)) == rows(inventory.inventory_ledger(spark, sf_small))
    assert rows(spark.read.parquet(stock)) == rows(inventory.inventory_snapshot(spark, sf_small))
    last = (spark.read.parquet(led).groupBy("product_id").agg(F.max_by("on_hand", "day").alias("oh")))
    per = spark.read.parquet(stock).groupBy("product_id").agg(F.sum("on_hand_qty").alias("q"))
    joined = last.join(per, "product_id", "left").where(F.coalesce(F.col("q"), F.lit(0)) != F.col("oh"))
    assert joined.count() == 0


def test_log_append_is_idempotent(spark, sf_small, scratch_dir):
    path = os.path.join(scratch_dir, "log")
    log = inventory.inventory_log(spark, sf_small)
    added = inventory.append_log(spark, log, path)
    assert added == log.count()
    assert inventory.append_log(spark, log, path) == 0
    assert spark.read.parquet(path).count() == added


def test_log_rows_follow_batches_and_offers(spark, sf_small):
    log = inventory.inventory_log(spark, sf_small)
    again = inventory.inventory_log(spark, sf_small)
    assert rows(log) == rows(again)
    restocks = log.where(F.col("reason") == "Restock")
    assert restocks.count() == restock.receive_batches(spark, sf_small).count()
    expired = log.where(F.col("reason") == "Expired").agg(F.sum("log_quantity")).first()[0] or 0
    assert expired == (inventory.expired_stock(spark, sf_small).agg(F.sum("units")).first()[0] or 0)
    products = spark.read.parquet(os.path.join(sf_small, "products.parquet")).select("product_id", "subcategory")
    offers = spark.read.parquet(os.path.join(sf_small, "vendor_offers.parquet")).select("offer_id", F.col("subcategory").alias("osub"))
    bad = (log.where(F.col("offer_id").isNotNull()).join(products, "product_id").join(offers, "offer_id")
           .where(F.col("subcategory") != F.col("osub")))
    assert bad.count() == 0
