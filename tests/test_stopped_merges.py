"""Merges and exports that must not lose rows, on small tables made up for the tests."""

import os
import shutil
from decimal import Decimal

import pytest

from aislekit.operators import catalog
from aislekit.plans import quality
from aislekit.plans.common import table
from aislekit.sources.tables import write_csv


def ids(spark, path):
    return sorted(r.line_order_id for r in spark.read.parquet(path).select("line_order_id").collect())


@pytest.fixture()
def delivery(spark, sf_small):
    lines = table(spark, sf_small, "order_lines").select(*quality.FACT_COLUMNS).dropDuplicates(["line_order_id"]).orderBy("line_order_id").limit(40)
    return spark.createDataFrame(lines.collect(), lines.schema)


def test_table_merge_stopped_between_renames_runs_again(spark, delivery, scratch_dir):
    path = os.path.join(scratch_dir, "fact")
    delivery.limit(30).write.parquet(path)
    before = ids(spark, path)
    shutil.move(path, f"{path}.retired-stopped")
    quality.run_upsert(spark, path, delivery.limit(5))
    assert ids(spark, path) == before


def test_block_merge_stopped_between_renames_runs_again(spark, delivery, scratch_dir):
    path = os.path.join(scratch_dir, "fact")
    quality.with_id_block(delivery, 1 << 20).write.partitionBy("id_block").parquet(path)
    before = ids(spark, path)
    block = next(name for name in sorted(os.listdir(path)) if name.startswith("id_block="))
    os.makedirs(os.path.join(path, "_retired-stopped"))
    shutil.move(os.path.join(path, block), os.path.join(path, "_retired-stopped", block))
    quality.run_upsert_blocks(spark, path, delivery.limit(5), 1 << 20)
    assert ids(spark, path) == before


def test_resume_stops_at_an_unreadable_target(spark, delivery, scratch_dir):
    path = os.path.join(scratch_dir, "target")
    os.makedirs(path)
    with open(os.path.join(path, "part-0.parquet"), "w") as broken:
        broken.write("not a table")
    with pytest.raises(Exception):
        quality.run_resume(spark, delivery, path)


def test_csv_keeps_outer_spaces(spark, scratch_dir):
    path = os.path.join(scratch_dir, "csv")
    write_csv(spark.createDataFrame([("  Ann ", "x")], "name string, other string"), path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "  Ann ,x" in text


def test_products_expand_into_all_variants(spark):
    rows = [(1, "fruit", "berry", "Straw", "small", "2.00"), (1, "fruit", "berry", "Straw", "large", "4.00"), (1, "fruit", "berry", "Black", "small", "2.00"),
            (2, "fruit", "berry", "Blue", "large", "4.00"), (2, "fruit", "apple", "Gala", None, "1.00")]
    products = spark.createDataFrame([(*r[:5], Decimal(r[5])) for r in rows],
                                     "store_id long, category string, subcategory string, product_name string, variant string, cost_price decimal(10,2)")
    got = catalog.expand_variants(products, catalog.variant_multipliers(products)).collect()
    assert sorted((r.store_id, r.product_name, r.variant) for r in got) == [
        (1, "Black", "large"), (1, "Black", "small"), (1, "Straw", "large"), (1, "Straw", "small"), (2, "Blue", "large"), (2, "Blue", "small"), (2, "Gala", "N/A")]
    cost = {(r.product_name, r.variant): float(r.cost_price) for r in got}
    assert cost["Black", "large"] == pytest.approx(4, abs=0.05) and cost["Blue", "small"] == pytest.approx(2, abs=0.05) and cost["Gala", "N/A"] == 1
    assert len({r.variant_product_id for r in got}) == len(got)
