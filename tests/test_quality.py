import os

import pytest
from pyspark.sql import functions as F

from aislekit.plans import quality
from aislekit.sources.tables import read_csv, write_csv
from tests.oracle import assert_matches

CASES = [
    (quality.load_dimension_tables, quality.LOAD_DIMENSION_TABLES_SQL),
    (quality.orphan_keys, quality.ORPHAN_KEYS_SQL),
    (quality.cascade_delete_store, quality.CASCADE_DELETE_STORE_SQL),
    (quality.upsert_order_lines, quality.UPSERT_ORDER_LINES_SQL),
    (quality.resume_line_load, quality.RESUME_LINE_LOAD_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "odd_root"])
def test_matches_sql(spark, request, which, fn, sql):
    root = request.getfixturevalue(which)
    assert_matches(fn(spark, root), root, sql)


def test_resume_with_low_id_keeps_order_and_repeats(spark, odd_root):
    lines = spark.read.parquet(os.path.join(odd_root, "order_lines.parquet"))
    rows = quality.lines_after(lines, 100).collect()
    ids = [(r.line_order_id, r.received_at) for r in rows]
    assert ids == sorted(ids) and all(i > 100 for i, _ in ids)
    assert len(rows) == lines.where("line_order_id > 100").count()


def test_merge_is_idempotent_and_order_free(spark, odd_root):
    lines = spark.read.parquet(os.path.join(odd_root, "order_lines.parquet"))
    cut = F.lit("2025-07-01").cast("timestamp_ntz")
    stored = lines.where(F.col("received_at") < cut)
    delivery = lines.where(F.col("received_at") >= cut)
    once = quality.merge_lines(stored, delivery)
    twice = quality.merge_lines(once, delivery)
    a, b = delivery.randomSplit([0.5, 0.5], seed=7)
    pieces = quality.merge_lines(quality.merge_lines(stored, b), a)
    key = sorted(tuple(r) for r in once.collect())
    assert key == sorted(tuple(r) for r in twice.collect())
    assert key == sorted(tuple(r) for r in pieces.collect())


def test_upsert_swap_and_rerun(spark, odd_root, scratch_dir):
    lines = spark.read.parquet(os.path.join(odd_root, "order_lines.parquet"))
    cut = F.lit("2025-07-01").cast("timestamp_ntz")
    path = os.path.join(scratch_dir, "facts")
    quality.latest_versions(lines.where(F.col("received_at") < cut)).write.parquet(path)
    delivery = lines.where(F.col("received_at") >= cut)
    quality.run_upsert(spark, path, delivery)
    first = sorted(tuple(r) for r in spark.read.parquet(path).collect())
    quality.run_upsert(spark, path, delivery)
    assert sorted(tuple(r) for r in spark.read.parquet(path).collect()) == first
    assert len(first) == lines.select("line_order_id").distinct().count()


def test_run_resume_appends_without_doubles(spark, odd_root, scratch_dir):
    lines = spark.read.parquet(os.path.join(odd_root, "order_lines.parquet"))
    target = os.path.join(scratch_dir, "loaded")
    lines.where("line_order_id <= 500").write.parquet(target)
    added = quality.run_resume(spark, lines, target)
    assert added == lines.where("line_order_id > 500").count()
    assert quality.run_resume(spark, lines, target) == 0
    assert spark.read.parquet(target).count() == lines.count()


def test_dimension_load_writes_and_reasons(spark, odd_root, scratch_dir):
    out = os.path.join(scratch_dir, "dims")
    quality.run_dimension_load(spark, odd_root, out)
    stores_rej = spark.read.parquet(os.path.join(out, "stores_rejected"))
    reasons = {x for r in stores_rej.select("reasons").collect() for x in r.reasons}
    assert any("region longer than 7" in x for x in reasons)
    counts = {r.table_name: r for r in quality.load_dimension_tables(spark, odd_root).collect()}
    for name in quality.DIMENSION_ORDER:
        assert spark.read.parquet(os.path.join(out, name)).count() == counts[name].rows_loaded


def test_csv_round_trip_with_commas_and_quotes(spark, scratch_dir):
    # Made-up customer rows for the test, with a comma and a quote in the name.
    df = spark.createDataFrame([(1, 'Ann "Jo", Smith', "a@b.example"), (2, "Bo", None)],
                               "customer_id BIGINT, name STRING, email STRING")
    path = os.path.join(scratch_dir, "csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())


def test_block_upsert_rewrites_only_touched_blocks(spark, odd_root, scratch_dir):
    lines = spark.read.parquet(os.path.join(odd_root, "order_lines.parquet"))
    cut = F.lit("2025-07-01").cast("timestamp_ntz")
    path = os.path.join(scratch_dir, "facts_by_block")
    small = 256
    quality.with_id_block(quality.latest_versions(lines.where(F.col("received_at") < cut)), small) \
        .write.partitionBy("id_block").parquet(path)
    delivery = lines.where(F.col("received_at") >= cut)
    blocks = quality.run_upsert_blocks(spark, path, delivery, small)
    all_blocks = {r[0] for r in quality.with_id_block(lines, small).select("id_block").distinct().collect()}
    assert set(blocks) <= all_blocks
    first = sorted(tuple(r) for r in spark.read.parquet(path).select(*quality.FACT_COLUMNS).collect())
    expect = sorted(tuple(r) for r in quality.merge_lines(lines.where(F.col("received_at") < cut), delivery)
                    .select(*quality.FACT_COLUMNS).collect())
    assert first == expect
    quality.run_upsert_blocks(spark, path, delivery, small)
    assert sorted(tuple(r) for r in spark.read.parquet(path).select(*quality.FACT_COLUMNS).collect()) == first
