"""Load and integrity jobs: dimension loads, orphans, cascading deletes, merges, resumed loads."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.operators.lines import latest_versions
from aislekit.plans.common import table
from aislekit.sources.checks import flag_key_violations, length_violations, orphans, orphans_by_column, surviving
from aislekit.sources.schemas import FACT_COLUMNS, PRIMARY_KEYS, TEXT_LIMITS
from aislekit.sources.tables import replace_table_atomically, restore_retired, write_table

DIMENSION_ORDER = ["stores", "employees", "products", "customers"]
STORE_CHILDREN = ("employees", "products")
MERGE_CUTOFF = "2025-07-01 00:00:00"
LAST_LOADED_ID = 1000
DELETED_STORE = 1002


def conform(df: DataFrame, name: str, loaded_stores: DataFrame | None = None) -> DataFrame:
    """Add ``reasons``: every load rule the row breaks (empty when it loads).

    Rules: text no longer than its declared limit; primary key present and
    held by no other row; for staff and products, a non-NULL store that was
    loaded. Keys are checked with one grouped aggregate joined back.
    """
    key = PRIMARY_KEYS[name]
    flagged = flag_key_violations(df, key)
    reasons = [length_violations(flagged, TEXT_LIMITS.get(name, {})),
               F.array(F.when(~F.col("_key_ok"), F.lit(f"{key} missing or repeated")))]
    if loaded_stores is not None and name in STORE_CHILDREN:
        known = loaded_stores.select("store_id").distinct().withColumn("_store_ok", F.lit(True))
        flagged = flagged.join(F.broadcast(known), "store_id", "left")
        reasons.append(F.array(F.when(F.col("store_id").isNotNull() & F.col("_store_ok").isNull(),
                                      F.lit("unknown store_id"))))
    all_reasons = F.filter(F.concat(*reasons), lambda r: r.isNotNull())
    out = flagged.withColumn("reasons", all_reasons).drop("_key_ok")
    return out.drop("_store_ok") if "_store_ok" in out.columns else out


def load_dimensions(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Each dimension table with its ``reasons``; stores are conformed first."""
    stores = conform(table(spark, root, "stores"), "stores")
    loaded_stores = stores.where(F.size("reasons") == 0)
    out = {"stores": stores}
    for name in DIMENSION_ORDER[1:]:
        out[name] = conform(table(spark, root, name), name, loaded_stores)
    return out


def load_dimension_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, loaded and rejected per dimension table."""
    parts = []
    for name, df in load_dimensions(spark, root).items():
        parts.append(df.agg(F.count(F.lit(1)).alias("rows_read"),
                            F.count_if(F.size("reasons") == 0).alias("rows_loaded"))
                     .select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded",
                             (F.col("rows_read") - F.col("rows_loaded")).alias("rows_rejected")))
    return reduce(DataFrame.unionByName, parts)


def run_dimension_load(spark: SparkSession, root: str, out_root: str) -> None:
    """Write loaded rows as four tables (stores first) and rejected rows with their reasons.

    Each table is overwritten, so a rerun replaces rather than appends.
    """
    for name, df in load_dimensions(spark, root).items():
        write_table(df.where(F.size("reasons") == 0).drop("reasons"), f"{out_root}/{name}")
        write_table(df.where(F.size("reasons") > 0), f"{out_root}/{name}_rejected")


REFERENCES = [
    ("employees", "store_id", "stores", "store_id"),
    ("products", "store_id", "stores", "store_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("order_lines", "customer_id", "customers", "customer_id"),
    ("order_lines", "cashier_id", "employees", "emp_id"),
    ("order_lines", "store_id", "stores", "store_id"),
]


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Every non-NULL reference with no parent row, with the number of child rows holding it.

    Each child table is scanned once: all of its reference columns are
    checked together against their parents' keys.
    """
    parts = []
    children = {}
    for child, col, parent, key in REFERENCES:
        children.setdefault(child, {})[col] = table(spark, root, parent).select(key)
    for child, parents in children.items():
        if len(parents) == 1:
            (col, keys), = parents.items()
            o = orphans(table(spark, root, child), col, keys, keys.columns[0]) \
                .withColumn("child_column", F.lit(col))
        else:
            o = orphans_by_column(table(spark, root, child), parents)
        parts.append(o.select(F.lit(child).alias("child_table"), "child_column",
                              F.col("orphan_value").cast("long"), "row_count"))
    return reduce(DataFrame.unionByName, parts)


def cascade_after_store_delete(spark: SparkSession, root: str, store_id: int = DELETED_STORE) -> dict[str, DataFrame]:
    """Surviving rows of stores, employees, products and order lines after deleting a store.

    Employees and products go with their store; order lines go only with
    their product. NULL references survive.
    """
    stores = table(spark, root, "stores")
    gone_stores = stores.where(F.col("store_id") == store_id).select("store_id")
    products = table(spark, root, "products")
    gone_products = products.join(gone_stores, "store_id", "left_semi").select("product_id")
    return {
        "stores": stores.where(~F.col("store_id").eqNullSafe(F.lit(store_id))),
        "employees": surviving(table(spark, root, "employees"), "store_id", gone_stores),
        "products": surviving(products, "store_id", gone_stores),
        "order_lines": surviving(table(spark, root, "order_lines"), "product_id", gone_products),
    }


def cascade_delete_store(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after deleting store 1002 with cascading deletes."""
    stores = table(spark, root, "stores")
    products = table(spark, root, "products")
    gone = F.lit(DELETED_STORE)
    gone_products = (products.where(F.col("store_id") == gone).select("product_id").distinct()
                     .withColumn("_gone", F.lit(True)))
    lines = table(spark, root, "order_lines").select("product_id").join(gone_products, "product_id", "left")
    # One pass per table: all rows counted, deleted rows counted beside them.
    counts = {
        "stores": stores.agg(F.count(F.lit(1)).alias("b"), F.count_if(F.col("store_id") == gone).alias("d")),
        "employees": table(spark, root, "employees").agg(F.count(F.lit(1)).alias("b"),
                                                         F.count_if(F.col("store_id") == gone).alias("d")),
        "products": products.agg(F.count(F.lit(1)).alias("b"), F.count_if(F.col("store_id") == gone).alias("d")),
        "order_lines": lines.agg(F.count(F.lit(1)).alias("b"), F.count_if(F.col("_gone").isNotNull()).alias("d")),
    }
    parts = [c.select(F.lit(name).alias("table_name"), F.col("b").alias("rows_before"),
                      (F.col("b") - F.col("d")).alias("rows_after"), F.col("d").alias("rows_deleted"))
             for name, c in counts.items()]
    return reduce(DataFrame.unionByName, parts)


def write_cascade_survivors(spark: SparkSession, root: str, out_root: str, store_id: int = DELETED_STORE) -> None:
    for name, df in cascade_after_store_delete(spark, root, store_id).items():
        write_table(df, f"{out_root}/{name}")


def merge_lines(stored: DataFrame, delivery: DataFrame) -> DataFrame:
    """One row per ``line_order_id``: the latest ``received_at`` among stored and delivered rows.

    Merging is a union followed by the latest-version aggregate, so it is
    idempotent and order-free: applying a delivery twice, or in pieces in
    any order, gives the same table.
    """
    return latest_versions(stored.unionByName(delivery), columns=FACT_COLUMNS).select(*FACT_COLUMNS)


def upsert_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Merge the lines received from 2025-07-01 into the table stored before then."""
    lines = table(spark, root, "order_lines")
    cutoff = F.lit(MERGE_CUTOFF).cast("timestamp_ntz")
    stored = latest_versions(lines.where(F.col("received_at") < cutoff), columns=FACT_COLUMNS)
    return merge_lines(stored.select(*FACT_COLUMNS), lines.where(F.col("received_at") >= cutoff))


def run_upsert(spark: SparkSession, fact_path: str, delivery: DataFrame) -> str | None:
    """Merge a delivery into the stored fact table and swap the result in atomically.

    The merged table is written beside the old one and renamed into place;
    a merge that was stopped at any point simply runs again.
    """
    restore_retired(spark, fact_path)
    stored = spark.read.parquet(fact_path).select(*FACT_COLUMNS)
    return replace_table_atomically(spark, merge_lines(stored, delivery.select(*FACT_COLUMNS)), fact_path)


ID_BLOCK = 1 << 20


def with_id_block(df: DataFrame, block_size: int = ID_BLOCK) -> DataFrame:
    """Add ``id_block``: the range of ``block_size`` line ids the row belongs to."""
    return df.withColumn("id_block", F.expr(f"line_order_id div {int(block_size)}"))


def restore_blocks(spark: SparkSession, fact_path: str) -> None:
    """Bring back every block that a stopped merge had moved aside and not yet replaced."""
    path_cls = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path_cls(fact_path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    aside = fs.globStatus(path_cls(f"{fact_path.rstrip('/')}/_retired-*/id_block=*")) or []
    for status in sorted(aside, key=lambda s: s.getModificationTime(), reverse=True):
        target = path_cls(fact_path, status.getPath().getName())
        if not fs.exists(target) and not fs.rename(status.getPath(), target):
            raise IOError(f"could not bring back {status.getPath()}")


def run_upsert_blocks(spark: SparkSession, fact_path: str, delivery: DataFrame, block_size: int = ID_BLOCK) -> list[int]:
    """Merge a delivery into a fact table stored by ``id_block``, rewriting only the blocks it touches.

    New lines mostly fall in the newest blocks and corrections in a few old
    ones, so a delivery costs the blocks it touches, not the whole table. The
    touched blocks are merged into a staging folder (ignored by readers, its
    name starts with ``_``) and each is swapped in with renames; the old block
    is kept beside it under ``_retired``. Merging is idempotent, so a merge
    stopped between two swaps is finished by running it again. Returns the
    touched blocks.
    """
    restore_blocks(spark, fact_path)
    d = with_id_block(delivery.select(*FACT_COLUMNS), block_size)
    blocks = sorted(r[0] for r in d.select("id_block").distinct().collect())
    if not blocks:
        return []
    stored = spark.read.parquet(fact_path).where(F.col("id_block").isin(blocks)).select(*FACT_COLUMNS)
    merged = with_id_block(merge_lines(stored, d.select(*FACT_COLUMNS)), block_size)
    run = uuid.uuid4().hex
    staging = f"{fact_path.rstrip('/')}/_staging-{run}"
    merged.write.partitionBy("id_block").parquet(staging)
    jvm = spark.sparkContext._jvm
    path_cls = jvm.org.apache.hadoop.fs.Path
    fs = path_cls(fact_path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    retired = path_cls(f"{fact_path.rstrip('/')}/_retired-{run}")
    fs.mkdirs(retired)
    for b in blocks:
        part = f"id_block={b}"
        target, staged = path_cls(f"{fact_path.rstrip('/')}/{part}"), path_cls(f"{staging}/{part}")
        if fs.exists(target) and not fs.rename(target, path_cls(f"{retired.toString()}/{part}")):
            raise IOError(f"could not move {target} aside")
        if not fs.rename(staged, target):
            raise IOError(f"could not move {staged} to {target}")
    return blocks


def lines_after(lines: DataFrame, last_id: int) -> DataFrame:
    """Rows with an id above ``last_id``, in id then arrival order (repeats kept)."""
    return lines.where(F.col("line_order_id") > F.lit(last_id)).orderBy("line_order_id", "received_at")


def resume_line_load(spark: SparkSession, root: str) -> DataFrame:
    """Till lines above the last loaded id (1000), in id order."""
    return lines_after(table(spark, root, "order_lines"), LAST_LOADED_ID).select(*FACT_COLUMNS)


def run_resume(spark: SparkSession, source: DataFrame, target_path: str) -> int:
    """Append the source rows above the highest id already in the target; returns rows appended.

    The last loaded id is read from the target itself, so a rerun after a
    stop starts exactly where the stored rows end. Rows sharing the last
    stored id are never split between two runs, because each run appends
    whole id ranges in a single write job.
    """
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target_path)
    stored = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
    last = spark.read.parquet(target_path).agg(F.max("line_order_id")).first()[0] if stored else None
    rows = source if last is None else source.where(F.col("line_order_id") > F.lit(last))
    rows = rows.select(*FACT_COLUMNS).cache()
    n = rows.count()
    if n:
        rows.write.mode("append").parquet(target_path)
    rows.unpersist()
    return n


LOAD_DIMENSION_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE ok) AS rows_loaded,
  count(*) FILTER (WHERE NOT ok) AS rows_rejected FROM (
  SELECT ({' AND '.join([f"coalesce(length({c}) <= {n}, true)" for c, n in TEXT_LIMITS[t].items()])}
    AND {PRIMARY_KEYS[t]} IS NOT NULL
    AND (SELECT count(*) FROM {t} x WHERE x.{PRIMARY_KEYS[t]} = {t}.{PRIMARY_KEYS[t]}) = 1
    {"AND (store_id IS NULL OR store_id IN (SELECT store_id FROM good_stores))" if t in STORE_CHILDREN else ""}) AS ok
  FROM {t})"""
    for t in DIMENSION_ORDER)
LOAD_DIMENSION_TABLES_SQL = ("WITH good_stores AS (SELECT store_id FROM stores WHERE "
                             + " AND ".join(f"coalesce(length({c}) <= {n}, true)" for c, n in TEXT_LIMITS["stores"].items())
                             + " AND store_id IS NOT NULL AND store_id IN (SELECT store_id FROM stores GROUP BY store_id HAVING count(*) = 1)) "
                             + LOAD_DIMENSION_TABLES_SQL)

ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS child_table, '{col}' AS child_column, CAST({col} AS BIGINT) AS orphan_value, count(*) AS row_count
  FROM {c} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL) GROUP BY {col}"""
    for c, col, p, k in REFERENCES)

CASCADE_DELETE_STORE_SQL = f"""
WITH gp AS (SELECT product_id FROM products WHERE store_id = {DELETED_STORE}),
t AS (
  SELECT 'stores' AS table_name, (SELECT count(*) FROM stores) AS rows_before,
         (SELECT count(*) FROM stores WHERE store_id IS DISTINCT FROM {DELETED_STORE}) AS rows_after
  UNION ALL SELECT 'employees', (SELECT count(*) FROM employees),
         (SELECT count(*) FROM employees WHERE store_id IS NULL OR store_id <> {DELETED_STORE})
  UNION ALL SELECT 'products', (SELECT count(*) FROM products),
         (SELECT count(*) FROM products WHERE store_id IS NULL OR store_id <> {DELETED_STORE})
  UNION ALL SELECT 'order_lines', (SELECT count(*) FROM order_lines),
         (SELECT count(*) FROM order_lines WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM gp)))
SELECT table_name, rows_before, rows_after, rows_before - rows_after AS rows_deleted FROM t"""

UPSERT_ORDER_LINES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY line_order_id ORDER BY received_at DESC) AS rn FROM order_lines) WHERE rn = 1"""

RESUME_LINE_LOAD_SQL = f"""
SELECT * FROM order_lines WHERE line_order_id > {LAST_LOADED_ID} ORDER BY line_order_id, received_at"""
