"""Readers and writers.

Tables are stored one folder (or one Parquet file) per table under a root
folder. Readers always apply the declared schema; writers overwrite whole
tables or partitions so that rerunning a job replaces rather than appends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from aislekit.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: T.StructType | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """Scan one Parquet table under ``root`` with its declared schema.

    ``columns`` narrows the projection early; Catalyst would prune unused
    columns anyway, but an explicit list documents what a job reads.
    """
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if columns:
        df = df.select(*columns)
    return df


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str,
             header: bool = True) -> DataFrame:
    """Read delimited text with a header under a fixed schema (quotes escaped by doubling)."""
    return (spark.read.schema(schema)
            .option("header", str(header).lower())
            .option("quote", '"').option("escape", '"')
            .option("mode", "PERMISSIVE")
            .csv(path))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite") -> None:
    """Write Parquet; an overwrite replaces the whole table, with ``partition_by`` too.

    So a month that has lost its last line goes, and a line whose date was
    corrected doesn't stay in its old month as well. To replace only the
    partitions that ``df`` holds, use :func:`write_partitions`.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = (writer.partitionBy(*partition_by)
                  .option("partitionOverwriteMode", "static"))
    writer.parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace the partitions of a table that ``df`` holds rows for; all others stay.

    For incremental jobs: writing the same rows again leaves the same table.
    Rows are dealt by partition first, large partitions to several tasks, so
    that a small delivery leaves one file a partition and not one a task.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").partitionBy(*partition_by)
       .option("partitionOverwriteMode", "dynamic").parquet(path))


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _hadoop_fs(spark, path)
    return fs.exists(jpath)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that an incremental job keeps; empty before its first write."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def write_csv(df: DataFrame, path: str) -> None:
    """Delimited text with a header; values holding commas or quotes are quoted."""
    (df.write.mode("overwrite")
       .option("header", "true")
       .option("quote", '"').option("escape", '"')
       .option("quoteAll", "false")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def restore_retired(spark: SparkSession, path: str) -> None:
    """Bring back the table that a stopped :func:`replace_table_atomically` had moved aside.

    Does nothing if ``path`` exists. Of several retired versions the newest
    returns.
    """
    fs, target, jvm = _hadoop_fs(spark, path)
    if fs.exists(target):
        return
    retired = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.retired-*")) or []
    newest = max(retired, key=lambda status: (status.getModificationTime(), status.getPath().toString()), default=None)
    if newest is not None and not fs.rename(newest.getPath(), target):
        raise IOError(f"could not bring back {newest.getPath()} to {path}")


def replace_table_atomically(spark: SparkSession, df: DataFrame, path: str) -> str | None:
    """Write ``df`` beside ``path`` and swap it in with renames.

    Readers see either the old table or the new one, never a half-written
    folder; a stopped write leaves the old table in place, or beside it if it
    stopped between the renames, and :func:`restore_retired` brings that back. The previous
    version is kept beside the table (its folder name is returned) so that a
    bad merge can be rolled back; pruning old versions is left to the caller.
    """
    staging = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(staging)
    return swap_in(spark, staging, path)


def swap_in(spark: SparkSession, staging: str, path: str) -> str | None:
    """Move a finished folder to ``path``; what was there is kept beside it, and its new name returned."""
    fs, target, jvm = _hadoop_fs(spark, path)
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    retired = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}.retired-{uuid.uuid4().hex}")
    had_old = fs.exists(target)
    if had_old and not fs.rename(target, retired):
        raise IOError(f"could not move {path} aside")
    if not fs.rename(staged, target):
        if had_old:
            fs.rename(retired, target)
        raise IOError(f"could not move {staging} to {path}")
    return retired.toString() if had_old else None


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, int]:
    """Write several tables and bring them into ``folder`` together; returns the rows of each.

    Readers see all tables of one run or all of the run before. A run that
    stopped at any point is simply started again: what it left half-written
    isn't read, and ``folder`` keeps or gets back the tables it had. Tables
    without rows are written too. The versions before stay beside the folder;
    pruning them is left to the caller.
    """
    restore_retired(spark, folder)
    staging = f"{folder.rstrip('/')}.staging-{uuid.uuid4().hex}"
    for name, df in tables.items():
        write_table(df, f"{staging}/{name}")
    swap_in(spark, staging, folder)
    return {name: spark.read.schema(df.schema).parquet(f"{folder}/{name}").count() for name, df in tables.items()}


def load_tables(tables: list[tuple[str, DataFrame]], url: str, batch_size: int = 50_000,
                properties: dict[str, str] | None = None, writer=None) -> list[str]:
    """Append tables to a database over JDBC, parents first, in batched inserts.

    ``tables`` lists ``(table_name, frame)`` in load order (stores before the
    staff and products that reference them, products before till lines).
    Columns are matched to the target by name. Each frame is written by its
    own partitions in parallel, ``batch_size`` rows per insert batch; a
    failed table stops the load so children are never loaded without their
    parents. Returns the names loaded. ``writer`` replaces the JDBC write
    (used by tests, which run no database).
    """
    loaded = []
    for name, frame in tables:
        if writer is not None:
            writer(name, frame)
        else:
            (frame.write.mode("append").option("batchsize", str(int(batch_size)))
             .jdbc(url, name, properties=properties or {}))
        loaded.append(name)
    return loaded
