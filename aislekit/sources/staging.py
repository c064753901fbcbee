"""Compute-once staging for DataFrames that several branches of a plan read."""

from __future__ import annotations

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Paths of the tables that this program has staged and not yet released.
STAGED: list[str] = []


def staging_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named on the session, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


def shared_folder(spark: SparkSession) -> str:
    """The folder for staged tables: the one that the cluster names in ``spark.checkpoint.dir``.

    Only a local session without one gets a temporary folder. On a cluster the
    setting is required, because files on one machine are lost with it.
    """
    if root := staging_root(spark):
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="aislekit-staged-"))
    return spark.sparkContext.getCheckpointDir()


def staged_path(spark: SparkSession) -> str:
    """A new path in the shared folder; what is written there goes with :func:`release_staged`."""
    path = f"{shared_folder(spark)}/aislekit-stage-{uuid.uuid4().hex}"
    if not STAGED:
        atexit.register(release_staged, spark)
    STAGED.append(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage before several branches read it.

    Without this, every branch of a plan that reuses a DataFrame recomputes
    it from the raw scan (for till lines: the latest-version shuffle each
    time). The rows go to a Parquet table in the shared folder and are read
    back: columnar, compressed, prunable, and safe from executor loss.
    ``DataFrame.checkpoint`` would compute them twice. The returned DataFrame
    reads the table lazily, so it stays until :func:`release_staged`, which
    also runs when the program ends.
    """
    spark = df.sparkSession
    path = staged_path(spark)
    df.write.mode("error").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_staged(spark: SparkSession) -> None:
    """Delete the tables that :func:`materialize` staged in this program. Results that read them must be written first."""
    jvm = spark.sparkContext._jvm
    while STAGED and jvm is not None:
        path = jvm.org.apache.hadoop.fs.Path(STAGED.pop())
        path.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(path, True)


def literal_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small constant table built inside the JVM (``inline`` over typed literals).

    Unlike ``createDataFrame`` on Python rows, the plan needs no Python worker
    to scan it, and Catalyst sees the rows as a local relation it can fold
    and broadcast.
    """
    from pyspark.sql import functions as F

    from aislekit.sources.schemas import _schema

    fields = _schema(schema).fields
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, fields)]) for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
