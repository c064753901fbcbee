"""The perishable-stock ledger, kept current from a stream of till lines and stock events.

A day closes once the latest sale seen is 14 days past its end. Its demand is
final then, and the day is folded onto each product's position: received,
purged and gone units. Rows that arrive for a closed day are kept apart as
late and change nothing.

The stream's state lives in tables beside the ledger, all partitioned by
micro-batch, so a batch that runs again after a stop replaces what it wrote:

``rows``       every delivered row by month, marked as late or not
``ledger``     the ledger rows of the days that the batch closed
``positions``  each product's position after them
``progress``   one row a batch: the latest sale and the last closed day

Only open days are read again. Corrections are settled by grouping on the
line, demand is summed in the tasks before it's dealt by product, and a
product's state is three numbers, so a best seller costs no more than others.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.operators import inventory as inv
from aislekit.operators.lines import clean_lines
from aislekit.sources.staging import materialize
from aislekit.sources.tables import read_stored, write_partitions

#: How long a day stays open for late lines.
DELAY = dt.timedelta(days=14)
#: A day before all sales.
BEGINNING = dt.date(1900, 1, 1)

EVENT_SCHEMA = "product_id BIGINT, kind STRING, day DATE, units BIGINT"
ROWS = ("kind STRING, line_order_id BIGINT, product_id BIGINT, order_datetime TIMESTAMP_NTZ, quantity BIGINT, "
        "received_at TIMESTAMP_NTZ, day DATE, late BOOLEAN, month DATE, batch_id BIGINT")
LEDGER = ("product_id BIGINT, day DATE, received BIGINT, expired BIGINT, demand BIGINT, sold BIGINT, short BIGINT, "
          "on_hand BIGINT, batch_id BIGINT")
POSITIONS = "product_id BIGINT, p BIGINT, r BIGINT, e BIGINT, batch_id BIGINT"
PROGRESS = "latest TIMESTAMP_NTZ, closed_through DATE, positions_of BIGINT, batch_id BIGINT"


@dataclass
class Progress:
    """How far the ledger had come: the latest sale, the last closed day and the batch with the positions after it."""

    latest: dt.datetime | None = None
    closed_through: dt.date = BEGINNING
    positions_of: int = -1


def stock_events(ranged: DataFrame) -> DataFrame:
    """Receipt rows (restock day, units) and purge rows (purge day, units) from ranged batches."""
    receipts = ranged.select("product_id", F.lit("receipt").alias("kind"), F.col("restock_date").alias("day"),
                             F.col("quantity").cast("long").alias("units"))
    purges = ranged.where(F.col("purge_day").isNotNull()).select(
        "product_id", F.lit("purge").alias("kind"), F.col("purge_day").alias("day"),
        F.col("quantity").cast("long").alias("units"))
    return receipts.unionByName(purges)


def ledger_input(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Till lines and stock events in one stream of rows."""
    sales = lines.select(F.lit("line").alias("kind"), "line_order_id", "product_id", "order_datetime",
                         F.col("quantity").cast("long").alias("quantity"), "received_at", F.to_date("order_datetime").alias("day"))
    stock = events.select("kind", "product_id", F.col("units").alias("quantity"), "day")
    return sales.unionByName(stock, allowMissingColumns=True)


def progress_before(spark: SparkSession, folder: str, batch_id: int | None = None) -> Progress:
    """The state that the batches before ``batch_id`` left, or all of them."""
    steps = read_stored(spark, f"{folder}/progress", PROGRESS)
    if batch_id is not None:
        steps = steps.where(F.col("batch_id") < batch_id)
    last = steps.orderBy(F.desc("batch_id")).first()
    return Progress(last.latest, last.closed_through, last.positions_of) if last else Progress()


def positions(spark: SparkSession, folder: str, at: Progress) -> DataFrame:
    return read_stored(spark, f"{folder}/positions", POSITIONS).where(F.col("batch_id") == at.positions_of).drop("batch_id")


def open_states(spark: SparkSession, folder: str, products: DataFrame, at: Progress, batch_id: int | None = None,
                through: dt.date | None = None) -> DataFrame:
    """Day states of the days that were open at ``at``, up to ``through``, from the rows of the batches up to ``batch_id``."""
    rows = read_stored(spark, f"{folder}/rows", ROWS).where(F.col("month") >= F.lit(at.closed_through.replace(day=1)))
    rows = rows.where((F.col("day") > F.lit(at.closed_through)) & ~F.col("late"))
    if batch_id is not None:
        rows = rows.where(F.col("batch_id") <= batch_id)
    sales = clean_lines(rows.where("kind = 'line'"), products, ["line_order_id", "product_id", "day", "quantity"])
    moves = (sales.select("product_id", "day", F.col("quantity").alias("d"))
             .unionByName(rows.where("kind = 'receipt'").select("product_id", "day", F.col("quantity").alias("r_inc")), allowMissingColumns=True)
             .unionByName(rows.where("kind = 'purge'").select("product_id", "day", F.col("quantity").alias("e_inc")), allowMissingColumns=True))
    if through is not None:
        moves = moves.where(F.col("day") <= F.lit(through))
    return inv.ledger_states(inv.sum_product_days(moves), start=positions(spark, folder, at))


def advance(batch: DataFrame, batch_id: int, products: DataFrame, folder: str) -> None:
    """Take in one micro-batch and close the days whose time has come."""
    spark, before = batch.sparkSession, progress_before(batch.sparkSession, folder, batch_id)
    late = F.coalesce(F.col("day") <= F.lit(before.closed_through), F.lit(False))
    rows = batch.withColumns({"late": late, "month": F.trunc("day", "month"), "batch_id": F.lit(batch_id).cast("long")})
    write_partitions(rows, f"{folder}/rows", ["month", "batch_id"])
    seen = read_stored(spark, f"{folder}/rows", ROWS).where(F.col("batch_id") == batch_id).agg(F.max("order_datetime")).first()[0]
    after = Progress(max(filter(None, [before.latest, seen]), default=None), before.closed_through, before.positions_of)
    through = (after.latest - DELAY).date() - dt.timedelta(days=1) if after.latest else BEGINNING
    if through > before.closed_through:
        states = materialize(open_states(spark, folder, products, before, batch_id, through))
        mark = F.lit(batch_id).cast("long").alias("batch_id")
        write_partitions(inv.ledger(states).select("*", mark), f"{folder}/ledger", ["batch_id"])
        write_partitions(inv.closing_positions(states, positions(spark, folder, before)).select("*", mark), f"{folder}/positions", ["batch_id"])
        after = Progress(after.latest, through, batch_id)
    step = spark.createDataFrame([(after.latest, after.closed_through, after.positions_of, batch_id)], PROGRESS)
    write_partitions(step, f"{folder}/progress", ["batch_id"])


def closed_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger rows of all closed days. They never change."""
    return read_stored(spark, f"{folder}/ledger", LEDGER).drop("batch_id")


def whole_ledger(spark: SparkSession, folder: str, products: DataFrame) -> DataFrame:
    """The closed days, and the open ones as they stand; at the end of the feed those are final too."""
    return closed_ledger(spark, folder).unionByName(inv.ledger(open_states(spark, folder, products, progress_before(spark, folder))))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every row that came for a day that was closed, with the batch it came in."""
    return read_stored(spark, f"{folder}/rows", ROWS).where("late").drop("late", "month")


def late_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows came too late, by kind, product and day."""
    return late_rows(spark, folder).groupBy("kind", "product_id", "day").agg(F.count(F.lit(1)).alias("rows"))


def start_ledger(lines: DataFrame, products: DataFrame, events: DataFrame, folder: str, checkpoint: str,
                 trigger: dict | None = None):
    """Start the ledger stream over its tables in ``folder``; returns the running ``StreamingQuery``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        advance(batch, batch_id, products, folder)

    writer = ledger_input(lines, events).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
