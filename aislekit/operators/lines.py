"""Till-line cleaning: latest version per line, load checks, return rule.

Till lines arrive late, repeated and corrected. The clean fact table keeps,
per ``line_order_id``, the row with the latest ``received_at`` (copies share
that time and are identical), then accepts it only if its quantity is 1 to 70
and its product exists. Older versions are superseded, not rejected; a
correction that fails the checks removes the line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.functions.dates import micros_between
from aislekit.operators.windows import join_spread

# Largest quantity a single till line may carry; larger lines are rejected.
LINE_LIMIT = 70
# A return counts only if logged strictly less than this many seconds after the sale.
RETURN_WINDOW_SECONDS = 604_800
# Sentinel return time meaning "not returned".
NO_RETURN = "1900-01-01 00:00:00"
# Into how many tasks :func:`deal_lines` deals the rows that one task scans.
DEALT = 4


def latest_versions(lines: DataFrame, key: str = "line_order_id",
                    version: str = "received_at", columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows that share ``key`` and ``version`` are identical copies, so taking
    ``max_by`` column by column yields one consistent row. Per-column
    ``max_by`` over fixed-width values keeps the aggregate a hash aggregate
    with a map-side partial step; a struct-valued ``max_by`` would force a
    sort-based aggregate. Text columns still work, through the slower path.
    """
    cols = [c for c in (columns or lines.columns) if c not in (key,)]
    picks = [F.max_by(F.col(c), F.col(version)).alias(c) for c in cols if c != version]
    if version in cols:
        picks.append(F.max(F.col(version)).alias(version))
    return lines.groupBy(key).agg(*picks).select(key, *cols)


def rejection_reason(quantity: Column, product_known: Column) -> Column:
    """Why a latest-version line is rejected, or NULL when it is accepted."""
    return (F.when(quantity.isNull(), "null quantity")
             .when(quantity < 1, "quantity below 1")
             .when(quantity > LINE_LIMIT, f"over {LINE_LIMIT}")
             .when(~product_known, "unknown product"))


def accepted(quantity: Column) -> Column:
    return quantity.isNotNull() & quantity.between(1, LINE_LIMIT)


def deal_lines(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Stored till lines dealt by ``line_order_id`` to as many tasks as the size of their table asks for.

    Otherwise the session fixes the number of tasks, and what each of them
    reads grows with the table; here it doesn't. An aggregate on the line
    needs no other shuffle. For tables read straight from storage, where a
    line comes a few times at most. ``columns`` names what to carry along
    with the line and its arrival time.
    """
    tasks = DEALT * max(lines.rdd.getNumPartitions(), 1)
    return lines.select(*dict.fromkeys(["line_order_id", "received_at", *columns])).repartition(tasks, "line_order_id")


def clean_lines(lines: DataFrame, products: DataFrame, columns: list[str] | None = None, attach: list[str] | None = None) -> DataFrame:
    """Accepted latest-version lines, with only ``columns`` carried along.

    ``attach`` names columns of ``products`` to add; they come from the same
    join on ``product_id`` that checks the product. Spark broadcasts the
    products when their estimated size is under the broadcast threshold;
    beyond it the lines of a hot product are spread over several tasks.
    """
    wanted = list(dict.fromkeys((columns or [c for c in lines.columns if c != "received_at"])))
    needed = list(dict.fromkeys(wanted + ["quantity", "product_id"]))
    latest = latest_versions(lines, columns=[c for c in needed if c != "line_order_id"])
    known = products.select("product_id", *(attach or [])).where(F.col("product_id").isNotNull())
    kept = join_spread(latest.where(accepted(F.col("quantity"))), known, "product_id", "inner" if attach else "left_semi")
    return kept.select(*[c for c in wanted if c in latest.columns], *(attach or []))


def with_return_rule(lines: DataFrame) -> DataFrame:
    """Keep a return only if logged under seven days after the sale.

    Otherwise ``return_time`` becomes NULL and ``money_return`` false; the
    1900-01-01 sentinel also means no return.
    """
    delay_us = micros_between(F.col("order_datetime"), F.col("return_time"))
    valid = ((F.col("return_time") != F.lit(NO_RETURN).cast("timestamp_ntz"))
             & (delay_us < F.lit(RETURN_WINDOW_SECONDS * 1_000_000)))
    valid = F.coalesce(valid, F.lit(False))
    return (lines
            .withColumn("money_return", F.when(valid, F.col("money_return")).otherwise(F.lit(False)))
            .withColumn("return_time", F.when(valid, F.col("return_time"))))


def split_lines(lines: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest versions split into (accepted, rejected with a ``reason``).

    The product flag comes from a left join with the distinct product ids, so
    both outputs share one aggregate and one join.
    """
    latest = latest_versions(lines, columns=[c for c in lines.columns if c != "line_order_id"])
    ids = (products.select("product_id").where(F.col("product_id").isNotNull()).distinct()
           .withColumn("_known", F.lit(True)))
    flagged = (join_spread(latest, ids, "product_id", "left")
               .withColumn("reason", rejection_reason(F.col("quantity"), F.coalesce(F.col("_known"), F.lit(False))))
               .drop("_known"))
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    bad = flagged.where(F.col("reason").isNotNull())
    return good, bad
