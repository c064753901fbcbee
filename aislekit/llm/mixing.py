"""Mix sources to target weights, measured in words.

Each source gets a target number of words. Whole epochs of a source come
first (every document once per epoch); the rest of the target is filled by
weighted sampling without replacement after Efraimidis and Spirakis: each
document draws an exponential key divided by its quality weight, and the
documents with the smallest keys are taken until the target is reached.

Nothing sorts a whole source. Keys fall into cells of a fixed grid; sums per
cell tell which cells are taken whole and which single cell holds the end of
the selection, and only that cell's documents are sorted. No cell holds more
than about one part in 4,000 of a source, however large the source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislekit.llm.tokens import broadcast_if_small, count_chars, word_count
from aislekit.sources.staging import materialize

SYMBOLS = "#*$%&|<>"
CELLS = 4096


def symbol_weight(text: Column, size: Column) -> Column:
    """Quality weight in (0.1, 1]: falls with the symbols per word of the text."""
    return F.greatest(F.lit(0.1), 1 / (1 + F.coalesce(count_chars(text, SYMBOLS), F.lit(0)) / F.greatest(size, F.lit(1))))


def source_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target``: ``share`` of all words, dealt by ``weight`` under a cap.

    ``sources`` has one row per source with ``source_size`` and ``weight``.
    No target exceeds ``max_repeats`` times its source's size; what a capped
    source gives up goes to the others by weight, until none is above its cap.
    """
    cap, weight = F.col("source_size") * F.lit(float(max_repeats)), F.col("weight")
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * share
    level = 0.0
    while True:
        capped = cap <= F.lit(level) * weight
        fixed, open_weight = sources.agg(F.sum(F.when(capped, cap)), F.sum(F.when(~capped, weight))).first()
        if not open_weight:
            return sources.withColumn("target", cap)
        raised = (total - (fixed or 0.0)) / open_weight
        if raised <= level:
            return sources.withColumn("target", F.least(cap, F.lit(level) * weight))
        level = raised


def mix_sources(docs: DataFrame, source_weight: Column, share: float = 1.0, max_repeats: float = 2.0,
                quality: Column | None = None, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. ``source_weight`` is evaluated over one row per source with the
    columns ``source`` and ``position`` (1-based, by code point, NULL last).
    ``quality`` is a positive weight per document, at most 1.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` (its
    words), ``source_size``, ``target`` (of its source), ``taken`` (its words
    times its repeats) and ``text_hash``. NULL sources form a source of their
    own. NULL and empty texts have size 0 and take nothing. Repeated rows are
    drawn with the same key and may be taken in different numbers. An empty
    table gives an empty result. The draw depends only on the row and the
    seed, so reruns agree.
    """
    size = word_count(F.col("text"))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text_hash"), 11) + 0.5) / F.lit(2.0 ** 53)
    sized = materialize(
        docs.select("doc_id", "source", size.alias("size"), F.xxhash64("text").alias("text_hash"),
                    (quality if quality is not None else symbol_weight(F.col("text"), size)).alias("quality"))
        .withColumn("key", -F.log(draw) / F.col("quality"))
        .withColumn("cell", F.floor(F.log1p("key") * CELLS))
        .drop("quality"))

    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    sources = materialize(sized.groupBy("source").agg(F.sum("size").alias("source_size"))
                           .withColumn("position", position).withColumn("weight", source_weight.cast("double"))
                           .select("source", "source_size", "weight"))
    budgets = (source_targets(sources, share, max_repeats)
               .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))

    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (sized.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
             .withColumn("offset", F.coalesce(F.sum("cell_size").over(before), F.lit(0))))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    # The one cell of each source in which the running total passes what is left of the target.
    edge = (cells.join(budgets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
            .where((F.col("offset") <= F.col("rest")) & (F.col("offset") + F.col("cell_size") > F.col("rest")))
            .select("source", F.col("cell").alias("edge_cell"), "offset"))
    plan = materialize(budgets.join(edge.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")), "left")
                        .select("source", "source_size", "target", "epochs", "rest", "edge_cell", "offset"))

    planned = sized.join(broadcast_if_small(plan.withColumnRenamed("source", "_source")),
                         F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    on_edge = F.coalesce(F.col("cell") == F.col("edge_cell"), F.lit(False))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("key", "doc_id", "text_hash")
                                 .rowsBetween(Window.unboundedPreceding, 0))
    # A document is taken if more than half of it lies within the target.
    inside = planned.where(on_edge).withColumn("extra", F.col("offset") + running - F.col("size") / 2 < F.col("rest"))
    outside = planned.where(~on_edge).withColumn("extra", (F.col("rest") > 0) & F.coalesce(F.col("cell") < F.col("edge_cell"), F.lit(False)))
    return (outside.unionByName(inside)
            .select("doc_id", "source", "size", "source_size", "target",
                    (F.col("size") * (F.col("epochs") + F.col("extra").cast("int"))).cast("long").alias("taken"), "text_hash"))
