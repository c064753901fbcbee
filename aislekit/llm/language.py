"""Identify the language of texts by fusing several kinds of evidence (Bayes' rule).

A naive Bayes model over letter trigrams gives the likelihood of the text.
Three more pieces of evidence join it: the language that the markup declares,
weighted by how often such declarations agree with the texts; and what else
comes from the same host, smoothed towards the ending of its address and that
towards the whole corpus. The counts come from grouped aggregation over all
rows, so a host says little until it has many texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from aislekit.llm.repeats import texts_in_chunks
from aislekit.llm.tokens import broadcast_if_small
from aislekit.sources.staging import materialize

#: Different texts per language that the trigram model is fitted on at most, chosen by a hash of their content.
TRAIN_TEXTS = 300
SLOTS = 1 << 15
SMOOTHING = 10.0

#: Neighbouring trigrams repeat what the others say, so each counts as this part of an observation.
TRIGRAM_WEIGHT = 0.2

#: Languages whose likelihoods a task holds at a time, and trigrams that it looks up at a time.
BLOCK = 64
PIECE = 1 << 18


def trigram_slots(data: np.ndarray) -> np.ndarray:
    """Slot of the three bytes from every position; A-Z count as small letters."""
    low = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.int64)
    return ((low[:-2] * 961 + low[1:-1] * 31 + low[2:]) * 40503 >> 4) & (SLOTS - 1)


def fit_trigrams(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-likelihood of every slot in each, from columns ``text`` and ``lang``.

    The texts are picked by their hashes alone, for all languages at once;
    only then are the picked ones read.
    """
    labelled = labelled.where("lang is not null").select("lang", "text", F.xxhash64("text").alias("place"))
    languages = sorted(row.lang for row in labelled.select("lang").distinct().collect())
    counts = np.full((SLOTS, max(len(languages), 1)), 0.5)
    column = {name: i for i, name in enumerate(languages)}
    usable = labelled.where(F.length("text") <= 100_000)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    picked = materialize(usable.select("lang", "place").distinct().withColumn("rank", rank).where(F.col("rank") <= TRAIN_TEXTS).select("lang", "place"))
    sample = usable.join(broadcast_if_small(picked), ["lang", "place"], "left_semi").groupBy("lang", "place").agg(F.min("text").alias("text"))
    for row in materialize(sample).toLocalIterator():
        data = np.frombuffer(row.text.encode(), np.uint8)
        if len(data) > 2:
            np.add.at(counts[:, column[row.lang]], trigram_slots(data), 1)
    return languages, np.log(counts / counts.sum(0)).astype(np.float32)


def likelihoods(rows: DataFrame, table: np.ndarray) -> DataFrame:
    """Add ``fit``, the log-likelihood of ``text`` in each language, in place of ``text`` (the last column).

    The languages are scored in blocks of table columns. Each block is sent to
    the executors on its own and read only while it is used, so the memory of a
    task doesn't grow with the number of languages.
    """
    names = rows.columns[:-1]
    schema = StructType([*rows.schema.fields[:-1], StructField("fit", ArrayType(DoubleType()))])
    context = rows.sparkSession.sparkContext
    blocks = [context.broadcast(np.ascontiguousarray(table[:, i:i + BLOCK])) for i in range(0, table.shape[1], BLOCK)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = blocks[0].value if len(blocks) == 1 else None
        for batch in batches:
            parts = []
            for block in blocks:
                part = kept if kept is not None else block.load_from_path(block._path)
                fits = np.zeros((batch.num_rows, part.shape[1]))
                for first, data, bounds in texts_in_chunks(batch.column(len(names))):
                    for row, (a, b) in enumerate(zip(bounds[:-1], bounds[1:]), first):
                        for at in range(a, b - 2, PIECE):
                            fits[row] += part[trigram_slots(data[at:min(at + PIECE + 2, b)])].sum(0, dtype=np.float64)
                parts.append(fits * TRIGRAM_WEIGHT)
            fits = np.hstack(parts)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(fits) + 1) * fits.shape[1], pa.int32()), pa.array(fits.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], [*names, "fit"])

    return rows.mapInArrow(run, schema)


def identify_language(texts: DataFrame, labelled: DataFrame) -> DataFrame:
    """The most probable language of every row of ``texts``.

    ``texts`` has ``text``, ``host``, ``ending`` (the last part of the host's
    address) and ``declared`` (a language code), each of which may be NULL,
    and any other columns, which are returned, whatever their names; only
    ``language`` and ``probability`` are replaced. ``labelled`` has ``text`` and
    ``lang``. Adds ``language`` and ``probability``. NULL and empty texts are
    judged by the other evidence. Without labelled texts the language is NULL.
    """
    languages, table = fit_trigrams(labelled)
    kept = [c for c in texts.columns if c not in ("text", "language", "probability")]
    if not languages:
        return texts.select(*kept, F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"))
    # The caller's columns travel in one struct, so their names can't clash with those used here.
    rows = materialize(likelihoods(texts.select(F.struct(*kept).alias("row"), "host", "ending", "declared", F.coalesce("text", F.lit("")).alias("text")), table))
    n = len(languages)
    names = F.array(*[F.lit(x) for x in languages])
    best = lambda scores: F.element_at(names, F.array_position(scores, F.array_max(scores)).cast("int"))
    guessed = rows.select("host", "ending", "declared", best(F.col("fit")).alias("guess"))
    tally = [F.sum((F.col("guess") == x).cast("double")) for x in languages]

    def smoothed(counts, parent):
        """Shares per language, drawn towards those of the parent."""
        total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x) + SMOOTHING
        return F.transform(counts, lambda x, i: (x + SMOOTHING * F.get(parent, i)) / total)

    by_host = materialize(guessed.groupBy("host", "ending").agg(F.array(*tally).alias("of_host")))
    sums = lambda name: F.array(*[F.sum(F.get(name, i)) for i in range(n)])
    by_ending = materialize(by_host.groupBy("ending").agg(sums("of_host").alias("of_ending")))
    everywhere = [x or 0.0 for x in (by_host.agg(sums("of_host")).first()[0] or [])]
    flat = F.array(*[F.lit((x + 1) / (sum(everywhere) + n)) for x in everywhere])
    priors = materialize(by_host.join(by_ending.withColumnRenamed("ending", "_ending"), F.col("ending").eqNullSafe(F.col("_ending")))
                         .select(F.col("host").alias("_host"), F.col("ending").alias("_ending"), smoothed(F.col("of_host"), smoothed(F.col("of_ending"), flat)).alias("prior")))
    agree = guessed.where(F.col("declared").isin(languages)).agg(F.avg((F.col("declared") == F.col("guess")).cast("double")), F.count(F.lit(1))).first()
    right = ((agree[0] or 0.0) * agree[1] + 1) / (agree[1] + 2)
    declared = lambda i: F.when(~F.coalesce(F.col("declared").isin(languages), F.lit(False)), 0.0).when(
        F.col("declared") == F.get(names, i), float(np.log(right))).otherwise(float(np.log((1 - right) / max(n - 1, 1))))
    scores = F.transform("fit", lambda x, i: x + F.log(F.get("prior", i)) + declared(i))
    scored = (rows.join(broadcast_if_small(priors), F.col("host").eqNullSafe(F.col("_host")) & F.col("ending").eqNullSafe(F.col("_ending")))
              .select("row", scores.alias("scores")))
    total = F.aggregate(F.transform("scores", lambda x: F.exp(x - F.array_max("scores"))), F.lit(0.0), lambda a, x: a + x)
    judged = scored.select("row", best(F.col("scores")).alias("best"), (1 / total).alias("share"))
    return judged.select("row.*", F.col("best").alias("language"), F.col("share").alias("probability"))
