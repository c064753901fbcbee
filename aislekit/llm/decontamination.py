"""Find benchmark items inside training documents.

An item counts as leaked if a document holds at least 80% of the item's
five-word shingles, however long the document is; shorter items must occur as
a whole. Comparing whole-text
MinHash signatures can't show that: a short item hardly changes the signature
of a long document. So each item keeps just as many of its smallest shingle
hashes as containment needs for its size: a
document that holds 80% of the shingles misses at most 20%, so it must hold
one of any 20% plus one. Documents that hold a kept hash are candidates, and
those are checked on all shingles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.llm.tokens import SHINGLE_WORDS, broadcast_if_small, join_listed, let, window_hashes
from aislekit.sources.staging import materialize

PERCENT = 80

#: Characters of Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u31F0-\u31FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def plain_words(text: Column) -> Column:
    """Words in small letters without punctuation. In scripts that put no spaces between words, each character is one."""
    spaced = let(F.lower(F.coalesce(text, F.lit(""))), lambda t: F.when(t.rlike(UNSPACED), F.regexp_replace(t, UNSPACED, " $0 ")).otherwise(t))
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def shingles(text: Column, short: Iterable[int] = ()) -> Column:
    """Distinct hashes of five words in a row, and of as many as each number in ``short``."""
    return F.array_distinct(let(plain_words(text), lambda w: F.concat(*[window_hashes(w, n) for n in (SHINGLE_WORDS, *short)])))


def item_shingles(items: DataFrame) -> DataFrame:
    """``item_id``, ``wanted`` (distinct hashes) and ``length``, the number of words in each.

    An item of fewer than five words is one shingle as a whole. Items without
    words are left out.
    """
    whole = lambda w: F.coalesce(*[F.when(F.size(w) == n, window_hashes(w, n)) for n in range(1, SHINGLE_WORDS)], window_hashes(w, SHINGLE_WORDS))
    return (items.select("item_id", plain_words(F.col("text")).alias("words"))
            .select("item_id", F.array_distinct(let(F.col("words"), whole)).alias("wanted"), F.least(F.size("words"), F.lit(SHINGLE_WORDS)).alias("length"))
            .where("length > 0").distinct())


def sketches(items: DataFrame) -> DataFrame:
    """The smallest shingle hashes of each item, as many as its size needs: ``hash`` and ``item_id``.

    ``items`` has ``item_id`` and ``wanted``,
    the item's shingle hashes.
    """
    kept = F.floor(F.size("wanted") * (100 - PERCENT) / 100).cast("int") + 1
    return items.select("item_id", F.explode(F.slice(F.array_sort("wanted"), F.lit(1), kept)).alias("hash"))


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id``, ``item_id``, ``containment`` and ``text_hash``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored. One row per different document and
    item. Items of fewer than five words must occur as a whole; NULL and empty
    texts hold nothing. Items that repeat an id count as separate items of that
    id. Without documents or items the result is empty.
    """
    wanted = materialize(item_shingles(items))
    short = sorted(row.length for row in wanted.select("length").where(F.col("length") < SHINGLE_WORDS).distinct().collect())
    docs = docs.select("doc_id", "text")
    held = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(shingles(F.col("text"), short)).alias("hash"))
    candidates = materialize(held.join(broadcast_if_small(materialize(sketches(wanted))), "hash").select("doc_id", "text_hash", "item_id").distinct())

    names = candidates.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    texts = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
             .join(broadcast_if_small(names), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left_semi")
             .dropDuplicates(["doc_id", "text_hash"]).select("doc_id", "text_hash", shingles(F.col("text"), short).alias("held")))
    pairs = (candidates.withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"})
             .join(texts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))).select("doc_id", "text_hash", "item_id", "held")
             .withColumnRenamed("item_id", "_item").join(broadcast_if_small(wanted), F.col("_item").eqNullSafe(F.col("item_id"))))
    common = F.size(F.array_intersect("wanted", "held"))
    return (pairs.where(100 * common >= PERCENT * F.size("wanted"))
            .groupBy("doc_id", "text_hash", "item_id").agg(F.max(common / F.size("wanted")).alias("containment"))
            .select("doc_id", "item_id", "containment", "text_hash"))


def drop_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; NULL and empty texts stay, repeated rows go together."""
    leaked = materialize(find_leaks(docs, items).select("doc_id", "text_hash").distinct())
    return join_listed(docs, leaked, {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}, "left_anti")
