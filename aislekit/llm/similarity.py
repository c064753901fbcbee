"""Join documents whose word shingles have a Jaccard similarity of 0.8 or more.

The join filters by prefixes: two similar sets must share a token among the
rarest few of each. Prefixes adapt to their cost. A text whose prefix is made
of tokens that many others carry gets a longer one and has to hold as many
more shared tokens in it before it counts as a candidate.

1. Texts with equal shingle sets are one text from here on.
2. Of each set the ``SKETCH`` smallest hashes stand for the whole. Sets with a
   similarity of 0.8 share about four fifths of them; a pair of long texts
   that shares fewer than ``SHARED`` is similar with a chance of about 1e-8.
   For sets so small that all similar ones fit into a sketch, the bound is exact.
3. Texts that meet in a prefix token form candidate groups.
4. In each group every set is checked against the most typical one. In a group
   of near copies that settles nearly everything, in linear time.
5. What is left is compared with the rest of its group, block by block, on the
   full shingle sets.

The result is the connected components of all pairs that pass the exact test.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.components import connected_components
from aislekit.llm.shingles import shingle_sets
from aislekit.llm.tokens import broadcast_if_small
from aislekit.sources.staging import materialize

PERCENT = 80
SKETCH = 48
SHARED = 22

#: Prefix tokens carried by more texts than this, on average, make a prefix costly; how many more tokens it then takes and must share.
COSTLY, EXTRA = 16, 4
BLOCK = 1024


def profiles(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: its id, the size and a hash of its shingle set, and the smallest hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), blake2b(s.tobytes(), digest_size=16).digest(), s[:SKETCH].copy()) for s in shingle_sets(batch.column(1))]
            sizes, hashes, sketches = zip(*sets) if sets else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()),
                                              pa.array(sketches, pa.list_(pa.int64()))], ["doc_id", "n", "set_hash", "sketch"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, "doc_id long, n long, set_hash binary, sketch array<long>")


def shingles_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """The whole shingle sets of the ``docs`` named in ``wanted`` (a column ``doc``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(shingle_sets(batch.column(1))), pa.list_(pa.int64()))], ["doc", "shingles"])

    chosen = docs.selectExpr("cast(doc_id as long) doc", "cast(text as string) text").join(broadcast_if_small(wanted), "doc", "left_semi")
    return chosen.mapInArrow(run, "doc long, shingles array<long>")


def prefixes(sets: DataFrame) -> DataFrame:
    """Tokens by which similar sets find each other: ``doc``, ``typical`` and ``token``.

    Only tokens that two or more sets carry are returned, and only for sets
    that hold enough of them. ``typical`` is high for sets whose tokens many
    others carry.
    """
    tokens = sets.select("doc", F.explode("sketch").alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    held = tokens.join(shared, "token").groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("df", "token"))).alias("held"))
    k = F.least("n", F.lit(SKETCH))
    # Any set as similar as asked for shares at least so many of the k tokens.
    need = F.when(F.col("n") * 100 <= SKETCH * PERCENT, F.ceil(F.col("n") * PERCENT / 100)).otherwise(SHARED)
    own = k - F.size("held")  # the rarest tokens, which no other set has
    rows = held.join(sets.select("doc", "n"), "doc").withColumn("shortest", F.greatest(k - need + 1 - own, F.lit(0)).cast("int"))
    cost = F.aggregate(F.slice("held", 1, F.col("shortest")), F.lit(0.0), lambda total, x: total + x["df"]) / F.greatest("shortest", F.lit(1))
    more = F.when(cost > COSTLY, F.least(F.lit(EXTRA), need - 1)).otherwise(0).cast("int")
    return (rows.withColumn("more", more)
            .withColumn("prefix", F.slice("held", 1, F.greatest(k - need + 1 + F.col("more") - own, F.lit(0)).cast("int"))["token"])
            .where(F.size("prefix") > F.col("more"))
            .withColumn("typical", F.aggregate("held", F.lit(0.0), lambda total, x: total + F.log(x["df"])) / k)
            .select("doc", "typical", F.explode("prefix").alias("token")))


def links_between(sets: list[np.ndarray], docs: np.ndarray, group: np.ndarray) -> list[tuple[int, int]]:
    """Links that join the sets of each group into components, found from all exact intersections."""
    links: list[tuple[int, int]] = []
    for members in np.split(np.argsort(group, kind="stable"), np.flatnonzero(np.diff(np.sort(group))) + 1):
        if len(members) < 2:
            continue
        sizes = np.array([len(sets[m]) for m in members])
        tokens, column = np.unique(np.concatenate([sets[m] for m in members]), return_inverse=True)
        row = np.repeat(np.arange(len(members)), sizes)
        common = np.bincount(column)[column] > 1
        row, column = row[common], np.unique(column[common], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(members), len(members)), np.float32)
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, [low, low + 4096])
            dense = np.zeros((len(members), 4096), np.float32)
            dense[row[a:b], column[a:b] - low] = 1
            both += dense @ dense.T
        similar = 100 * both >= PERCENT * (sizes[:, None] + sizes[None, :] - both)
        seen = np.zeros(len(members), bool)
        for root in range(len(members)):
            reached = [] if seen[root] else [root]
            seen[root] = True
            while reached:
                at = reached.pop()
                new = np.flatnonzero(similar[at] & ~seen)
                seen[new] = True
                reached += new.tolist()
                links += [(int(docs[members[at]]), int(docs[members[x]])) for x in new]
    return links


def links_in_blocks(members: DataFrame, judged: DataFrame) -> DataFrame:
    """Compare the sets that aren't near their group's centre with the whole group.

    Large groups are cut into blocks. Blocks of leftovers meet every block of
    the group; blocks of sets near the centre, which are connected already,
    don't meet each other. Small groups are packed together.
    """
    sizes = (judged.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.sum(F.col("near").cast("int")).alias("n_near"))
             .where("size > 2 and n_near < size"))
    rows = materialize(judged.select("doc", "group", "near").join(sizes, "group"))
    packs = 1 + (rows.where(F.col("size") <= BLOCK).count() // BLOCK)
    rest_blocks, near_blocks = F.ceil((F.col("size") - F.col("n_near")) / BLOCK), F.ceil(F.col("n_near") / BLOCK)
    spread = F.xxhash64("doc")
    upto = lambda n: F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.array().cast("array<bigint>"))
    unit = lambda group, near, i, j: F.struct(group.cast("long").alias("group"), F.lit(near).alias("near"), i.cast("long").alias("i"), j.cast("long").alias("j"))
    own = F.pmod(spread, F.when(F.col("near"), near_blocks).otherwise(rest_blocks))
    units = (F.when(F.col("size") <= BLOCK, F.array(unit(F.lit(-1), False, F.pmod(F.xxhash64("group"), F.lit(packs)), F.lit(0))))
             .when(F.col("near"), F.transform(upto(rest_blocks), lambda i: unit(F.col("group"), True, i, own)))
             .otherwise(F.concat(F.transform(upto(rest_blocks), lambda j: unit(F.col("group"), False, F.least(own, j), F.greatest(own, j))),
                                 F.transform(upto(near_blocks), lambda j: unit(F.col("group"), True, own, j)))))

    def compare(table: pa.Table) -> pa.Table:
        sets = [np.asarray(x.values) for x in table["shingles"]]
        links = links_between(sets, table["doc"].to_numpy(), table["group"].to_numpy())
        return pa.table({"a": pa.array([x[0] for x in links], pa.int64()), "b": pa.array([x[1] for x in links], pa.int64())})

    return (rows.select("doc", "group", F.explode(units).alias("unit")).join(members.select("doc", "shingles"), "doc")
            .groupBy("unit").applyInArrow(compare, "a long, b long"))


def similar_links(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of sets with an exact similarity of 0.8 or more, enough to connect every component."""
    keys = materialize(prefixes(sets))
    best = F.max_by("doc", F.struct("typical", "doc"))
    centres = keys.groupBy("token").agg(best.alias("centre"))
    met = keys.join(centres, "token").select(F.col("doc").alias("a"), F.col("centre").alias("b"))
    inner = connected_components(met)
    grouped = materialize(inner.union(inner.select("b", "b").distinct()).toDF("doc", "group"))
    members = materialize(shingles_of(docs, grouped.select("doc")))
    typical = keys.groupBy("doc").agg(F.first("typical").alias("typical"))
    hubs = (grouped.join(typical, "doc").groupBy("group").agg(best.alias("hub"))
            .join(members.select(F.col("doc").alias("hub"), F.col("shingles").alias("centre")), "hub"))
    both = F.size(F.array_intersect("shingles", "centre"))
    near = 100 * both >= PERCENT * (F.size("shingles") + F.size("centre") - both)
    judged = materialize(members.join(grouped, "doc").join(hubs, "group").select("group", "doc", "hub", near.alias("near")))
    direct = judged.where("near and doc != hub").select(F.col("doc").alias("a"), F.col("hub").alias("b"))
    return direct.union(links_in_blocks(members, judged))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Group documents by similarity: ``doc_id``, ``n_shingles`` and ``component_id``.

    One row per input row. ``component_id`` is the smallest ``doc_id`` that is
    reachable over pairs with a shingle similarity of 0.8 or more, the
    document included. Texts without words, NULL texts and rows without an id
    are linked with nothing (a NULL id gives a NULL component). Rows that
    repeat an id count as one document. Other columns than ``doc_id`` and
    ``text`` are ignored; an empty table gives an empty result.
    """
    docs = docs.select("doc_id", "text")
    rows = materialize(profiles(docs))
    linked = (F.col("n") > 0) & F.col("doc_id").isNotNull()
    sets = materialize(rows.where(linked).groupBy("set_hash").agg(F.min("doc_id").alias("doc"), F.first("n").alias("n"), F.first("sketch").alias("sketch")))
    components = connected_components(similar_links(docs, sets))
    of_set = sets.select("set_hash", "doc").join(components.toDF("doc", "least"), "doc", "left").select("set_hash", F.coalesce("least", "doc").alias("component_id"))
    alone = rows.where(~linked).select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return (rows.where(linked).select("doc_id", "n", "set_hash").join(of_set, "set_hash").select("doc_id", "n", "component_id")
            .union(alone).withColumnRenamed("n", "n_shingles"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without those that are similar to a kept one: of each component the smallest ``doc_id`` stays.

    Of rows that repeat an id one stays. Texts without words, NULL texts and
    rows without an id are similar to nothing and stay.
    """
    kept = similar_documents(docs).where("doc_id = component_id").select("doc_id").distinct()
    return (docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
            .union(docs.where("doc_id is null")))
