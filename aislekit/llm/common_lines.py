"""Drop lines that many documents share, such as licences, menus and footers.

1. Each text's distinct lines become 128-bit hashes, and Spark counts the
   documents that hold each, summing inside every task before the shuffle.
2. The hashes of common lines are dealt to shards. One task a shard builds a
   minimal perfect hash over them, with an array of fingerprints and an array
   of document counts, both ordered by the hash's numbers.
3. Documents look their lines up in these arrays. The shards with the most
   common lines go to every task, up to ``EVERYWHERE`` lines. Any others stay
   where they are: the hashes of the remaining lines travel to their shard in
   packs, and the finds travel back to the texts.

A lookup compares 64 bits that took no part in finding the place, so a rare
line passes for a common one with a chance of about 5e-20.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm import perfect_hash
from aislekit.sources.staging import materialize

BLANK = b" \t\n\x0b\x0c\r"
#: Common lines of a shard, and the most that every task gets (a line takes about 13 bytes, so 26 MB).
SHARD_LINES, EVERYWHERE = 500_000, 2_000_000
#: Rows of an Arrow batch that are handled at once.
ROWS = 1024

SHARD = "shard long, sizes binary, words binary, prints binary, counts binary"
Index = dict[int, tuple[np.ndarray, ...]]


def line_key(line: bytes) -> bytes:
    """What makes two lines the same: white space at both ends and the case of A-Z don't count."""
    return line.strip(BLANK).lower()


def line_hashes(lines: list[bytes]) -> np.ndarray:
    """Two 64-bit hashes of each line's key, one row a line; zeros for a blank line."""
    raw = b"".join(xxhash.xxh3_128_digest(key) if (key := line_key(line)) else bytes(16) for line in lines)
    return np.frombuffer(raw, np.uint64).reshape(-1, 2)


def text_lines(texts: pa.Array) -> Iterator[list[bytes]]:
    """The lines of every text; NULL and empty texts have one empty line."""
    for text in texts.cast(pa.large_binary()):
        yield (text.as_py() or b"").split(b"\n")


def count_lines(docs: DataFrame) -> DataFrame:
    """How many rows of ``docs`` hold each line: ``place`` and ``print`` (its two hashes) and ``docs``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = [np.unique(line_hashes(lines), axis=0) if len(lines) > 1 else line_hashes(lines) for lines in text_lines(batch.column(0))]
            pairs, counts = np.unique(np.concatenate(seen), axis=0, return_counts=True)
            solid = pairs.any(axis=1)
            place, mark = np.ascontiguousarray(pairs[solid].T).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(mark), pa.array(counts[solid])], ["place", "print", "docs"])

    return docs.select("text").mapInArrow(count, "place long, print long, docs long").groupBy("place", "print").agg(F.sum("docs").alias("docs"))


def build_shard(table: pa.Table) -> pa.Table:
    """The perfect hash and the two arrays of one shard's lines."""
    place, mark, docs = (table[name].to_numpy() for name in ("place", "print", "docs"))
    place, first = np.unique(place.view(np.uint64), return_index=True)
    sizes, words = perfect_hash.build(place)
    order = np.empty(len(place), np.int64)
    order[perfect_hash.number(place, sizes, words)] = first
    counts = np.minimum(docs[order], 2**32 - 1).astype(np.uint32)
    arrays = [x.tobytes() for x in (sizes, words, mark[order].view(np.uint64), counts)]
    return pa.table([pa.array([table["shard"][0].as_py()], pa.int64()), *[pa.array([x], pa.binary()) for x in arrays]], names=["shard", "sizes", "words", "prints", "counts"])


def opened(row) -> tuple[np.ndarray, ...]:
    return tuple(np.frombuffer(row[name], kind) for name, kind in (("sizes", np.int64), ("words", np.uint64), ("prints", np.uint64), ("counts", np.uint32)))


def build_index(common: DataFrame, lines: int) -> DataFrame:
    """One row for each shard of the ``lines`` rows of ``common``, with its arrays as bytes."""
    shards = 1 + lines // SHARD_LINES
    return common.withColumn("shard", F.pmod("place", F.lit(shards))).groupBy("shard").applyInArrow(build_shard, SHARD)


def look_up(hashes: np.ndarray, shard: tuple[np.ndarray, ...]) -> np.ndarray:
    """How many documents hold each line, by its two hashes; 0 for lines that the shard doesn't hold."""
    sizes, words, prints, counts = shard
    if not len(counts):
        return np.zeros(len(hashes), np.uint32)
    at = perfect_hash.number(hashes[:, 0], sizes, words)
    return np.where((at >= 0) & (prints[at] == hashes[:, 1]), counts[at], 0)


def look_up_all(hashes: np.ndarray, index: Index, shards: int) -> np.ndarray:
    """The same over an index of several shards."""
    docs = np.zeros(len(hashes), np.uint32)
    shard = hashes[:, 0].view(np.int64) % shards
    for k in np.unique(shard):
        if k in index:
            docs[shard == k] = look_up(hashes[shard == k], index[k])
    return docs


def split_common(common: DataFrame) -> tuple[int, int, int]:
    """A document count from which at most ``EVERYWHERE`` lines are as common, and the lines from it and below it."""
    sizes = common.groupBy(F.floor(F.log2("docs")).alias("power")).count().orderBy(F.desc("power")).collect()
    least, many = 62, 0
    for row in sizes:
        if many + row["count"] > EVERYWHERE:
            break
        least, many = row["power"], many + row["count"]
    return 2**least, many, sum(row["count"] for row in sizes) - many


def remote_finds(docs: DataFrame, rest: DataFrame, lines: int) -> DataFrame:
    """Which lines of each text the shards of ``rest`` hold: ``text_hash`` and ``found``, hashes of lines as bytes.

    A shard's arrays come first in its partition, and the packs of hashes
    after it stream past them, so a task holds one shard and one batch. No
    line of ``rest`` is common enough to crowd a shard.
    """
    shards = 1 + lines // SHARD_LINES

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, hashes = [], []
            for key, lines in zip(batch.column(0), text_lines(batch.column(1))):
                hashes.append(np.unique(line_hashes(lines), axis=0))
                texts.append(np.full(len(hashes[-1]), key.as_py(), np.int64))
            asked = np.column_stack([np.concatenate(hashes), np.concatenate(texts).view(np.uint64)])
            shard = asked[:, 0].view(np.int64) % shards
            order = np.argsort(shard, kind="stable")
            names, first = np.unique(shard[order], return_index=True)
            packs = [part.tobytes() for part in np.split(asked[order], first[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(names), pa.array(packs, pa.binary())], ["shard", "pack"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if row["pack"] is None:
                    held, shard = row["shard"], opened(row)
                elif row["shard"] == held:
                    asked = np.frombuffer(row["pack"], np.uint64).reshape(-1, 3)
                    hits = asked[look_up(asked[:, :2], shard) > 0]
                    yield pa.RecordBatch.from_arrays([pa.array(hits[:, 2].view(np.int64)), pa.array([x.tobytes() for x in hits[:, :2]], pa.binary())], ["text_hash", "line"])

    packs = docs.select("text_hash", "text").mapInArrow(ask, "shard long, pack binary")
    both = build_index(rest, lines).withColumn("pack", F.lit(None).cast("binary")).unionByName(packs, allowMissingColumns=True)
    finds = (both.repartition(shards, "shard").sortWithinPartitions("shard", F.col("pack").isNotNull())
             .mapInArrow(answer, "text_hash long, line binary").distinct())
    return finds.groupBy("text_hash").agg(F.collect_list("line").alias("found"))


def drop_common_lines(docs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Cut every line that at least ``min_docs`` documents hold out of all of them.

    Returns one row per input row: ``doc_id``, ``n_lines`` before, ``n_dropped``
    and ``kept``, the other lines joined by line feeds. Blank lines always
    stay. Each row counts as a document, repeated rows too. NULL and empty
    texts have one empty line. Columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    common = materialize(count_lines(texts).where(F.col("docs") >= min_docs))
    least, many, others = split_common(common)
    shards = 1 + many // SHARD_LINES
    index = {row["shard"]: opened(row) for row in build_index(common.where(F.col("docs") >= least), many).toLocalIterator()} if many else {}
    everywhere = docs.sparkSession.sparkContext.broadcast(index)
    if others:
        texts = texts.withColumn("text_hash", F.xxhash64("text"))
        texts = texts.join(remote_finds(texts, common.where(F.col("docs") < least), others), "text_hash", "left").select("doc_id", "text", "found")
    else:
        texts = texts.withColumn("found", F.lit(None).cast("array<binary>"))
    return texts.mapInArrow(line_cutter(everywhere, shards), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_lines long, n_dropped long, kept string")


def line_cutter(everywhere, shards: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts the lines found in the broadcast index, or listed in ``found``, out of batches of texts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = everywhere.value
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                rows = batch.slice(start, ROWS)
                lines = list(text_lines(rows.column(1)))
                sizes = np.array([len(x) for x in lines])
                hashes = line_hashes([line for text in lines for line in text])
                common = (look_up_all(hashes, index, shards) > 0) & hashes.any(axis=1)
                bounds = np.concatenate([[0], np.cumsum(sizes)])
                kept = []
                for k, text in enumerate(lines):
                    gone = common[bounds[k]:bounds[k + 1]]
                    if found := rows.column(2)[k].as_py():
                        found = set(found)
                        gone |= np.array([x.tobytes() in found for x in hashes[bounds[k]:bounds[k + 1]]])
                    kept.append(b"\n".join(line for line, drop in zip(text, gone) if not drop) if gone.any() else b"\n".join(text))
                dropped = np.add.reduceat(common.astype(np.int64), bounds[:-1])
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sizes), pa.array(dropped), pa.array(kept, pa.binary()).cast(pa.string())],
                                                 ["doc_id", "n_lines", "n_dropped", "kept"])
    return cut
