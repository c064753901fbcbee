"""Remove passages of 100 bytes or more that already occur earlier in the corpus.

A byte goes if it lies in a 100-byte string that also starts earlier: in a
document with a smaller id, or further up in the same one.

Equal strings have equal anchors: of the 24-byte pieces in a string, the one
with the smallest hash. So each document is cut into stretches of neighbouring
strings that share an anchor, and only stretches whose anchor occurs again
matter. Most of those are equal as a whole, and all but the first are removed
whole. Where stretches share an anchor but differ, at the ends of a repeated
passage or around an edit, their strings are compared one by one. Stretches
travel in packs, from which copies are taken out before the shuffle, so they
never gather in one place; only differing stretches of one anchor do, up to a
bound beyond which their strings are spread out as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislekit.llm.shingles import BASE, mixed, powers
from aislekit.sources.staging import materialize

LENGTH, PIECE = 100, 24
CHUNK_BYTES = 200_000

#: A stretch as it is packed, and what is known of packed stretches.
ENTRY = np.dtype([("doc", "<i8"), ("anchor", "<i8"), ("content", "<i8"), ("low", "<i4"), ("high", "<i4")])
OPEN, CROWDED, SPREAD, COPIED = range(4)

#: Stretches in a pack (about 40 MB of text), the most different ones of an anchor in it, and bytes of text for each bucket.
PACK_STRETCHES, CROWD, BUCKET_BYTES = 1_000_000, 256, 8_000_000

VALUES = np.random.default_rng(8).integers(1, 2**64, 256, np.uint64)


def texts_in_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row number, bytes and bounds of several texts at a time."""
    texts, size, first = [], 0, 0
    for row, text in enumerate(column.cast(pa.large_binary())):
        texts.append(text.as_py() or b"")
        size += len(texts[-1])
        if size >= CHUNK_BYTES or row == len(column) - 1:
            yield first, np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
            texts, size, first = [], 0, row + 1


@lru_cache(maxsize=4)
def scales(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base, and of its inverse modulo 2**64."""
    inverse = np.full(size, pow(int(BASE), -1, 2**64), np.uint64)
    inverse[:1] = 1
    return powers(size), np.cumprod(inverse, dtype=np.uint64)


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which any run of bytes is hashed: ``(sums[end] - sums[start]) * inverse[start]`` depends on its bytes alone."""
    size = 1 << len(data).bit_length()
    scale, inverse = (scales if size <= 4 * CHUNK_BYTES else scales.__wrapped__)(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(VALUES[data] * scale[:len(data)], out=sums[1:])
    return sums, inverse


def run_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes from every position."""
    sums, inverse = prefix_sums(data)
    return mixed((sums[length:] - sums[:-length]) * inverse[:len(sums) - length])


def stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring 100-byte strings with the same anchor: text number, first and last start, anchor and content hash."""
    if len(data) < LENGTH:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    sums, inverse = prefix_sums(data)
    pieces = mixed((sums[PIECE:] - sums[:-PIECE]) * inverse[:len(sums) - PIECE])
    least = (pieces & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(pieces), dtype=np.uint64)
    span, width = LENGTH - PIECE + 1, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:len(least) - (span - width)], least[span - width:])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(len(anchor))
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(anchor)]
    valid = starts + LENGTH <= bounds[text + 1]
    starts, anchor, text = starts[valid], anchor[valid], text[valid]
    if not len(starts):
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])
    low = starts[new]
    high = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
    content = mixed((sums[high + LENGTH] - sums[low]) * inverse[low] + (high - low).astype(np.uint64))
    return text[new], low - bounds[text[new]], high - bounds[text[new]], pieces[anchor[new]].view(np.int64), content.view(np.int64)


def split_copies(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of every different stretch, in the order of anchors, and all other places."""
    entries = entries[np.lexsort((entries["low"], entries["doc"], entries["content"], entries["anchor"]))]
    new = np.ones(len(entries), bool)
    new[1:] = (entries["anchor"][1:] != entries["anchor"][:-1]) | (entries["content"][1:] != entries["content"][:-1])
    first = entries[np.maximum.accumulate(np.where(new, np.arange(len(entries)), 0))]
    return entries[new], entries[(entries["doc"] != first["doc"]) | (entries["low"] != first["low"])]


def contents_per_anchor(firsts: np.ndarray) -> np.ndarray:
    """For each of the sorted ``firsts``, how many of them have its anchor."""
    bounds = np.flatnonzero(np.concatenate([[True], firsts["anchor"][1:] != firsts["anchor"][:-1], [True]])) if len(firsts) else np.zeros(1, int)
    return np.repeat(np.diff(bounds), np.diff(bounds))


def merge_neighbours(entries: np.ndarray) -> np.ndarray:
    """Join stretches of a text where one begins right after another."""
    entries = entries[np.lexsort((entries["low"], entries["doc"]))]
    new = np.ones(len(entries), bool)
    new[1:] = (entries["doc"][1:] != entries["doc"][:-1]) | (entries["low"][1:] != entries["high"][:-1] + 1)
    merged = entries[new]
    merged["high"] = entries["high"][np.append(np.flatnonzero(new)[1:], len(entries)) - 1] if len(entries) else []
    return merged


def find_stretches(docs: DataFrame, buckets: int, crowd: int) -> DataFrame:
    """Stretches of all texts, packed by anchor into ``buckets``: ``bucket``, ``state`` and ``entries``.

    Copies inside a pack are settled at once, so that of a stretch with many
    copies one a pack is left to compare. An anchor with more than
    ``crowd`` different stretches in a pack is marked there, and they are ``SPREAD``.
    """
    def packed(parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        firsts, copies = split_copies(np.concatenate(parts))
        crowded = contents_per_anchor(firsts) > crowd
        marks = firsts[crowded]
        marks = marks[np.unique(marks["anchor"], return_index=True)[1]]
        for state, entries, key in ((OPEN, firsts[~crowded], "anchor"), (CROWDED, marks, "anchor"), (SPREAD, firsts[crowded], "doc"), (COPIED, merge_neighbours(copies), "doc")):
            if len(entries):
                bucket = (entries[key].astype(np.uint64) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order])) + 1
                blobs = [x.tobytes() for x in np.split(entries[order], cuts)]
                yield pa.RecordBatch.from_arrays([pa.array(bucket[order][np.append(0, cuts)]), pa.array([state] * len(blobs), pa.int32()), pa.array(blobs, pa.binary())], ["bucket", "state", "entries"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, data, bounds in texts_in_chunks(batch.column(1)):
                text, low, high, anchor, content = stretches(data, bounds)
                part = np.empty(len(text), ENTRY)
                part["doc"], part["low"], part["high"], part["anchor"], part["content"] = ids[first + text], low, high, anchor, content
                parts.append(part)
                size += len(part)
                if size >= PACK_STRETCHES:
                    yield from packed(parts)
                    parts, size = [], 0
        if size:
            yield from packed(parts)

    return docs.mapInArrow(run, "bucket long, state int, entries binary")


def settle(table: pa.Table) -> pa.Table:
    """Of the stretches in a bucket: the copies (``kinds`` 0), and those that differ from others with their anchor."""
    blobs, states = table["entries"].to_pylist(), table["state"].to_numpy()
    take = lambda state: np.frombuffer(b"".join(blobs[i] for i in np.flatnonzero(states == state)), ENTRY)
    firsts, copies = split_copies(take(OPEN))
    kinds = np.where(np.isin(firsts["anchor"], take(CROWDED)["anchor"]), MANY + 1, contents_per_anchor(firsts))
    spread, copies = take(SPREAD), merge_neighbours(np.concatenate([copies, take(COPIED)]))
    out = np.concatenate([firsts[kinds > 1], spread, copies])
    kinds = np.concatenate([kinds[kinds > 1], np.full(len(spread), MANY + 1), np.zeros(len(copies), int)])
    return pa.table({name: np.ascontiguousarray(out[name]) for name in ("doc", "low", "high", "anchor")} | {"kinds": kinds.astype(np.int64)})


def find_strings(docs: DataFrame) -> DataFrame:
    """Hashes of the 100-byte strings that start in the ``parts`` of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, parts in zip(*(batch.column(i) for i in range(3))):
                hashes = run_hashes(np.frombuffer(text.as_py().encode(), np.uint8), LENGTH)
                at = np.concatenate([np.arange(p["low"], p["high"] + 1) for p in parts.as_py()])
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), doc.as_py()), pa.int64()), pa.array(at, pa.int32()), pa.array(hashes[at].view(np.int64))], ["doc", "at", "string"])

    return docs.mapInArrow(run, "doc long, at int, string long")


def find_contents(docs: DataFrame) -> DataFrame:
    """The bytes of the ``parts`` of each text, with their anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                parts = rows.column(2).flatten()
                low, high, anchor = (parts.field(name) for name in ("low", "high", "anchor"))
                counts = np.diff(rows.column(2).offsets.to_numpy())
                texts = (data for text, count in zip(rows.column(1), counts) for data in [text.as_py().encode()] for _ in range(count))
                found = [data[a:b] for data, a, b in zip(texts, low.to_numpy().tolist(), (high.to_numpy() + LENGTH).tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(np.repeat(rows.column(0).to_numpy(), counts)), low, anchor, pa.array(found, pa.binary())], ["doc", "low", "anchor", "bytes"])

    return docs.mapInArrow(run, "doc long, low int, anchor long, bytes binary")


def later_strings(table: pa.Table) -> pa.Table:
    """Of stretches given by their bytes: where strings start that also start in an earlier one."""
    table = table.sort_by([("doc", "ascending"), ("low", "ascending")])
    texts = table["bytes"].to_pylist()
    sizes = np.array([len(t) for t in texts])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    hashes = run_hashes(np.frombuffer(b"".join(texts), np.uint8), LENGTH)
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    hashes = hashes[bounds[owner] + offset]
    order = np.argsort(hashes, kind="stable")  # strings stand in the order of the corpus, and equal ones keep it
    later = np.zeros(len(order), bool)
    later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    joined = later[1:] & later[:-1] & (owner[1:] == owner[:-1])
    first = np.flatnonzero(later & ~np.concatenate([[False], joined]))
    last = np.flatnonzero(later & ~np.concatenate([joined, [False]]))
    low = table["low"].to_numpy()[owner[first]]
    return pa.table({"doc": table["doc"].to_numpy()[owner[first]], "low": (low + offset[first]).astype(np.int32), "high": (low + offset[last]).astype(np.int32)})


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Where strings start that also start earlier: ``doc``, and the first and last start ``low`` and ``high``.

    Stretches that differ are fetched from the texts by a join on ``doc``. A
    plan that joins the result with ``docs`` on ``doc`` shares the shuffle of
    the texts with it, so they cross the network once.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    found = materialize(find_stretches(docs, 1 + size // BUCKET_BYTES, CROWD).groupBy("bucket").applyInArrow(settle, "doc long, low int, high int, anchor long, kinds long"))
    whole, differing = found.where("kinds = 0").select("doc", "low", "high"), found.where("kinds > 0")
    texts = lambda parts: docs.join(parts.groupBy("doc").agg(F.collect_list(F.struct("low", "high", "anchor")).alias("parts")), "doc").select("doc", "text", "parts")
    packs = 1 + differing.where(F.col("kinds") <= MANY).count() // PACK
    few = (find_contents(texts(differing.where(F.col("kinds") <= MANY))).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(packs)).alias("pack"))
           .applyInArrow(later_strings, "doc long, low int, high int"))
    ranges = whole.union(few)
    if differing.where(F.col("kinds") > MANY).isEmpty():
        return ranges
    strings = find_strings(texts(differing.where(F.col("kinds") > MANY)))
    earliest = strings.groupBy("string").agg(F.min(F.struct("doc", "at")).alias("place"), F.count(F.lit(1)).alias("n")).where("n > 1").select("string", "place")
    return ranges.union(strings.join(earliest, "string").where(F.struct("doc", "at") != F.col("place")).select("doc", F.col("at").alias("low"), F.col("at").alias("high")))


#: Stretches that are compared in one task, and the most of one anchor that may be; beyond, every string is a row of its own.
PACK, MANY = 20_000, 20_000


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of every text.

    Returns one row per input row: ``doc_id``, ``n_bytes`` of the text in
    UTF-8, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``,
    the bytes that are left. Passages may begin and end inside a character.
    NULL and empty texts have no bytes. Rows without an id are kept whole and
    never count as earlier; rows that repeat an id count as one document.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    named = texts.where("doc is not null")
    ranges = repeated_ranges(named).groupBy("doc").agg(F.collect_list(F.struct("low", "high")).alias("parts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                out = []
                for text, parts in zip(rows.column(1), rows.column(2)):
                    data = text.as_py().encode()
                    gone = np.zeros(len(data) + 1, np.int64)
                    if parts.is_valid:
                        low, high = (np.asarray(parts.values.field(name), np.int64) for name in ("low", "high"))
                        whole = high + LENGTH <= len(data)
                        np.add.at(gone, low[whole], 1)
                        np.add.at(gone, high[whole] + LENGTH, -1)
                    mask = np.cumsum(gone)[:-1] > 0
                    runs = int(mask[:1].sum() + (mask[1:] & ~mask[:-1]).sum())
                    out.append((len(data), int(mask.sum()), runs, np.frombuffer(data, np.uint8)[~mask].tobytes() if runs else data))
                sizes, removed, spans, kept = zip(*out)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = named.join(ranges, "doc", "left").select("doc", "text", "parts")
    nameless = texts.where("doc is null").select("doc", "text", F.lit(None).cast(rows.schema["parts"].dataType).alias("parts"))
    return rows.union(nameless).mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
