"""Common lines against a plain count, through both ways of looking lines up."""

import collections
import os

import numpy as np
import pytest

from aislekit.llm import common_lines, perfect_hash

SPACE = " \t\n\x0b\x0c\r"


def key(line):
    """The line without white space at its ends, A-Z in lower case."""
    return "".join(c.lower() if c.isascii() else c for c in line.strip(SPACE))


def plain(texts, min_docs):
    counts = collections.Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if counts[key(line)] < min_docs]
        yield len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.fixture(params=["broadcast", "both", "remote"])
def way(request, monkeypatch):
    if request.param != "broadcast":
        monkeypatch.setattr(common_lines, "EVERYWHERE", {"both": 30, "remote": 0}[request.param])
        monkeypatch.setattr(common_lines, "SHARD_LINES", 10)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lines_match_a_plain_count(spark, data_root, folder, way):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    want = collections.Counter((i, *result) for (i, _), result in zip(rows, plain([t for _, t in rows], 10)))
    got = collections.Counter(tuple(r) for r in common_lines.drop_common_lines(docs).collect())
    assert got == want and sum(dropped for _, _, dropped, _ in got) > 0


def test_odd_rows(spark):
    # Made-up rows: NULLs, blank lines, one line in every case, a repeated row, a long text and clashing column names.
    rows = [(1, "Shared Line\nown", 1), (1, "Shared Line\nown", 1), (2, " shared line \r\n\n\n", 2), (None, "SHARED LINE", 3), (3, None, 4), (4, "", 5),
            (5, "\n".join(f"line {k % 7}" for k in range(200_000)), 6), (6, "É\né\nshared line", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, place long")
    want = collections.Counter((i, *result) for (i, _, _), result in zip(rows, plain([r[1] for r in rows], 3)))
    assert collections.Counter(tuple(r) for r in common_lines.drop_common_lines(docs, min_docs=3).collect()) == want
    assert common_lines.drop_common_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("count", [0, 1, 2, 100_000])
def test_perfect_hash_numbers_every_key_once(count):
    keys = np.unique(np.random.default_rng(5).integers(0, 2**64, count, np.uint64))
    sizes, words = perfect_hash.build(keys)
    assert sorted(perfect_hash.number(keys, sizes, words)) == list(range(len(keys)))
    assert len(words) * 64 < 6 * count + 1000
    assert len(perfect_hash.number(keys + np.uint64(1), sizes, words)) == len(keys)
