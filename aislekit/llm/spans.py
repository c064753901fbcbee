"""Running span finders over whole texts, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

Span = tuple[str, int, int]
Find = Callable[[str], tuple[list[Span], list[Span]]]

SCHEMA = "doc_id long, base array<string>, spans array<string>"


def joined(spans: list[Span], kinds: list[str], by_start: bool) -> list[str]:
    """``kind:start:end`` for each span, ordered by start or by kind first."""
    rank = {kind: i for i, kind in enumerate(kinds)}
    order = (lambda s: (s[1], rank[s[0]], s[2])) if by_start else (lambda s: (rank[s[0]], s[1], s[2]))
    return [f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=order)]


def find_spans(docs: DataFrame, find: Find, kinds: list[str], by_start: bool) -> DataFrame:
    """Apply ``find`` to every text of ``docs``: one row per input row with its spans as text.

    ``find`` returns the base spans and the spans that the method adds. Spans
    are ``kind:start:end`` in code points, end exclusive. NULL counts as empty.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 256):
                rows = batch.slice(part, 256)
                base, every = [], []
                for text in rows.column(1):
                    own, added = find(text.as_py() or "")
                    base.append(joined(own, kinds, by_start))
                    every.append(joined(own + added, kinds, by_start) if added else base[-1])
                strings = pa.list_(pa.string())
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(base, strings), pa.array(every, strings)], ["doc_id", "base", "spans"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(run, SCHEMA)
