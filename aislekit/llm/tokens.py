"""Words, shingles and small plan helpers shared by the corpus operators.

A word is a maximal run of characters other than the six ASCII white-space
characters, so every operator counts the same words in the same text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"
SHINGLE_WORDS = 5

#: A table of at most this many narrow rows (tens of MB) may be broadcast.
BROADCAST_ROWS = 500_000


def words(text: Column) -> Column:
    """The words of ``text`` in order; an empty array for NULL."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def word_count(text: Column) -> Column:
    """Number of words; 0 for NULL. Cheaper than building the words."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are among ``chars``."""
    return (F.length(text) - F.length(F.translate(text, chars, ""))).cast("long")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, not once per use."""
    return F.transform(F.array(value), body)[0]


def window_hashes(tokens: Column, n: int) -> Column:
    """A 64-bit hash of each run of ``n`` consecutive tokens, in order; empty if there are fewer."""
    count = F.size(tokens) - F.lit(n - 1)
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*[F.element_at(tokens, i + k) for k in range(n)]))


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``rows`` rows.

    ``df`` should be narrow and cheap to count (a materialize aggregate).
    Beyond the bound Spark joins by shuffle, with skewed partitions split.
    """
    return F.broadcast(df) if is_small(df, rows) else df


def is_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> bool:
    """Whether ``df`` has at most ``rows`` rows."""
    return df.limit(rows + 1).count() <= rows


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def join_listed(docs: DataFrame, listed: DataFrame, keys: dict[str, Column], how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows of ``docs`` that ``listed`` names; NULL equals NULL.

    ``keys`` gives, for each column of ``listed``, what it has to equal in
    ``docs``. No column name of ``docs`` can clash with those of ``listed``.
    """
    names = {name: free_name(docs, f"_{name}") for name in keys}
    renamed = listed.select(*[F.col(name).alias(free) for name, free in names.items()])
    return docs.join(F.broadcast(renamed) if is_small(listed) else renamed, [value.eqNullSafe(F.col(names[name])) for name, value in keys.items()], how)
