"""Quality rules combined by weak supervision instead of all-must-pass filtering.

Each rule looks at one measure of a text and votes good, bad or abstains. How
far a rule can be trusted is learned from the agreement of the rules over the
whole corpus: expectation-maximisation on a model in which a document is
good or has one of several kinds of fault (one per rule to begin with), and
the rules vote independently given that. Kinds are needed because faults tend
to exclude each other: a shouted text is rarely a table of symbols. The
posterior probability of "good" decides. The corpus enters the fit only as
counts per combination of votes, at most three to the power of the number of
rules.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.llm.tokens import SPACE_CHARS, WORD, count_chars, free_name, let, window_hashes, words
from aislekit.sources.staging import materialize

SYMBOLS = "#*$%&|<>"
GOOD, BAD, ABSTAIN = 1, -1, 0


def repeated_words(tokens: Column) -> Column:
    """Words that lie in a three-word window found twice or more among ``tokens``."""
    def positions(ordered: Column) -> Column:
        again = F.filter(ordered, lambda x, i: F.coalesce(x["h"] == F.get(ordered, i - 1)["h"], F.lit(False))
                         | F.coalesce(x["h"] == F.get(ordered, i + 1)["h"], F.lit(False)))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    def covered(hashes: Column) -> Column:
        repeats = let(F.sort_array(hashes), lambda s: F.exists(F.sequence(F.lit(1), F.size(s) - 1), lambda i: F.get(s, i) == F.get(s, i - 1)))
        return F.when(F.size(hashes) < 2, 0).when(
            repeats, let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), positions)).otherwise(0)

    return let(window_hashes(tokens, 3), covered)


def measures(text: Column) -> Column:
    """A struct of the measures that the rules look at; NULL counts as empty text."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    tokens = let(words(text), lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).cast("long").alias("repeats")))
    return let(F.struct(tokens.alias("w"), lines.alias("lines")), lambda x: F.struct(
        x["w"]["n"].alias("n_words"),
        F.length(F.translate(text, SPACE_CHARS, "")).cast("long").alias("word_chars"),
        count_chars(text, SYMBOLS).alias("n_symbols"),
        (F.size(x["lines"]) - F.size(F.array_distinct(x["lines"]))).cast("long").alias("n_dup_lines"),
        x["w"]["repeats"].alias("n_repeat_words"),
        F.size(x["lines"]).cast("long").alias("n_lines"),
        F.regexp_count(text, F.lit(r"\p{Lu}{2}")).cast("long").alias("n_capitals")))


def votes(m: Column) -> dict[str, Column]:
    """The rules: what each votes, given the measures of a text."""
    per_word = lambda name: m[name] / F.greatest(m["n_words"], F.lit(1))
    below = lambda value, good, bad: F.when(value >= bad, BAD).when(value <= good, GOOD).otherwise(ABSTAIN)
    length = per_word("word_chars")
    return {
        "symbols": below(per_word("n_symbols"), 0.05, 0.2),
        "capitals": below(per_word("n_capitals"), 0.1, 0.4),
        "repeats": below(per_word("n_repeat_words"), 0.15, 0.5),
        "lines": F.when(m["n_lines"] >= 4, below(m["n_dup_lines"] / F.greatest(m["n_lines"], F.lit(1)), 0.1, 0.4)).otherwise(ABSTAIN),
        "word_length": F.when((length < 2.5) | (length > 12), BAD).when((length > 3.5) & (length < 9), GOOD).otherwise(ABSTAIN),
    }


def fit_votes(counts: dict[tuple[int, ...], int], rounds: int = 20, tolerance: float = 1e-3) -> dict[tuple[int, ...], float]:
    """The probability that a text is good, for each combination of votes, from how often each occurs.

    The first guess calls a text good if no rule votes bad, and otherwise
    shares it among the kinds of fault whose rules do. Each round estimates
    every rule's share of bad votes within each class and re-assigns the
    texts; an abstention is no evidence.
    """
    votes, n = np.array(list(counts), int), np.array(list(counts.values()), float)
    bad = (votes == BAD).astype(float)
    faults = bad.sum(axis=1, keepdims=True)
    member = np.hstack([faults == 0, bad / np.maximum(faults, 1)])
    before = None
    for _ in range(rounds):
        shares = member * n[:, None]
        sizes = shares.sum(axis=0) + 1
        says_good, says_bad = (shares.T @ (votes == vote) + 0.5 for vote in (GOOD, BAD))
        chance_bad = says_bad / (says_good + says_bad)
        scores = np.log(sizes) + (votes == GOOD) @ np.log(1 - chance_bad).T + (votes == BAD) @ np.log(chance_bad).T
        member = np.exp(scores - scores.max(axis=1, keepdims=True))
        member /= member.sum(axis=1, keepdims=True)
        if before is not None and abs(sizes[0] - before) <= tolerance * sizes.sum():
            break
        before = sizes[0]
    return dict(zip(counts, member[:, 0].tolist()))


def chance_of_good(measured: DataFrame, m: Column) -> Column:
    """The posterior quality probability as a column over the measures ``m``, fitted on all rows of ``measured``."""
    rules = list(votes(m).values())
    code = sum(((vote + 1) * 3**i for i, vote in enumerate(rules)), F.lit(0))
    digits = lambda value: tuple(value // 3**i % 3 - 1 for i in range(len(rules)))
    counts = {digits(row["code"]): row["count"] for row in measured.groupBy(code.alias("code")).count().collect()}
    chances = fit_votes(counts) if counts else {}
    return F.get(F.array(*[F.lit(chances.get(digits(value), 0.0)) for value in range(3**len(rules))]), code)


def base_failed(m: Column) -> Column:
    """Whether a text is too short or repeats itself too much, whatever the rules say."""
    return (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])


def judge_quality(docs: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """Measure every text and say whether it is worth keeping.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row with the measures, ``base_failed`` (under 50 words,
    or more than half of the words in repeated three-word windows),
    ``p_good`` (posterior quality probability) and ``kept``. NULL and empty
    texts have no words and fail. Repeated rows are judged alike. An empty
    table gives an empty result.
    """
    measured, m = materialize(docs.select("doc_id", measures(F.col("text")).alias("m"))), F.col("m")
    return (measured.select("doc_id", "m.*", base_failed(m).alias("base_failed"), chance_of_good(measured, m).alias("p_good"))
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= keep_from)))


def keep_good(docs: DataFrame, keep_from: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that :func:`judge_quality` would keep, with all their columns.

    The rows are staged once with their measures beside them and then filtered
    in place, so texts are never shuffled to meet their verdict. Rows with NULL
    or empty texts go; repeated rows stay or go together; an empty table stays
    empty.
    """
    name = free_name(docs, "measures")
    measured, m = materialize(docs.withColumn(name, measures(F.col("text")))), F.col(name)
    return measured.where(~base_failed(m) & (chance_of_good(measured, m) >= keep_from)).drop(name)
