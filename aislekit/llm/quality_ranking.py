"""Score text quality by pairwise ranking (Bradley-Terry).

Each text gets a worth, a weighted sum of its features. The chance that one
text is preferred over another is the logistic function of the difference of
their worths, so the weights come from logistic loss on feature differences of
preference pairs: every labelled text meets several of the other class. Scores
are quantiles in disguise: the worth is shifted so that the share of labelled
texts below the threshold equals the share of bad ones. The features of each
text are computed once; pairs, fit and threshold take in all labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislekit.llm.quality_rules import measures
from aislekit.operators.windows import number_rows
from aislekit.sources.staging import materialize

THRESHOLD = 0.3

#: With how many texts of the other class each text of the larger class is compared.
PAIRS_EACH = 8
FEATURES = ["symbols", "capitals", "repeats", "repeated_lines", "word_length", "short", "length"]


def features() -> list[Column]:
    """The features, each between 0 and about 1, from the measures of a text as columns."""
    words = F.greatest("n_words", F.lit(1))
    share = lambda name: F.least(F.col(name) / words, F.lit(1.0))
    return [F.least(share("n_symbols") * 4, F.lit(1.0)), F.least(share("n_capitals") * 2, F.lit(1.0)), share("n_repeat_words"),
            F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)), F.least(F.abs(F.col("word_chars") / words - 5.5) / 10, F.lit(1.0)),
            1 / (1 + F.col("n_words") / 10), F.log1p("n_words") / 12]


@dataclass
class Ranking:
    """Weights per feature, and the worth at which a text scores ``THRESHOLD``."""

    weights: list[float]
    cut: float

    def worth(self) -> Column:
        return sum((F.lit(w) * F.col(name) for w, name in zip(self.weights, FEATURES)), F.lit(0.0))

    def score(self) -> Column:
        """Score from 0 to 1 as a column over the features."""
        return 1 / (1 + F.exp(F.lit(log((1 - THRESHOLD) / THRESHOLD)) - (self.worth() - F.lit(self.cut))))


def preference_pairs(numbered: DataFrame, n_bad: int, n_good: int) -> DataFrame:
    """Feature differences of pairs of a good and a bad text, and ``label``: 1 for good minus bad, 0 for bad minus good.

    ``numbered`` has the bad texts at positions 1 to ``n_bad`` and the good
    ones after them, each in random order. Every text is in at least one pair.
    """
    few, first_few, first_many = (n_good, n_bad, 0) if n_good < n_bad else (n_bad, 0, n_bad)
    is_few = (F.col("position") > first_few) & (F.col("position") <= first_few + few)
    turn = F.explode(F.sequence(F.lit(0), F.lit(PAIRS_EACH - 1)))
    many = numbered.where(~is_few).select((F.col("position") - first_many).alias("place"), *FEATURES, turn.alias("turn"))
    partner = F.pmod(F.col("place") + F.col("turn") * (few // PAIRS_EACH + 1), F.lit(few)) + first_few + 1
    others = numbered.where(is_few).select(F.col("position").alias("partner"), *[F.col(name).alias(f"other_{name}") for name in FEATURES])
    label = F.pmod(F.col("place") + F.col("turn"), F.lit(2)).cast("double")
    sign = F.when(label == 1, 1.0).otherwise(-1.0) * (1 if n_bad <= n_good else -1)
    return many.withColumn("partner", partner).join(others, "partner").select(label.alias("label"), *[(sign * (F.col(name) - F.col(f"other_{name}"))).alias(name) for name in FEATURES])


def fit_ranking(known: DataFrame, decay: float = 1e-4) -> Ranking:
    """Fit on all labelled texts: ``doc_id``, ``quality`` (1 good, 0 bad) and the features."""
    numbered = materialize(number_rows(known.withColumns({"good": F.col("quality") > 0.5, "random": F.xxhash64("doc_id")}), ["good", "random"]))
    n_bad, n_good = numbered.agg(F.count_if(~F.col("good")), F.count_if("good")).first()
    if not n_bad or not n_good:
        return Ranking([0.0] * len(FEATURES), 5.0 if n_bad else -5.0)
    pairs = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(preference_pairs(numbered, n_bad, n_good)).select("label", "features")
    model = LogisticRegression(fitIntercept=False, standardization=False, regParam=decay).fit(pairs)
    ranking = Ranking([round(float(w), 6) for w in model.coefficients], 0.0)
    # As many texts fall below the cut as are bad.
    around = number_rows(numbered.select("random", ranking.worth().alias("worth")), ["worth", "random"]).where(F.col("position").isin(n_bad, n_bad + 1))
    return Ranking(ranking.weights, around.agg(F.avg("worth")).first()[0])


def rank_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every text of ``docs``; ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).

    Returns one row per input row: ``doc_id`` and ``score``, 0 to 1, higher for
    better texts. NULL and empty texts are scored as texts without words.
    Labels that are NULL or of no document are ignored, and other columns too.
    If all labels are good, or there is none, every text passes the threshold;
    if all are bad, none does. An empty table gives an empty result.
    """
    measured = docs.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    texts = materialize(measured.select("doc_id", *[feature.cast("double").alias(name) for feature, name in zip(features(), FEATURES)]))
    usable = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("quality")).distinct()
    return texts.select("doc_id", fit_ranking(texts.join(usable, "doc_id").distinct()).score().alias("score"))
