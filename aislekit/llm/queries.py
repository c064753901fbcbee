"""The corpus operators as jobs over a folder of tables, one function per job.

Each takes the session and the folder that holds ``documents``, ``pages``,
``labels`` and ``benchmark`` as Parquet tables, reads the tables whole and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislekit.llm import (common_lines, decontamination, html_text, language, mixing, personal_data, quality_ranking, quality_rules, repeats, secrets,
                          similarity, whitening)


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def mix(docs: DataFrame) -> DataFrame:
    """Mix the sources of ``docs`` by the weights 5, 2, 1 (repeating) to 150% of their words, at most two epochs of any."""
    weight = F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), ((F.col("position") - 1) % 3 + 1).cast("int"))
    return mixing.mix_sources(docs, weight, share=1.5, max_repeats=2.0).select("doc_id", "size", "source_size", "target", "taken", "source")


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of all documents."""
    return mix(read(spark, root, "documents"))


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measure every document and keep or reject it by the combined quality rules."""
    return (quality_rules.judge_quality(read(spark, root, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "p_good"))


def digest(spans: str) -> Column:
    """SHA-256 of a list of spans joined by commas, in lowercase hex."""
    return F.sha2(F.array_join(spans, ","), 256)


def count_kind(kind: str) -> Column:
    """How many of the base spans are of a kind."""
    return F.size(F.filter("base", lambda span: span.startswith(f"{kind}:"))).cast("long").alias(f"n_{kind}")


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of the plain finds and all spans."""
    found = personal_data.personal_data(read(spark, root, "documents"))
    return found.select("doc_id", *[count_kind(k) for k in ("email", "ip", "card", "phone")],
                        digest("base").alias("base_sha256"), F.array_join("spans", ",").alias("spans"))


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts per kind, a digest of the plain finds and all spans."""
    found = secrets.find_secrets(read(spark, root, "documents"))
    return found.select("doc_id", *[count_kind(k) for k in ("assign", "access", "hex")],
                        digest("base").alias("base_sha256"), F.array_join("spans", ",").alias("spans"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents that are near copies of each other."""
    return similarity.similar_documents(read(spark, root, "documents"))


def find_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found inside documents, with the share of the item's shingles that the document holds."""
    return decontamination.find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark")).drop("text_hash")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; a fifth of the documents, by a checksum of the id, is held out of the fit."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return (quality_ranking.rank_quality(read(spark, root, "documents"), read(spark, root, "labels").where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality_ranking.THRESHOLD).cast("int").alias("predicted")))


def extract_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Cut passages of 100 bytes or more that occur earlier out of every document."""
    return (repeats.remove_repeats(read(spark, root, "documents"))
            .select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")))


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document and web page: ``doc_id`` or ``page_id``, ``language`` and its probability.

    Documents have a source in place of a host, and no markup. The ``lang``
    column of ``documents`` only labels the texts that the model is fitted on.
    """
    docs, none = read(spark, root, "documents"), F.lit(None).cast("string")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract("html", r"""(?i)<html[^>]*\slang\s*=\s*["']?([a-z]+)""", 1))
    plain = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    texts = docs.select("doc_id", F.lit(None).cast("long").alias("page_id"), F.col("source").alias("host"), none.alias("ending"), none.alias("declared"), "text").union(
        read(spark, root, "pages").select(F.lit(None).cast("long"), "page_id", host, F.element_at(F.split(host, r"\."), -1), declared, plain))
    return language.identify_language(texts, docs.select("text", "lang")).select("doc_id", "page_id", "language", "probability")


def drop_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cut lines that at least ten documents hold out of every document."""
    return (common_lines.drop_common_lines(read(spark, root, "documents"), min_docs=10)
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the sixteen leading components of all, scaled to variance one."""
    return whitening.whiten(read(spark, root, "embeddings"), components=16)
