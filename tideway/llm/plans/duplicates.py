"""Deduplication reports for whole documents, byte substrings and word sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, sha2, size, trim

from tideway.llm.core.expressions import covered_length
from tideway.llm.jaccard.join import near_duplicate_groups
from tideway.llm.plans.inputs import read_corpus_table
from tideway.llm.repeats.dedup import remove_all_repeats, remove_later_repeats


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's connected component at 90% Jaccard similarity on 3-word shingles."""
    groups = near_duplicate_groups(
        read_corpus_table(spark, data_dir), width=3, threshold=0.9
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bytes removed per document by keeping only each 100-byte substring's first copy."""
    return remove_later_repeats(read_corpus_table(spark, data_dir), window=100).select(
        "doc_id",
        col("length").alias("n_bytes"),
        covered_length("removed").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


REPEATED_WORDS_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS size FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, word, place, size = 35 AND count(*) OVER (PARTITION BY phrase) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM texts LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words removed per document by dropping all copies of repeated 35-word sequences."""
    normalized_text = regexp_replace(
        col("kept").cast("string"), r"\s{2,}|[\x09-\x0D]", " "
    )
    return remove_all_repeats(read_corpus_table(spark, data_dir), window=35).select(
        "doc_id",
        col("length").alias("n_words"),
        covered_length("removed").alias("n_removed"),
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )
