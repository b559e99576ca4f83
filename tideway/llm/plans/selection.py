"""Reports for selecting training documents: quality filtering and language identification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tideway.llm.language.identify import identify_languages
from tideway.llm.language.web import extract_markup_language, extract_visible_text
from tideway.llm.plans.inputs import read_corpus_table
from tideway.llm.quality.rules import evaluate_quality

QUALITY_SIGNALS_SQL = r"""
WITH texts AS (
    SELECT doc_id, text, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10))
         IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
), phrases AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS phrase
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
), covered AS (
    SELECT doc_id, max(copies) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS copies
    FROM (SELECT *, count(*) OVER (PARTITION BY doc_id, phrase) AS copies FROM phrases)
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN (
    SELECT doc_id, count(*) AS repeated FROM covered WHERE copies > 1 GROUP BY doc_id
) USING (doc_id)
"""


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals, per-language perplexity and filter decision."""
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    perplexity_cols = "perplexity", "min_perplexity", "max_perplexity"
    evaluated_df = evaluate_quality(read_corpus_table(spark, data_dir))
    return evaluated_df.select(
        "doc_id", *signal_cols, "base_failed", "kept", *perplexity_cols
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the language of each document (by ``doc_id``) and web page (by ``page_id``).

    Pages use the language declared in their markup and their URL. Documents only have a language
    label and a source name, which is used in place of a host.
    """
    html = col("html")
    docs = read_corpus_table(spark, data_dir).select(
        "doc_id", "text", col("lang").alias("declared"), col("source").alias("address")
    )
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id",
        extract_visible_text(html).alias("text"),
        extract_markup_language(html).alias("declared"),
        col("url").alias("address"),
    )
    combined_df = docs.unionByName(pages, allowMissingColumns=True)
    identified_df = identify_languages(combined_df, col("declared"), col("address"))
    return identified_df.select(
        "doc_id", "page_id", "declared", "language", "confidence", "kept"
    )
