"""Reports on what must not be trained on unchecked: personal data, licenses and benchmarks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    signum,
    size,
    sort_array,
    struct,
    transform,
)

from tideway.llm.core.expressions import covered_length
from tideway.llm.decontamination.leaks import find_contamination
from tideway.llm.licenses.scan import scan_licenses
from tideway.llm.pii.examples import generate_synthetic_examples
from tideway.llm.pii.model import SpanModel
from tideway.llm.pii.patterns import BASE_PATTERNS, KINDS
from tideway.llm.pii.redaction import find_personal_data
from tideway.llm.plans.inputs import read_corpus_table


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as ``kind:start:stop``, with counts per base pattern."""
    model = SpanModel.fit(generate_synthetic_examples(spark))

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    return find_personal_data(read_corpus_table(spark, data_dir), model).select(
        "doc_id",
        *(
            count_spans(pattern.kind).alias(f"n_{pattern.kind}")
            for pattern in BASE_PATTERNS
        ),
        sha2(_format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("spans")).alias("spans"),
    )


def _format_spans(spans: Column) -> Column:
    def to_sortable_entry(span: Column) -> Column:
        formatted = concat_ws(":", span["kind"], span["start"], span["stop"]).alias(
            "written"
        )
        return struct(
            array_position(lit(KINDS), span["kind"]), span["start"], formatted
        )

    return array_join(sort_array(transform(spans, to_sortable_entry))["written"], ",")


_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

LICENSE_MENTIONS_SQL = f"""
WITH words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM documents)
), labelled AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER text = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER text = 'public'
            AND lead(word, 2) OVER text = 'license' THEN 'gpl' END AS label
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word,
    max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN labelled USING (doc_id) GROUP BY doc_id
"""


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license mentions, matched license notices and best match score."""
    mention_labels = col("mentions.label")
    mention_positions = col("mentions.first_word")
    scores = array_append("notices.containment", signum(size("mentions")))

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min(mention_positions).alias("first_word"),
        array_max(mention_positions).alias("last_word"),
        format_labels(mention_labels).alias("base_labels"),
        format_labels(concat(mention_labels, "notices.label")).alias("labels"),
        array_max(scores).alias("score"),
    )


BENCHMARK_LEAKS_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_WORDS_SQL} AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), ahead AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM words
), windows AS (
    SELECT item_id, least(len(words), 10) AS size, words[place:place + 9] AS phrase
    FROM (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words FROM benchmark),
        unnest(generate_series(1, greatest(len(words) - 9, 1))) AS starts(place)
    WHERE len(words) > 0
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM (SELECT doc_id, place, words[1:size] AS phrase
          FROM ahead JOIN (SELECT DISTINCT size FROM windows) ON len(words) >= size)
    JOIN windows USING (phrase)
)
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: words covered and items matched."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(
        read_corpus_table(spark, data_dir), benchmark, window=10
    ).select(
        "doc_id",
        "n_words",
        covered_length("hits").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("hits") > 0).alias("contaminated"),
    )
