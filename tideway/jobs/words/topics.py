"""Topic modelling of the text stream, with topic proportions over time."""

from datetime import timedelta

from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    desc,
    from_json,
    greatest,
    least,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    sqrt,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from tideway.functions.clock import MINUTE, slot_start
from tideway.jobs.words.parse import explode_words
from tideway.session import materialize, get_shuffle_partitions

_SEED = 7
# For full weight, a word's chi-squared must be this many standard deviations above its expected
# value under uniform usage.
_MIN_DEVIATIONS = 3
# The variance of its frequency over time must also be at least this fraction of its squared mean.
_MIN_VARIATION = 0.1
# Weight floor for words far below these thresholds.
_MIN_WEIGHT = 0.05
# Sparse topic-word prior: most words are irrelevant to most topics.
_WORD_CONCENTRATION = 0.01


def topic_shares(
    lines: DataFrame,
    topics: int = 8,
    window: timedelta = 5 * MINUTE,
    num_features: int = 1 << 15,
    iterations: int = 20,
    num_top_words: int = 8,
) -> DataFrame:
    """Return the ``share`` of each ``topic`` per non-empty window, with its ``top_words``.

    Fits latent Dirichlet allocation (Hoffman, Blei and Bach, 2010), treating each window's word
    counts as a document. All words are included, lowercased, stripped of attached punctuation and
    weighted by how much their frequency varies over time. Hashing them into ``num_features``
    buckets fixes the model size; the vocabulary stays in a DataFrame that is joined to label the
    topics. The shares in each window sum to 1.
    """
    per_window = explode_words(lines, _tokenize).groupBy(
        slot_start("line_time", window).alias("window_start"), "word"
    )
    weighted_counts = materialize(
        _weight_by_burstiness(materialize(per_window.count(), "window-words")),
        "word-uses",
    )
    shares = materialize(
        _fit_topic_distributions(
            _build_feature_vectors(weighted_counts, num_features), topics, iterations
        ),
        "topic-shares",
    )
    labels = _labels(weighted_counts, shares, num_top_words)
    return shares.join(labels, "topic").select(
        "window_start", "topic", "share", "top_words"
    )


def _tokenize(line: Column) -> Column:
    """Extract lowercase alphanumeric runs and standalone non-alphanumeric tokens, such as emoji."""
    alphanumeric = r"\p{L}\p{M}\p{N}"
    pattern = f"[{alphanumeric}]++|(?<![^ ])[^ {alphanumeric}]++(?![^ ])"
    return regexp_extract_all(lower(line), lit(pattern), 0)


def _weight_by_burstiness(counts: DataFrame) -> DataFrame:
    """Return per-window word counts as ``amount``, down-weighting words with a steady frequency.

    Burstiness is Pearson's chi-squared against uniform usage across windows. Full weight requires
    both statistical significance and a large effect size per occurrence, because with enough text
    even stop words are significant.
    """
    window_totals = counts.groupBy("window_start").agg(
        F.sum("count").alias("window_words")
    )
    window_totals = materialize(window_totals, "window-sizes")
    window_count, total_words = window_totals.agg(
        F.count("*"), F.sum("window_words")
    ).first()

    count, word_total = col("count"), F.sum("count")
    expected_chi2 = lit(max(window_count - 1, 0))
    excess_chi2 = (
        F.sum(count / col("window_words") * count) * total_words / word_total
        - word_total
        - expected_chi2
    )
    threshold = greatest(
        _MIN_DEVIATIONS * sqrt(2 * expected_chi2), _MIN_VARIATION * word_total
    )
    weight = F.round(
        greatest(least(excess_chi2 / threshold, lit(1)), lit(_MIN_WEIGHT)), 4
    )
    weights = (
        counts.join(window_totals, "window_start")
        .groupBy("word")
        .agg(weight.alias("weight"))
    )
    weighted_count = (count * col("weight")).cast("decimal(24, 4)").alias("amount")
    return counts.join(weights, "word").select("window_start", "word", weighted_count)


def _build_feature_vectors(weighted_counts: DataFrame, num_features: int) -> DataFrame:
    """Build a sparse ``features`` vector of weighted counts per window using feature hashing."""
    entries = sort_array(collect_list(struct("bucket", "amount")))
    # No SQL function builds a sparse vector, so round-trip its storage format through JSON.
    vector_struct = struct(
        lit(0), lit(num_features), entries["bucket"], entries["amount"]
    )
    vector_json = to_json(
        struct(vector_struct.cast(VectorUDT.sqlType().simpleString()).alias("features"))
    )
    vector = from_json(vector_json, StructType().add("features", VectorUDT()))[
        "features"
    ]
    return materialize(
        weighted_counts.groupBy(
            "window_start", pmod(F.hash("word"), lit(num_features)).alias("bucket")
        )
        .agg(F.sum("amount").alias("amount"))
        .groupBy("window_start")
        .agg(vector.alias("features")),
        "window-vectors",
    )


def _fit_topic_distributions(
    vectors: DataFrame, topics: int, iterations: int
) -> DataFrame:
    if vectors.isEmpty():
        return vectors.select(
            "window_start", lit(0).alias("topic"), lit(0.0).alias("share")
        )
    # Deterministic partitioning and ordering make the seeded training reproducible.
    documents = vectors.repartition(
        get_shuffle_partitions(vectors.sparkSession), "window_start"
    )
    documents = documents.sortWithinPartitions("window_start")
    model = LDA(
        k=topics,
        maxIter=iterations,
        subsamplingRate=1.0,
        learningOffset=0.001,
        topicConcentration=_WORD_CONCENTRATION,
        seed=_SEED,
    ).fit(documents)
    shares = posexplode(vector_to_array(col("topicDistribution"))).alias(
        "topic", "share"
    )
    return model.transform(documents).select("window_start", shares)


def _labels(
    weighted_counts: DataFrame, shares: DataFrame, num_top_words: int
) -> DataFrame:
    """Label each topic with the words that are frequent in its windows and rare in the others."""
    topic_word_count = F.sum(col("amount") * col("share"))
    relevance = F.round(log(topic_word_count**3 / F.sum("amount") ** 2), 6).alias(
        "relevance"
    )
    rank = row_number().over(
        Window.partitionBy("topic").orderBy(desc("relevance"), "word")
    )
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        weighted_counts.join(shares, "window_start")
        .groupBy("topic", "word")
        .agg(relevance)
        .withColumn("place", rank)
        .filter(col("place") <= num_top_words)
        .groupBy("topic")
        .agg(array_join(ranked_words, " ").alias("top_words"))
    )
