"""Document quality filtering: heuristic rules followed by a per-language perplexity band."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    greatest,
    lit,
    percentile,
    sha2,
    sqrt,
    struct,
    unhex,
    xxhash64,
)

from tideway.llm.core.frames import (
    join_results_on_key,
    map_text_batches,
    materialize_lookup_table,
    utf8_bytes,
)
from tideway.llm.core.texts import ALPHANUMERIC, Texts
from tideway.llm.quality.kneser_ney import WEIGHT_UNIT, LanguageModel, fit_model
from tideway.llm.quality.signals import SIGNALS_SCHEMA, compute_text_signals
from tideway.session import materialize

_MIN_WORDS = 10
_MAX_REPEATED_PERCENT = 20
# Lower bound on the spread, in nats per word, for languages whose documents are very similar.
_MIN_SPREAD = 0.3
# Word count at which sampling noise gives a text twice the variance of a long text.
_NOISY_WORDS = 100


def prepare_training_texts(docs: DataFrame) -> DataFrame:
    """Select the input for ``fit_model``: each text as bytes, with a hash of its ``lang``."""
    return docs.select(utf8_bytes().alias("text"), xxhash64("lang").alias("language"))


def evaluate_quality(
    docs: DataFrame,
    model: LanguageModel | None = None,
    iqrs_below: float = 8,
    iqrs_above: float = 5,
) -> DataFrame:
    """Add the ``compute_text_signals`` counts, per-word ``perplexity``, its band, and two flags.

    ``base_failed``: fewer than 10 words, or more than 20% of them in repeated phrases.
    ``kept``: not failed, and between ``min_perplexity`` and ``max_perplexity`` inclusive.
    The band extends ``iqrs_below`` and ``iqrs_above`` interquartile ranges from the median log
    perplexity of the language's distinct texts that pass the base rules, and is wider for short
    texts. Boilerplate falls below the band; gibberish, word lists and foreign text fall above it.
    By default, the model is fitted on ``docs``.

    Null texts are treated as empty and fail; long texts are scored without truncation. A null
    ``lang`` is treated as a separate language. Identical texts in a language get the same result
    regardless of id. The band is null if all of a language's texts fail. Empty input produces
    empty output.
    """
    key = struct(
        xxhash64("lang").alias("language"), unhex(sha2(utf8_bytes(), 256)).alias("text")
    )
    texts = docs.select(
        key.alias("key"), utf8_bytes().alias("text"), key["language"].alias("language")
    )
    scored = _score(texts, model or fit_model(prepare_training_texts(docs)))

    n_words = col("n_words")
    entropy = col("entropy")
    too_repetitive = 100 * col("n_repeat_words") > _MAX_REPEATED_PERCENT * n_words
    flagged = scored.withColumn("base_failed", (n_words < _MIN_WORDS) | too_repetitive)
    spread = col("spread") * sqrt(1 + _NOISY_WORDS / (n_words + 1))
    low = col("median") - iqrs_below * spread
    high = col("median") + iqrs_above * spread
    results = flagged.join(
        _compute_perplexity_bands(flagged.filter(~col("base_failed"))),
        "language",
        "left",
    ).select(
        *flagged.drop("language", "entropy").columns,
        exp(entropy).alias("perplexity"),
        exp(low).alias("min_perplexity"),
        exp(high).alias("max_perplexity"),
        (~col("base_failed") & entropy.between(low, high)).alias("kept"),
    )
    return join_results_on_key(docs, key, results)


def _score(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Compute the quality signals and per-word ``entropy`` for each distinct ``key``.

    For entropy, the end of the text counts as one word. Otherwise only alphanumeric runs count,
    so that list separators do not dilute the score.
    """
    arrays = model.common

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        passthrough = {name: batch[name] for name in ("key", "language")}
        term_counts = {"terms": Texts.of(batch["text"]).word_counts(ALPHANUMERIC)}
        return pa.record_batch(
            passthrough
            | compute_text_signals(batch["text"])
            | term_counts
            | arrays.score(batch)
        )

    schema = f"""key struct<language long, text binary>, language long, {SIGNALS_SCHEMA},
        terms long, weight long, missed array<long>"""
    scored = materialize(
        map_text_batches(texts, score_batch, schema).distinct(), "scores"
    )
    weight = col("weight")
    if not arrays.complete:
        rare_matches = scored.select("key", explode("missed").alias("hash")).join(
            model.rare, "hash"
        )
        rare_weights = rare_matches.groupBy("key").agg(F.sum("weight").alias("rest"))
        scored = scored.join(
            materialize_lookup_table(rare_weights, "rare-weights"), "key", "left"
        )
        weight += coalesce("rest", lit(0))
    entropy = -weight * WEIGHT_UNIT / (col("terms") + 1)
    return scored.withColumn("entropy", entropy).drop(
        "terms", "weight", "missed", "rest"
    )


def _compute_perplexity_bands(scored: DataFrame) -> DataFrame:
    """Compute each language's entropy ``median`` and ``spread`` from 0.01-nat histogram bins."""
    histogram = scored.groupBy(
        "language", F.round("entropy", 2).alias("entropy")
    ).count()
    quartiles = percentile("entropy", [0.25, 0.5, 0.75], col("count"))
    spread = greatest(quartiles[2] - quartiles[0], lit(_MIN_SPREAD))
    bands = histogram.groupBy("language").agg(
        quartiles[1].alias("median"), spread.alias("spread")
    )
    return materialize_lookup_table(bands, "bands")
