"""Per-language interpolated modified Kneser-Ney models (Chen and Goodman, 1999).

The models are byte-level, so they need no vocabulary and work for any script. Every n-gram of
every text is counted, with no pruning.

A model is stored as additive weights: the log probability of a byte is the uniform log
probability, plus the backoff weight of each preceding context, plus the gain of each n-gram ending
in that byte. Entries can therefore be looked up independently. Frequent entries are shipped to the
tasks as sorted hash arrays of bounded size; any that do not fit stay in a DataFrame and are joined.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    forall,
    least,
    lit,
    log,
    log1p,
    log2,
    rint,
    sequence,
    shiftright,
    try_divide,
    when,
)

from tideway.llm.core.arrays import (
    find_sorted,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    segment_sum,
)
from tideway.llm.core.frames import (
    map_text_batches,
    materialize_lookup_table,
    union_all,
)
from tideway.llm.quality.byte_grams import (
    MAX_ORDER,
    ByteNgrams,
    backoff_hashes,
    entry_hash,
)
from tideway.session import materialize

# Weights are fixed-point multiples of this many nats, so sums do not depend on summation order.
WEIGHT_UNIT = 2.0**-24

_UNIFORM_PROBABILITY = 1 / 256
# Standard discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class HashArrays:
    """A model's frequent entries, sorted by hash. ``complete`` means there are no rare entries.

    Highest-order n-grams store their full log probability, so most bytes need a single lookup.
    """

    order: int
    hashes: np.ndarray
    weights: np.ndarray
    complete: bool

    def score(self, batch: pa.RecordBatch) -> dict[str, np.ndarray | pa.Array]:
        """Return each text's total ``weight`` from these arrays and its ``missed`` hashes."""
        ngrams = ByteNgrams.of(batch, self.order)
        ngram_found, ngram_weights = self._look_up(
            entry_hash(ngrams.language, self.order, ngrams.gram, False)
        )
        hashes = backoff_hashes(
            ngrams.language[~ngram_found], ngrams.gram[~ngram_found], self.order
        )
        found, weights = self._look_up(hashes)
        ngram_weights[~ngram_found] = weights.sum(axis=1) + round(
            math.log(_UNIFORM_PROBABILITY) / WEIGHT_UNIT
        )

        is_miss = ~(found | self.complete)
        miss_counts = np.zeros(len(ngram_found), np.int8)
        miss_counts[~ngram_found] = is_miss.sum(axis=1)
        misses_per_byte = miss_counts.take(ngrams.numbers)
        missed_ids = ngrams.numbers[misses_per_byte > 0]
        missed_hashes = hashes[is_miss][
            concat_ranges(
                lengths_to_offsets(miss_counts)[missed_ids], miss_counts[missed_ids]
            )
        ]
        return {
            "weight": segment_sum(ngram_weights.take(ngrams.numbers), ngrams.offsets),
            "missed": make_list_array(
                segment_sum(misses_per_byte, ngrams.offsets), missed_hashes
            ),
        }

    def _look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a found mask and each hash's weight (0 if absent).

        Hashes are searched in sorted order for cache locality.
        """
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        found, indices = find_sorted(self.hashes, unique_hashes)
        weights = np.zeros(len(unique_hashes), np.int64)
        weights[found] = self.weights[indices[found]]
        return found[inverse], weights[inverse]


class LanguageModel(NamedTuple):
    """Frequent entries as in-memory arrays, and the rest as (``hash``, ``weight``) rows."""

    common: HashArrays
    rare: DataFrame


def fit_model(
    texts: DataFrame, order: int = 5, max_array_entries: int = 1 << 21
) -> LanguageModel:
    """Fit a model per language from ``text`` (bytes) and ``language`` (a hash of its name)."""
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be 1 to {MAX_ORDER}")
    counts = materialize(_adjusted_counts(texts, order), "gram-counts")
    discounted = materialize(_apply_discounts(counts), "discounted")
    entries = materialize(_build_model_entries(discounted, order), "model")

    level_counts = sorted(entries.groupBy("level").count().collect(), reverse=True)
    within_limit = np.cumsum([count for _, count in level_counts]) <= max_array_entries
    is_common = col("level").isin(
        [level for level, _ in level_counts[: within_limit.sum()]]
    )
    common = entries.filter(is_common).select("hash", coalesce("whole", "weight"))
    common = common.toArrow().sort_by("hash")
    arrays = HashArrays(
        order, *(column.to_numpy() for column in common), bool(within_limit.all())
    )
    return LanguageModel(arrays, entries.filter(~is_common).select("hash", "weight"))


def _suffix(size: Column | int) -> Column:
    return col("gram") % F.pow(lit(256), size).cast("long")


def _adjusted_counts(texts: DataFrame, order: int) -> DataFrame:
    """Compute Kneser-Ney adjusted counts for n-grams of every order.

    The highest order uses raw counts; lower orders use continuation counts (the number of
    distinct preceding bytes).
    """

    def count_ngrams(batch: pa.RecordBatch) -> pa.RecordBatch:
        ngrams = ByteNgrams.of(batch, order)
        counts = np.bincount(ngrams.numbers)
        return pa.record_batch(
            {"language": ngrams.language, "gram": ngrams.gram, "seen": counts}
        )

    size, raw_count = col("size"), F.sum("seen")
    return (
        map_text_batches(
            texts.select("text", "language"),
            count_ngrams,
            "language long, gram long, seen long",
        )
        .groupBy("language", "gram")
        .agg(raw_count.alias("seen"))
        .withColumn("size", explode(sequence(lit(1), lit(order))))
        .withColumns({"gram": _suffix(size), "longer": _suffix(size + 1)})
        .groupBy("language", "size", "gram")
        .agg(
            when(size == order, raw_count)
            .otherwise(count_distinct("longer"))
            .alias("count"),
            raw_count.alias("seen"),
        )
    )


def _apply_discounts(counts: DataFrame) -> DataFrame:
    """Add each n-gram's discounted probability (``share``) and its context's ``backoff`` weight."""
    count = col("count")
    n = {k: count_if(count == k) for k in (1, 2, 3, 4)}
    ratio = try_divide(n[1], n[1] + 2 * n[2])
    estimates = array(
        *(k - (k + 1) * ratio * try_divide(n[k + 1], n[k]) for k in (1, 2, 3))
    )
    is_valid = (n[4] > 0) & forall(estimates, lambda estimate: estimate > 0)
    discounts = counts.groupBy("language", "size").agg(
        when(is_valid, estimates)
        .otherwise(lit(list(_FALLBACK_DISCOUNTS)))
        .alias("discounts")
    )
    discount = col("discounts")[least(count, lit(3)) - 1]
    context_window = Window.partitionBy("language", "size", shiftright("gram", 8))
    context_total = F.sum(count).over(context_window)
    return (
        counts.join(
            materialize_lookup_table(discounts, "discounts"), ["language", "size"]
        )
        .withColumns(
            {
                "share": (count - discount) / context_total,
                "backoff": F.sum(discount).over(context_window) / context_total,
            }
        )
        .drop("discounts", "count")
    )


def _interpolate(discounted: DataFrame, order: int) -> DataFrame:
    """Add ``lower``, the probability of each n-gram's last byte under the next lower order."""
    by_order = [
        discounted.filter(col("size") == 1).withColumn(
            "lower", lit(_UNIFORM_PROBABILITY)
        )
    ]
    for size in range(2, order + 1):
        probability = col("share") + col("backoff") * col("lower")
        lower_order = by_order[-1].select(
            "language", col("gram").alias("suffix"), probability.alias("lower")
        )
        ngrams = discounted.filter(col("size") == size).withColumn(
            "suffix", _suffix(size - 1)
        )
        joined = ngrams.join(lower_order, ["language", "suffix"]).drop("suffix")
        by_order.append(materialize(joined, "interpolated") if size < order else joined)
    return union_all(by_order)


def _build_model_entries(discounted: DataFrame, order: int) -> DataFrame:
    """Return each entry's ``hash``, ``weight`` and ``level`` (its log2 frequency bucket).

    Highest-order n-grams also get their full log probability in ``whole``.
    """

    def hash_entries(
        language: pa.Array, size: pa.Array, ngram: pa.Array, is_context: pa.Array
    ) -> pa.Array:
        return pa.array(
            entry_hash(*map(np.asarray, (language, size, ngram, is_context)))
        )

    def to_fixed_point(column_name: str) -> Column:
        return rint(col(column_name) / WEIGHT_UNIT).cast("long")

    backoff_prob = col("backoff") * col("lower")
    gain = log1p(col("share") / backoff_prob).alias("nats")
    log_prob = when(col("size") == order, log(col("share") + backoff_prob)).alias(
        "whole"
    )
    gains = _interpolate(discounted, order).select(
        "language", "size", "gram", gain, log_prob, "seen"
    )
    backoffs = discounted.groupBy(
        "language", "size", shiftright("gram", 8).alias("gram")
    ).agg(log(F.max("backoff")).alias("nats"), F.sum("seen").alias("seen"))
    entries = gains.withColumn("is_context", lit(False)).unionByName(
        backoffs.withColumn("is_context", lit(True)), allowMissingColumns=True
    )
    return entries.select(
        arrow_udf(hash_entries, "long")("language", "size", "gram", "is_context").alias(
            "hash"
        ),
        to_fixed_point("nats").alias("weight"),
        to_fixed_point("whole").alias("whole"),
        floor(log2("seen")).alias("level"),
    )
