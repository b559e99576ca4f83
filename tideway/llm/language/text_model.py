"""Naive Bayes over byte trigrams, trained with the corpus's declared languages as labels."""

import re
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, desc, lit, when

from tideway.llm.core.arrays import make_list_array, segment_sum
from tideway.llm.core.frames import map_text_batches, apply_text_udf
from tideway.llm.core.texts import Texts

# The ISO 639 tag for miscellaneous languages.
RARE_LANGUAGES = "mis"

_BATCH_BYTES = 1 << 19
_BUCKET_BITS = 15
_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Lowercases ASCII letters and maps other ASCII bytes to spaces. Non-ASCII bytes count as letters.
_CASE_FOLD_TABLE = re.sub(rb"[^a-z\x80-\xFF]", b" ", bytes(range(256)).lower())
# Smoothing: the probability mass each language reserves for names, code and quotations.
_FOREIGN_SHARE = 0.1
# Each byte appears in three trigrams, so scores are scaled down to avoid triple counting.
_TRIGRAM_OVERLAP = 3
# A text's training weight is capped at this many letters, so one bad label cannot skew a class.
_FULL_WEIGHT_LENGTH = 1024
_WEIGHT_UNIT = 2.0**-10


@dataclass(frozen=True)
class TextModel:
    """Log-likelihood ratios against a uniform baseline, per language and trigram hash bucket."""

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, texts: DataFrame, max_languages: int) -> Self:
        """Fit the model on the trigram counts of every ``text`` with a ``declared`` language.

        Languages outside the ``max_languages`` most frequent are merged into a single class.
        """
        training_texts = texts.filter(col("declared").isNotNull())
        language_counts = (
            training_texts.groupBy("declared")
            .count()
            .orderBy(desc("count"), "declared")
        )
        languages = [
            row["declared"] if rank < max_languages else RARE_LANGUAGES
            for rank, row in enumerate(language_counts.take(max_languages + 1))
        ]
        labelled = training_texts.select(
            "text", language_class_index(col("declared"), languages).alias("number")
        )
        partial_counts = map_text_batches(
            labelled, _count_trigrams, "cell long, count long", _BATCH_BYTES
        )
        flat_idx, totals = partial_counts.groupBy("cell").sum("count").toArrow()

        counts = np.zeros((len(languages), _BUCKETS))
        counts.flat[flat_idx.to_numpy()] = totals.to_numpy()
        lift = counts * _BUCKETS / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        log_ratios = (
            np.log((1 - _FOREIGN_SHARE) * lift + _FOREIGN_SHARE) / _TRIGRAM_OVERLAP
        )
        return cls(languages, np.rint(log_ratios / _WEIGHT_UNIT).astype(np.int16))

    def log_likelihoods(self, texts: DataFrame) -> Column:
        """Return each text's per-language scores, followed by a 0 for the uniform baseline."""
        return apply_text_udf(
            texts, self._score, "array<double>", batch_bytes=_BATCH_BYTES
        )

    def _score(self, batch: pa.RecordBatch) -> pa.ListArray:
        buckets, offsets = _trigram_buckets(Texts.of(batch["text"]))
        scores = np.zeros((len(batch), len(self.languages) + 1))
        for class_idx, weights in enumerate(self.weights):
            scores[:, class_idx] = (
                segment_sum(weights.take(buckets), offsets) * _WEIGHT_UNIT
            )
        return make_list_array(np.full(len(batch), scores.shape[1]), scores.ravel())


def language_class_index(declared: Column, languages: list[str]) -> Column:
    """Return the class index of a language seen in training. Rare languages share the last one."""
    position = array_position(lit(languages).cast("array<string>"), declared)
    return when(position == 0, len(languages)).otherwise(position) - 1


def _trigram_buckets(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram around each letter, and the per-text offsets."""
    case_folded = np.frombuffer(
        texts.data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8
    )
    padded = np.insert(case_folded, texts.offsets, ord(" ")).astype(np.uint32)
    letter_idx = np.flatnonzero(padded[1:-1] != ord(" "))
    trigrams = (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:])[letter_idx]
    offsets = np.searchsorted(letter_idx, texts.offsets + np.arange(len(texts) + 1))
    return (trigrams * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS).astype(np.int64), offsets


def _count_trigrams(batch: pa.RecordBatch) -> pa.RecordBatch:
    buckets, offsets = _trigram_buckets(Texts.of(batch["text"]))
    lengths = np.diff(offsets)
    weights = np.ceil(_FULL_WEIGHT_LENGTH**2 / np.maximum(lengths, _FULL_WEIGHT_LENGTH))
    buckets += np.repeat(batch["number"].to_numpy() * _BUCKETS, lengths)
    counts = np.bincount(buckets, np.repeat(weights, lengths)).astype(np.int64)
    flat_idx = np.flatnonzero(counts)
    return pa.record_batch({"cell": flat_idx, "count": counts[flat_idx]})
