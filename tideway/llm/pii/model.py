"""Classify candidate PII spans using calibrated boosted trees and per-kind thresholds."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, explode, lit, pmod, xxhash64

from tideway.llm.core.expressions import nested_literal, let
from tideway.llm.pii.boosting import BoostedTrees
from tideway.llm.pii.features import extract_features
from tideway.llm.pii.matching import find_matches
from tideway.llm.pii.patterns import CANDIDATE_PATTERNS

_FOLDS = 4
_SPAN_TOLERANCE_CHARS = 4
_MIN_THRESHOLD = 0.5


@dataclass(frozen=True)
class SpanModel:
    """Classifies a candidate as PII if its probability meets the threshold for its kind."""

    trees: BoostedTrees
    thresholds: dict[str, float]

    @classmethod
    def fit(
        cls, annotated_df: DataFrame, precision: float = 0.98, max_rows: int = 50_000
    ) -> Self:
        """Train on texts annotated with ``personal`` spans (see ``examples.ANNOTATED_SCHEMA``).

        A candidate is labeled positive if an annotated span has the same kind and nearly the same
        offsets. At most ``max_rows`` candidates, sampled by hash, are collected to the driver. A
        quarter of the texts is held out to calibrate probabilities and to find the lowest
        thresholds that achieve ``precision``.
        """
        match = col("match")

        def matches_annotation(span: Column) -> Column:
            offset_error = F.abs(span["start"] - match["start"]) + F.abs(
                span["stop"] - match["stop"]
            )
            return (span["kind"] == match["kind"]) & (
                offset_error <= _SPAN_TOLERANCE_CHARS
            )

        candidates_df = annotated_df.withColumn(
            "match", explode(find_matches(col("text"), CANDIDATE_PATTERNS))
        ).select(
            xxhash64("text", match).alias("lot"),
            match["kind"],
            extract_features(match),
            coalesce(exists("personal", matches_annotation), lit(False)),
            pmod(xxhash64("text"), lit(_FOLDS)) == 0,
        )
        sample = candidates_df.orderBy("lot").take(max_rows)
        if not sample:
            raise ValueError("the annotated texts hold no candidates to learn from")
        _, kinds, features, labels, held_out = map(np.array, zip(*sample, strict=True))

        trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
        kinds, features, labels = kinds[held_out], features[held_out], labels[held_out]
        trees = trees.calibrated(features, labels)
        probabilities = trees.probabilities(features)
        thresholds = {
            kind: _threshold_for_precision(
                probabilities[kinds == kind], labels[kinds == kind], precision
            )
            for kind in np.unique(kinds).tolist()
        }
        return cls(trees, thresholds)

    def probability(self, match: Column) -> Column:
        return let(extract_features(match), self.trees.probability)

    def threshold(self, kind: Column) -> Column:
        """Return the decision threshold for ``kind``.

        Kinds missing from the held-out set get null, so their candidates are never accepted.
        """
        return nested_literal(self.thresholds, "map<string, double>")[kind]


def _threshold_for_precision(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.unique(np.append(probabilities, 0).clip(_MIN_THRESHOLD)):
        accepted_labels = labels[probabilities >= threshold]
        if accepted_labels.sum() >= precision * len(accepted_labels):
            return float(threshold)
    return 1.0
