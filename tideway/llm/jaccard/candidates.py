"""Index segment signatures and build candidate cells from the lowest-cost posting lists."""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    dense_rank,
    desc,
    inline,
    lit,
    max_by,
    octet_length,
    struct,
    when,
)

from tideway.llm.core.frames import map_text_batches, total
from tideway.llm.core.shared_keys import find_shared_keys
from tideway.llm.jaccard.partition import SetPartition
from tideway.llm.jaccard.shingles import ShingleSets
from tideway.session import materialize

_POSTING_SCHEMA = (
    "signature long, set_id long, band int, segment int, spare int, empty boolean"
)
_POSTING_LIST_KEYS = ["signature", "step"]


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle width in words, and the minimum Jaccard similarity for two texts to match."""

    width: int
    threshold: Fraction

    def partition(self, texts: pa.Array) -> SetPartition:
        return SetPartition(ShingleSets(texts, self.width), self.threshold)

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


def find_candidate_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``text_id`` of each text that may have a near duplicate.

    A text is pruned if all its required probe steps can use subsets that no other text shares.
    Similarity is symmetric, so pruned texts need no further indexing either.
    """

    def extract_entries(batch: pa.RecordBatch) -> pa.RecordBatch:
        subsets = similarity.partition(batch["text"]).subsets()
        return pa.record_batch(
            {
                "key": subsets.signature,
                "text_id": batch["text_id"].take(subsets.row),
                "band": subsets.band.astype(np.int8),
                "spare": (subsets.segments - subsets.steps).astype(np.int32),
            }
        )

    expected_entries = (
        total(texts, octet_length("text")) * float(1 / similarity.threshold - 1) / 2
    )
    return (
        find_shared_keys(
            texts.select("text_id", "text"),
            extract_entries,
            "text_id long, band byte, spare int",
            expected_entries,
        )
        .groupBy("text_id", "band", "spare")
        .count()
        .filter(col("count") > col("spare"))
        .select("text_id")
        .distinct()
    )


def build_candidate_cells(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Assign materialized (``set_id``, ``text``) rows to cells, as (``cell``, ``set_id``, ``seeks``).

    For each of its near duplicates, a set is on the probe side (``seeks``) of a cell containing
    both. A cell is a union of posting lists, so similar sets are compared once rather than once per
    list. Each list is assigned to the minimum ``leader`` among the sets that probe it.
    """
    lookups = materialize(_allocate_steps(_index(sets, similarity)), "lookups")
    cells = (
        lookups.filter("seeks")
        .groupBy(_POSTING_LIST_KEYS)
        .agg(F.min("leader").alias("cell"))
    )
    return (
        lookups.join(materialize(cells, "cells"), _POSTING_LIST_KEYS)
        .groupBy("cell", "set_id")
        .agg(F.max("seeks").alias("seeks"))
    )


def _index(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return postings of shared signatures, with list lengths and the minimum set ID as ``first``."""

    def build_postings(deleted: bool) -> DataFrame:
        extract_postings = partial(_postings, similarity=similarity, deleted=deleted)
        postings = map_text_batches(
            sets.select("set_id", "text"), extract_postings, _POSTING_SCHEMA
        )
        return postings.withColumn("deleted", lit(deleted))

    subsets = materialize(build_postings(deleted=False), "subsets")
    signatures = materialize(subsets.select("signature").distinct(), "signatures")
    deletions = build_postings(deleted=True).join(signatures, "signature", "semi")
    index = subsets.unionByName(materialize(deletions, "deletions"))
    list_lengths = index.groupBy("signature").agg(
        count_if(~col("deleted")).alias("subsets"),
        count_if("deleted").alias("deletions"),
        F.min("set_id").alias("first"),
    )
    shared_signatures = list_lengths.filter(col("subsets") + col("deletions") > 1)
    return index.join(materialize(shared_signatures, "list-lengths"), "signature")


def _postings(
    batch: pa.RecordBatch, similarity: SimilarityConfig, deleted: bool
) -> pa.RecordBatch:
    partition = similarity.partition(batch["text"])
    entries = partition.deletions() if deleted else partition.subsets()
    return pa.record_batch(
        {
            "signature": entries.signature,
            "set_id": batch["set_id"].take(entries.row),
            "band": entries.band.astype(np.int32),
            "segment": entries.segment.astype(np.int32),
            "spare": (2 * entries.segments - entries.steps).astype(np.int32),
            "empty": entries.is_empty,
        }
    )


def _allocate_steps(postings: DataFrame) -> DataFrame:
    """Choose each set's probe steps, skipping the ``spare`` steps that yield the most candidates.

    Posting lists with the same ``first`` set largely overlap, so their cost is split between them,
    except for empty subsets, whose collisions are coincidental. A set's ``leader`` is the most
    frequent ``first`` among its lists. The cost of a segment's second step includes that of its
    first, so the second is always skipped before the first.
    """

    def make_lookup(step: int, length: Column) -> Column:
        return struct(lit(step).alias("step"), length.alias("length"))

    lookups = when(col("deleted"), array(make_lookup(2, col("subsets")))).otherwise(
        array(make_lookup(1, col("subsets") - 1), make_lookup(2, col("deletions")))
    )
    band_window = Window.partitionBy("set_id", "band")
    segment_window = Window.partitionBy("set_id", "band", "segment").orderBy("step")
    cost_desc_window = band_window.orderBy(desc("cost"), "segment", desc("step"))
    num_similar_lists = count_if(~col("empty")).over(
        Window.partitionBy("set_id", "band", "first")
    )
    return (
        postings.repartition("set_id")
        .withColumn("alike", when(col("empty"), 1).otherwise(num_similar_lists))
        .withColumn("leader", max_by("first", "alike").over(band_window))
        .select("*", inline(lookups))
        .withColumn("cost", F.sum(col("length") / col("alike")).over(segment_window))
        .withColumn("seeks", dense_rank().over(cost_desc_window) > col("spare"))
        .filter(col("length") > 0)
        .select(*_POSTING_LIST_KEYS, "set_id", "leader", "seeks")
    )
