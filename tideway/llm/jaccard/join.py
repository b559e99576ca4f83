"""Near-duplicate detection using a Jaccard similarity self-join on word shingles."""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)

from tideway.llm.core.components import find_connected_components
from tideway.llm.core.frames import (
    find_exact_duplicates,
    select_keyed_texts,
    apply_text_udf,
    materialize_lookup_table,
    text_id,
)
from tideway.llm.jaccard.candidates import (
    SimilarityConfig,
    build_candidate_cells,
    find_candidate_texts,
)
from tideway.llm.jaccard.shingles import ShingleSets
from tideway.llm.jaccard.verify import find_all_edges, find_spanning_edges
from tideway.session import materialize

_BLOCK_BYTES = 1 << 19


def near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in the connected component.

    Each document is represented by its distinct ``width``-word shingles (see ``ShingleSets``),
    without truncation. Two documents match if their Jaccard similarity is at least ``threshold``.
    There are no false negatives. Each task holds about ``block_bytes`` of text, and at most twice
    that.

    Null or blank texts have no shingles and match nothing. Rows with a null id also match nothing
    and get a null component. Rows with the same id share a component. Empty input returns an
    empty DataFrame.
    """
    roots = _find_component_roots(docs, width, threshold, block_bytes)
    shingle_count = apply_text_udf(
        docs, lambda batch: pa.array(ShingleSets(batch["text"], width).sizes), "long"
    )
    return (
        docs.withColumn("n_shingles", shingle_count)
        .join(roots, col("doc_id") == roots["node"], "left")
        .withColumn("component_id", coalesce(roots["root"], col("doc_id").cast("long")))
        .drop(roots["node"], roots["root"])
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Deduplicate each ``near_duplicate_groups`` component, keeping one row with the minimum id.

    Rows with a null id belong to no component and are always retained.
    """
    roots = _find_component_roots(docs, width, threshold, _BLOCK_BYTES)
    canonical_docs = docs.join(roots, col("doc_id") == roots["node"], "anti")
    id_counts = docs.groupBy(col("doc_id").alias("tied_id")).count()
    duplicate_ids = materialize_lookup_table(
        id_counts.filter(col("count") > 1).select("tied_id"), "tied-ids"
    )
    if duplicate_ids.isEmpty():
        return canonical_docs
    has_duplicate_id = col("doc_id") == duplicate_ids["tied_id"]
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(text_id()))
    ranked_duplicates = canonical_docs.join(
        duplicate_ids, has_duplicate_id, "semi"
    ).select(struct("*").alias("row"), row_number.alias("turn"))
    return canonical_docs.join(duplicate_ids, has_duplicate_id, "anti").union(
        ranked_duplicates.filter("turn = 1").select("row.*")
    )


def similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_bytes: int = _BLOCK_BYTES,
) -> DataFrame:
    """Return the edges of ``near_duplicate_groups`` as ids ``left`` < ``right`` and ``jaccard``.

    Exact duplicates are represented by their minimum id and are paired only with that id. Every
    edge between distinct texts is returned, so this is more expensive than grouping.
    """
    similarity = _similarity(width, threshold)
    sets, duplicates = _find_candidates_and_duplicates(docs, similarity)
    edges = find_all_edges(
        sets, build_candidate_cells(sets, similarity), similarity, block_bytes
    )
    return edges.union(duplicates.select("first", "doc_id", lit(1.0)).distinct())


def _find_component_roots(
    docs: DataFrame, width: int, threshold: float, block_bytes: int
) -> DataFrame:
    similarity = _similarity(width, threshold)
    sets, duplicates = _find_candidates_and_duplicates(docs, similarity)
    edges = find_spanning_edges(
        sets, build_candidate_cells(sets, similarity), similarity, block_bytes
    )
    return find_connected_components(edges.union(duplicates.select("first", "doc_id")))


def _similarity(width: int, threshold: float) -> SimilarityConfig:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    return SimilarityConfig(width, Fraction(threshold).limit_denominator())


def _find_candidates_and_duplicates(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return distinct candidate texts, and exact duplicates with their canonical id (``first``)."""
    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    texts = texts.filter(col("text").cast("string").rlike(r"[^\x20\x09-\x0D]"))

    duplicates = find_exact_duplicates(texts, col("doc_id")).filter(
        col("doc_id") != col("first")
    )
    duplicate_keys = materialize_lookup_table(
        duplicates.select("doc_id", "text_id"), "copies"
    )
    candidates = find_candidate_texts(
        texts.join(duplicate_keys, ["doc_id", "text_id"], "anti"), similarity
    )
    sets = texts.join(
        materialize_lookup_table(candidates, "suspects"), "text_id", "semi"
    ).select(monotonically_increasing_id().alias("set_id"), "doc_id", "text")
    return materialize(sets, "sets"), duplicates
