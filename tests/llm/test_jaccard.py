import random
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    column,
    documents,
    apply_random_edits,
    generate_text,
    create_no_broadcast_session,
)
from tests.support import create_df, collect_sorted_rows
from tideway.llm.jaccard import tiles
from tideway.llm.jaccard.candidates import SimilarityConfig, build_candidate_cells
from tideway.llm.jaccard.join import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tideway.llm.jaccard.verify import find_spanning_edges
from tideway.session import materialize


def build_shingle_sets(texts: list[str | None], width: int) -> list[set]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    return [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenized
    ]


def brute_force_similar_pairs(
    sets: list[set], threshold_pct: int
) -> Iterator[tuple[int, int, float]]:
    for a, b in combinations(range(len(sets)), 2):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a]) + len(sets[b]) - intersection_size
        if intersection_size and 100 * intersection_size >= threshold_pct * union_size:
            yield a, b, intersection_size / union_size


def brute_force_components(
    texts: list[str | None], width: int, threshold_pct: int
) -> list[tuple]:
    """Return the distinct shingle count and connected component ID for each text."""
    sets, roots = build_shingle_sets(texts, width), list(range(len(texts)))
    for a, b, _ in brute_force_similar_pairs(sets, threshold_pct):
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    return list(zip(map(len, sets), roots, strict=True))


def generate_near_threshold_corpus() -> list[str | None]:
    """Generate clusters of varied text length around the threshold, plus a transitive chain."""
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "Two words", "two\nWORDS", "É", "é"]
    for size in (11, 12, 20, 29, 43, 62, 95, 140, 900):
        base = generate_text(size, size)
        texts += [base, f"{base} more"]
        texts += [
            apply_random_edits(base, 1 + seed * size // 300, seed) for seed in range(12)
        ]
    chain = generate_text(200, 5).split()
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 100, 4)]
    texts += [generate_text(30, seed, vocabulary=2) for seed in range(20)]
    random.Random(1).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("width", "percent", "block_bytes"),
    [(3, 90, 1 << 20), (5, 80, 1500), (1, 50, 1 << 20)],
)
def test_groups_match_brute_force(spark, width, percent, block_bytes):
    texts = generate_near_threshold_corpus()
    docs = documents(create_no_broadcast_session(spark) if width == 1 else spark, texts)
    rows = collect_sorted_by_id(
        near_duplicate_groups(docs, width, percent / 100, block_bytes)
    )
    actual = [(row["n_shingles"], row["component_id"]) for row in rows]
    assert actual == brute_force_components(texts, width, percent)


def test_pairs_match_brute_force_with_exact_duplicates_paired_to_first_occurrence(
    spark,
):
    texts = generate_near_threshold_corpus()
    expected = [
        (a, b, jaccard)
        for a, b, jaccard in brute_force_similar_pairs(build_shingle_sets(texts, 5), 80)
        if texts.index(texts[a]) == a and texts.index(texts[b]) in (a, b)
    ]
    assert (
        collect_sorted_rows(similar_pairs(documents(spark, texts), block_bytes=3000))
        == expected
    )


def materialize_shingle_sets(spark, texts):
    sets = documents(spark, texts).selectExpr(
        "doc_id AS set_id", "doc_id", "binary(text) AS text"
    )
    return materialize(sets, "sets")


def test_shared_boilerplate_generates_no_candidates(spark):
    boilerplate = generate_text(130, 0)
    sets = materialize_shingle_sets(
        spark, (f"{boilerplate} {generate_text(70, seed)}" for seed in range(1, 300))
    )
    assert build_candidate_cells(sets, SimilarityConfig(3, Fraction(9, 10))).isEmpty()


def test_candidate_cells_exclude_unrelated_documents(spark):
    near_duplicates = [
        apply_random_edits(generate_text(400, 0), 2, seed) for seed in range(40)
    ]
    sets = materialize_shingle_sets(
        spark, [*near_duplicates, *(generate_text(400, seed) for seed in range(1, 100))]
    )
    cells = build_candidate_cells(sets, SimilarityConfig(5, Fraction(4, 5)))
    assert collect_sorted_rows(cells.select("set_id").distinct()) == [
        (set_id,) for set_id in range(40)
    ]


def test_large_near_duplicate_group_yields_only_spanning_edges(spark):
    base = generate_text(200, 0)
    config = SimilarityConfig(3, Fraction(9, 10))
    sets = materialize_shingle_sets(
        spark, (apply_random_edits(base, 1, seed) for seed in range(400))
    )
    edges = find_spanning_edges(
        sets, build_candidate_cells(sets, config), config, 50_000
    )
    assert collect_sorted_rows(edges) == [(doc_id, 0) for doc_id in range(1, 400)]


def test_size_limits_prune_candidates_that_cannot_match(spark):
    base = generate_text(80, 0, vocabulary=10**9)
    config = SimilarityConfig(1, Fraction(4, 5))
    variants = (
        f"{base} {generate_text(15, seed, vocabulary=10**9)}" for seed in range(1, 200)
    )
    sets = materialize_shingle_sets(spark, [base, *variants])
    members = sets.selectExpr("0 AS cell", "set_id", "true AS seeks", "100 AS bytes")
    members = materialize(
        tiles.with_match_size_limits(members, sets, config), "limited"
    )
    tiled = tiles.build_cross_block_tiles(
        members, members.filter("set_id > 0"), block_bytes=100
    )
    assert collect_sorted_rows(
        tiled.filter("NOT seeks").select("set_id").distinct()
    ) == [(0,)]
    assert tiled.filter("seeks").count() == 199


def test_groups_near_duplicates_larger_than_block_size(spark):
    base = generate_text(40_000, 0)
    docs = documents(
        spark,
        [
            base,
            apply_random_edits(base, 20, 1),
            apply_random_edits(base, 2000, 2),
            generate_text(9, 3),
        ],
    )
    assert column(near_duplicate_groups(docs, block_bytes=20), "component_id") == [
        0,
        0,
        2,
        3,
    ]


def test_groups_threshold_ties_and_duplicate_ids_but_not_null_ids(spark):
    rows = [(4, "a b c d e"), (3, "a b c d"), (4, "k l"), (5, "k l"), (None, "k l")]
    docs = create_df(spark, [*rows, (8, "z"), (8, "z"), (None, "k l")], DOCUMENT_SCHEMA)
    groups = near_duplicate_groups(docs, width=1)
    assert column(groups, "component_id") == [3, 3, 3, 3, 8, 8, None, None]
    expected = [(None, "k l"), (None, "k l"), (3, "a b c d"), (8, "z")]
    assert collect_sorted_rows(drop_near_duplicates(docs, width=1)) == expected


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicate_groups(documents(spark, []), threshold=0)
