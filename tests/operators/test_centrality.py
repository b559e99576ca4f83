import random
from collections import defaultdict

import pytest

from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tideway.operators.centrality import page_rank

SCHEMA = "one string, other string"


def brute_force_centrality(edges, iterations):
    adjacency = defaultdict(set)
    for src, dst in edges:
        if src != dst:
            adjacency[src].add(dst)
            adjacency[dst].add(src)
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(adjacency)
            + 0.85 * sum(scores[n] / len(adjacency[n]) for n in neighbours)
            for node, neighbours in adjacency.items()
        }
    return sorted((node, len(adjacency[node]), score) for node, score in scores.items())


@pytest.mark.parametrize("min_shard_links", [1, 1000], ids=["split hub", "whole hub"])
def test_page_rank_matches_brute_force(spark, min_shard_links):
    rng = random.Random(4)
    edges = [("hub", f"n{i}") for i in range(60)]
    edges += [(f"n{rng.randrange(9)}", f"n{rng.randrange(9)}") for _ in range(20)]
    edges += [("n1", "hub"), ("alone", "alone"), ("x", "y")]
    scores = page_rank(
        create_df(spark, edges, SCHEMA), 7, min_shard_links=min_shard_links
    )
    assert_same_rows(collect_sorted_rows(scores), brute_force_centrality(edges, 7))


def test_graph_with_only_self_loops_has_no_scores(spark):
    scores = page_rank(create_df(spark, [("alone", "alone")], SCHEMA), 3)
    assert (scores.columns, scores.count()) == (["node", "links", "score"], 0)
