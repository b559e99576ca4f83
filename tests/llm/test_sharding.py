from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import collect_sorted_by_id
from tests.support import create_df, get_query_plan, collect_sorted_rows
from tideway.llm.sharding.assign import assign_shards, write_shards

SCHEMA = "doc_id long, text string, lang string, score double"


def weights(rows: list[dict]) -> list[int]:
    sizes = Counter()
    for row in rows:
        sizes[row["shard"]] += row["size"]
    return [sizes[shard] for shard in range(max(sizes) + 1)]


def group_values_by_key(
    rows: list[dict], key_col: str, value_col: str
) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key_col]].append(row[value_col])
    return groups


def test_shards_are_balanced_despite_skewed_values_and_texts(spark):
    distinct_rows = [
        (n, f"{n:>{n % 90}}", "en" if n % 3 else None, n % 7) for n in range(2000)
    ]
    hot_rows = [(n, "copy" * 10, "de", None) for n in range(2000, 3000)]
    rare_rows = [(n, "rare" * 20, str(n), float("nan")) for n in range(3000, 3012)]
    edge_case_rows = [(None, None, None, float("inf"))] * 3
    docs = create_df(
        spark, distinct_rows + hot_rows + rare_rows + edge_case_rows, SCHEMA
    )
    assigned = assign_shards(docs, shards=5, dimensions=["lang", "score"])
    rows = collect_sorted_by_id(assigned)

    sizes = weights(rows)
    assert len(sizes) == 5 and max(sizes) - min(sizes) < 0.05 * min(sizes)
    for slots in group_values_by_key(rows, "shard", "slot").values():
        assert sorted(slots) == list(range(len(slots)))
    shards_by_text = group_values_by_key(rows, "text", "shard")
    assert (
        len(set(shards_by_text["rare" * 20]))
        == 1
        < len(set(shards_by_text["copy" * 10]))
    )
    assert "Python" not in get_query_plan(assigned)


def test_splits_at_weighted_medians_into_target_size_shards(spark, folder):
    docs = create_df(spark, [(n, f"{n:04}", "en", n**2) for n in range(400)], SCHEMA)
    write_shards(
        assign_shards(docs, target_bytes=2000, dimensions=["lang", "score"]), folder
    )
    stored = spark.read.parquet(folder).select("doc_id", "shard")
    assert collect_sorted_rows(stored) == [(n, n // 100) for n in range(400)]


def test_text_larger_than_shard_is_not_split(spark):
    docs = create_df(
        spark, [(1, "é" * 500_000, None, None), (2, "", None, None)], SCHEMA
    )
    rows = collect_sorted_by_id(assign_shards(docs, shards=4, dimensions=[]))
    assert [row["size"] for row in rows] == [1_000_016, 16]
    assert {row["shard"] for row in rows} <= set(range(4))


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="positive"):
        assign_shards(create_df(spark, [], SCHEMA), shards=0)
