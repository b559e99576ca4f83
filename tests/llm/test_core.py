import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array_repeat, lit

from tests.llm.corpus import create_no_broadcast_session
from tests.support import (
    create_df,
    max_partition_fraction,
    get_query_plan,
    collect_sorted_rows,
    create_session_with_conf,
)
from tideway.llm.core.arrays import (
    dense_ranks,
    segment_sum,
    composite_keys,
    rolling_hashes,
    rolling_min,
)
from tideway.llm.core.components import find_connected_components
from tideway.llm.core.frames import (
    BROADCAST_THRESHOLD_KEY,
    merge_spans,
    materialize_lookup_table,
    rebatch_by_text_size,
)
from tideway.llm.core.shared_keys import find_shared_keys
from tideway.llm.core.texts import ALPHANUMERIC, NOT_SPACE, Texts

texts_strategy = st.lists(
    st.none() | st.text("aB1 \t\x0b\x1c_.é😀", max_size=12), max_size=6
)


@given(texts_strategy)
def test_word_splitting_matches_regex(batch):
    patterns = {
        r"[^\x20\x09-\x0D]+": NOT_SPACE,
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+": ALPHANUMERIC,
    }
    for pattern, alphabet in patterns.items():
        sliced = pa.array(["before", *batch], pa.string())[1:]
        words = Texts.of(sliced).lowered().words(alphabet)
        decoded = [
            word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
        ]
        actual = [
            decoded[a:b] for a, b in zip(words.offsets, words.offsets[1:], strict=False)
        ]
        assert actual == [re.findall(pattern, (text or "").lower()) for text in batch]


@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2**31, 2**40])] * 4), min_size=1))
def test_composite_keys_preserve_tuple_ordering(rows):
    ranks = dense_ranks(composite_keys(*np.array(rows).T))
    assert ranks.tolist() == [sorted(set(rows)).index(row) for row in rows]


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_rolling_min_and_hashes_support_any_window_width(values, width):
    windows = [tuple(values[i : i + width]) for i in range(len(values) - width + 1)]
    array = np.array(values, np.int64)
    assert rolling_min(array, width).tolist() == [min(window) for window in windows]
    hashes = rolling_hashes(array, width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_empty_segments_sum_to_zero():
    assert segment_sum(np.array([1, 2, 3]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        3,
        0,
    ]


def test_rebatch_resizes_batches_and_preserves_row_order():
    batches = [
        pa.record_batch({"text": [b"%68d" % size] * size}) for size in (1, 2, 3, 500, 1)
    ]
    rebatched = list(rebatch_by_text_size(batches, batch_bytes=4000))
    assert pa.concat_batches(rebatched) == pa.concat_batches(batches)
    assert all(40 <= len(batch) <= 50 for batch in rebatched[:-1])


def test_lookup_table_is_broadcast_only_below_size_threshold(spark):
    session = create_no_broadcast_session(spark)
    session.conf.set(BROADCAST_THRESHOLD_KEY, 10_000)

    def is_broadcast(array_size: int) -> bool:
        lookup_df = session.range(10).withColumn(
            "list", array_repeat(lit("word"), array_size)
        )
        return "Broadcast" in get_query_plan(
            session.range(10).join(materialize_lookup_table(lookup_df, "side"), "id")
        )

    assert is_broadcast(5)
    assert not is_broadcast(500)


def test_merges_overlapping_and_adjacent_spans(spark):
    spans = [(1, 0, 9), (1, 2, 3), (1, 2, 3), (1, 9, 10), (1, 11, 12), (None, 5, 6)]
    merged = merge_spans(create_df(spark, spans, "key int, start int, stop int"), "key")
    assert collect_sorted_rows(merged) == [(None, 5, 6), (1, 0, 10), (1, 11, 12)]


@pytest.mark.parametrize("fan_out", [4096, 4], ids=["one pass", "three passes"])
def test_hot_key_is_detected_and_spread_across_partitions(spark, fan_out):
    session = create_session_with_conf(spark, {"spark.sql.adaptive.enabled": False})
    df = session.range(0, 4000, 1, 3).withColumn("text", lit(b""))

    def build_entries(batch):
        ids = batch["id"].to_numpy()
        keys = np.where(ids % 2 == 0, -1, np.where(ids == 3999, 1, ids))
        return pa.record_batch({"key": keys, "id": ids})

    shared = find_shared_keys(
        df, build_entries, "id long", expected_entries=2e7, crowd=5, fan_out=fan_out
    )
    assert collect_sorted_rows(
        shared.filter("not crowded").select("id", "first.id")
    ) == [(1, 1), (3999, 1)]
    assert shared.filter("crowded").count() == 2000
    assert max_partition_fraction(shared) < 0.5


def test_connected_components_of_shuffled_path_star_and_self_loop(spark):
    path = random.Random(1).sample(range(100, 160), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((9, leaf) for leaf in range(3, 9)),
        (50, 50),
    ]
    roots = find_connected_components(
        create_df(spark, [*edges, (None, 3)], "left long, right long")
    )
    expected = [(node, 3) for node in range(4, 10)] + [
        (node, 100) for node in range(101, 160)
    ]
    assert collect_sorted_rows(roots) == expected
