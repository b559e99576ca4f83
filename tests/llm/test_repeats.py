import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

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
from tideway.llm.core.arrays import dense_ranks, lengths_to_offsets
from tideway.llm.core.frames import select_keyed_texts
from tideway.llm.repeats.dedup import remove_all_repeats, remove_later_repeats
from tideway.llm.repeats.fm_index import FmIndex
from tideway.llm.repeats.routing import route_windows
from tideway.llm.repeats.suffix_array import compute_lcp_array, build_suffix_array
from tideway.llm.repeats.units import ByteUnit
from tideway.llm.repeats.wavelet_tree import WaveletTree

sequences_strategy = st.lists(st.integers(0, 2), max_size=60)


@settings(max_examples=300)
@given(sequences_strategy, st.sampled_from([np.uint8, np.int32]), st.integers(1, 20))
def test_suffix_and_lcp_arrays_match_brute_force(symbols, dtype, limit):
    suffix_array = build_suffix_array(np.array(symbols, dtype))
    assert suffix_array.tolist() == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )

    def common_prefix_length(a, b):
        max_length = min(limit, len(symbols) - max(a, b))
        return max(
            n for n in range(max_length + 1) if symbols[a : a + n] == symbols[b : b + n]
        )

    lcp = compute_lcp_array(np.array(symbols, dtype), suffix_array, limit)
    assert lcp[1:].tolist() == list(
        map(common_prefix_length, suffix_array, suffix_array[1:])
    )


def test_wavelet_tree_has_correct_ranks_and_size_near_entropy():
    rng = np.random.default_rng(1)
    symbols = dense_ranks(rng.zipf(1.5, 5000))
    tree = WaveletTree(symbols)
    queries = rng.choice(symbols, 300)
    positions = rng.integers(0, 5001, 300)
    expected = [
        np.sum(symbols[:end] == symbol)
        for symbol, end in zip(queries, positions, strict=True)
    ]
    assert tree.rank(queries, positions).tolist() == expected
    entropy = -np.log2(np.bincount(symbols)[symbols] / 5000).mean()
    assert tree.bit_count / 5000 < entropy + 2


@settings(max_examples=200)
@given(
    st.lists(sequences_strategy, min_size=1, max_size=3),
    st.integers(1, 9),
    st.integers(1, 3),
)
def test_matching_statistics_equal_brute_force(texts, depth, min_occurrences):
    texts = [*texts, [0, 1, 2]]
    counts = Counter(
        tuple(text[a:b])
        for text in texts
        for b in range(len(text) + 1)
        for a in range(b)
    )
    expected = [
        sum(
            counts[tuple(text[a:b])] >= min_occurrences
            for b in range(a + 1, len(text) + 1)
        )
        for text in texts
        for a in range(len(text))
    ]
    symbols = np.array(sum(texts, []), np.int32)
    offsets = lengths_to_offsets(list(map(len, texts)))
    actual = FmIndex(symbols, offsets, depth).matching_statistics(
        symbols, offsets, min_occurrences
    )
    assert actual.tolist() == [min(length, depth) for length in expected]


def generate_repetitive_corpus() -> list[str | None]:
    """Generate exact and near duplicates, a shared passage, and periodic or self-repeating text."""
    base = generate_text(120, 1)
    passage = generate_text(45, 2)
    long_text = generate_text(6000, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base] * 3,
        base.replace(" ", " \n"),
        *(apply_random_edits(base, 2, seed) for seed in range(50)),
        *(
            f"{generate_text(20, seed)} {passage} {generate_text(9, -seed)}"
            for seed in range(10, 60)
        ),
        *(generate_text(80, seed, vocabulary=2) for seed in range(4)),
        *("z" * size for size in range(95, 140)),
        *("la " * size for size in range(30, 75)),
        "ab " * 5000,
        "one two three " * 400,
        f"{long_text} {long_text[:9000]}",
        passage[:99],
        passage[:100],
    ]
    random.Random(1).shuffle(texts)
    return texts


def brute_force_remove_later_repeats(texts: list[bytes], window: int) -> list[bytes]:
    seen, deduplicated = set(), []
    for text in texts:
        keep_mask = np.ones(len(text), bool)
        for start in range(len(text) - window + 1):
            if text[start : start + window] in seen:
                keep_mask[start : start + window] = False
            seen.add(text[start : start + window])
        deduplicated.append(np.frombuffer(text, np.uint8)[keep_mask].tobytes())
    return deduplicated


def brute_force_remove_all_repeats(
    texts: list[list[bytes]], window: int
) -> list[list[bytes]]:
    doc_ngrams = [
        [tuple(t[i : i + window]) for i in range(len(t) - window + 1)] for t in texts
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    deduplicated = []
    for text, ngrams in zip(texts, doc_ngrams, strict=True):
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(window)
        }
        deduplicated.append(
            [word for index, word in enumerate(text) if index not in removed]
        )
    return deduplicated


@pytest.mark.parametrize(("window", "broadcasts"), [(100, True), (7, False)])
def test_remove_later_repeats_matches_brute_force(spark, window, broadcasts):
    texts = generate_repetitive_corpus()
    docs = documents(spark if broadcasts else create_no_broadcast_session(spark), texts)
    rows = collect_sorted_by_id(remove_later_repeats(docs, window, shard_bytes=5000))
    encoded = [(text or "").encode() for text in texts]
    assert [row["kept"] for row in rows] == brute_force_remove_later_repeats(
        encoded, window
    )
    for row, text in zip(rows, encoded, strict=True):
        bounds = [bound for span in row["removed"] for bound in span.values()]
        assert bounds == sorted(set(bounds))
        assert (
            row["length"]
            == len(text)
            == len(row["kept"]) + sum(bounds[1::2]) - sum(bounds[::2])
        )


@pytest.mark.parametrize(("window", "broadcasts"), [(35, True), (2, False)])
def test_remove_all_repeats_matches_brute_force(spark, window, broadcasts):
    texts = generate_repetitive_corpus()
    docs = documents(spark if broadcasts else create_no_broadcast_session(spark), texts)
    deduplicated = column(remove_all_repeats(docs, window, shard_bytes=20_000), "kept")
    words = [(text or "").encode().split() for text in texts]
    assert [text.split() for text in deduplicated] == brute_force_remove_all_repeats(
        words, window
    )


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    docs = create_df(
        spark, [(None, "abcd"), (7, "xabc"), (7, "xabc"), (9, "abc")], DOCUMENT_SCHEMA
    )
    assert column(remove_later_repeats(docs, 3), "kept") == [
        b"xabc",
        b"xabc",
        b"",
        b"d",
    ]


def test_remove_all_repeats_empties_duplicate_rows_and_preserves_whitespace(spark):
    rows = [(1, "a b"), (1, "a b"), (2, "k\n\nc d l"), (None, "c\td e")]
    deduplicated = column(
        remove_all_repeats(create_df(spark, rows, DOCUMENT_SCHEMA), 2), "kept"
    )
    assert deduplicated == [b"", b"", b"k\n\nl", b"e"]


def test_passage_in_every_document_does_not_skew_shards(spark):
    passage = generate_text(60, 0)
    texts = (
        f"{generate_text(30, seed)} {passage} {generate_text(30, seed + 999)}"
        for seed in range(1, 600)
    )
    docs = documents(spark, texts)
    shards = route_windows(
        select_keyed_texts(docs), ByteUnit(), 100, shard_bytes=5000
    ).shards
    sizes = collect_sorted_rows(
        shards.groupBy("shard").agg(F.sum(octet_length("text")))
    )
    assert max(size for _, size in sizes) < 600 * len(passage) / 5
