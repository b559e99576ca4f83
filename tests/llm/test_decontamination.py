import pytest

from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows
from tideway.llm.decontamination.index import build_index
from tideway.llm.decontamination.leaks import drop_contaminated, find_contamination
from tideway.llm.decontamination.search import search

BENCHMARK_ITEM_SCHEMA = "item_id long, text string"


def brute_force_matches(texts: list[str], items: list[str], window: int, slop: int):
    for doc_id, words in enumerate(map(str.split, texts)):
        for item_id, item in enumerate(map(str.split, items)):
            offsets = range(max(len(item) - window + 1, 1))
            for phrase in {tuple(item[offset : offset + window]) for offset in offsets}:
                for start in (
                    i for i, word in enumerate(words) if (word,) == phrase[:1]
                ):
                    indexed_words = enumerate(phrase, start)
                    if all(
                        word in words[max(i - slop, 0) : i + slop + 1]
                        for i, word in indexed_words
                    ):
                        matched_words = tuple(words[start : start + len(phrase)])
                        for position in range(start, start + len(matched_words)):
                            yield doc_id, str(
                                item_id
                            ), position, matched_words == phrase


@pytest.mark.parametrize("slop", [0, 1])
def test_search_matches_brute_force(spark, slop):
    texts = [generate_text(size, size, vocabulary=4) for size in range(60)]
    items = [
        "",
        "missing",
        *(generate_text(size, -size, vocabulary=5) for size in (1, 3, 5, 6, 12, 30)),
    ]
    index = build_index(documents(spark, texts), segment_bytes=500)
    matches = search(
        index,
        create_df(spark, enumerate(items), BENCHMARK_ITEM_SCHEMA),
        5,
        slop,
        block_bytes=50,
    )
    actual = {
        (doc_id, item_id, position, exact)
        for doc_id, _, item_id, start, stop, exact in collect_sorted_rows(matches)
        for position in range(start, stop)
    }
    assert actual == set(brute_force_matches(texts, items, 5, slop))


def test_merges_hits_and_handles_duplicate_and_null_inputs(spark):
    question = generate_text(14, 1)
    long_text = generate_text(100_000, 2)
    items = [
        (10, question),
        (10, question),
        (9, question[:-9]),
        (None, "Odd one"),
        (3, None),
    ]
    rows = [(1, f"{long_text} {question}")] * 2 + [(1, "clean"), (None, "an ODD-one")]
    docs = create_df(spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 2)], DOCUMENT_SCHEMA)
    benchmark = create_df(spark, items, BENCHMARK_ITEM_SCHEMA)
    actual = collect_sorted_by_id(find_contamination(docs, benchmark))
    assert [
        (row["n_words"], row["hits"], row["item_ids"]) for row in actual if row["hits"]
    ] == [
        *[(100_014, [{"start": 100_000, "stop": 100_014}], ["10", "9"])] * 2,
        (3, [{"start": 1, "stop": 3}], []),
    ]
    assert collect_sorted_rows(drop_contaminated(docs, benchmark)) == list(
        enumerate(["clean", *EDGE_CASE_TEXTS], 1)
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, ["some text", None])
    assert (
        drop_contaminated(docs, create_df(spark, [], BENCHMARK_ITEM_SCHEMA)).count()
        == 2
    )
