import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    column,
    documents,
    generate_text,
)
from tideway.llm.core.arrays import lengths_to_parent_indices
from tideway.llm.licenses.containment import TemplateIndex
from tideway.llm.licenses.scan import scan_licenses
from tideway.llm.licenses.templates import TEMPLATES, Template

token_sets_strategy = st.lists(
    st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=8
)


def entries(token_sets):
    return lengths_to_parent_indices([len(tokens) for tokens in token_sets]), np.array(
        [t for tokens in token_sets for t in tokens], int
    )


@given(token_sets_strategy, token_sets_strategy, st.sampled_from([10, 50, 70, 80, 100]))
def test_containment_join_matches_brute_force(templates, blocks, threshold_pct):
    blocks = [block & set().union(*templates) for block in blocks]
    index = TemplateIndex(
        *entries(templates), np.full(len(templates), threshold_pct / 100)
    )
    assert list(zip(*index.join(*entries(blocks)), strict=True)) == [
        (b, t, len(block & template) / len(template))
        for b, block in enumerate(blocks)
        for t, template in enumerate(templates)
        if 100 * len(block & template) >= threshold_pct * len(template)
    ]


def test_license_name_is_detected_once_at_any_offset(spark):
    texts = [
        f"{'word ' * offset}GENERAL public\n(License) mit-license"
        for offset in range(150)
    ]
    assert column(scan_licenses(documents(spark, texts)), "mentions") == [
        [
            {"label": "gpl", "first_word": offset},
            {"label": "mit", "first_word": offset + 3},
        ]
        for offset in range(150)
    ]


def test_does_not_match_non_contiguous_words_or_across_documents(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "general public, and public license",
        "submit licenses",
        "MIT",
        "license",
    ]
    rows = collect_sorted_by_id(
        scan_licenses(
            documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
        )
    )
    assert not any(row["mentions"] or row["notices"] for row in rows)
    assert [row["n_words"] for row in rows] == [0, 0, 0, 0, 1, 4, 1, 1, 5, 2, 1, 1]


def test_detects_reworded_notice_at_end_of_long_text(spark):
    notice = next(template.text for template in TEMPLATES if template.label == "bsd")
    texts = [
        f"{generate_text(200_000, 1)} {notice.replace('binary', 'compiled')}",
        notice[:60],
    ]
    reworded_matches, fragment_matches = column(
        scan_licenses(documents(spark, texts)), "notices"
    )
    assert {(match["label"], match["containment"]) for match in reworded_matches} == {
        ("bsd", 0.9)
    }
    assert fragment_matches == []


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [Template("short", "GPL")])
