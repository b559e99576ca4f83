import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    column,
    generate_text,
)
from tests.support import get_data_dir, create_df, collect_sorted_rows
from tideway.llm.plans.inputs import read_corpus_table
from tideway.llm.quality.kneser_ney import fit_model
from tideway.llm.quality.rules import evaluate_quality, prepare_training_texts
from tideway.llm.quality.signals import compute_text_signals

LABELLED_SCHEMA = "doc_id long, text string, lang string"


def labelled(spark, rows):
    return create_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], LABELLED_SCHEMA
    )


class ReferenceKneserNeyModel:
    """Recursive reference implementation of byte-level interpolated modified Kneser-Ney."""

    def __init__(self, texts: list[str], order: int):
        self.order = order
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        self.following = defaultdict(dict)
        self.discounts = {}
        for size in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[size] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                ratio = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * ratio * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimates) > 0:
                    self.discounts[size] = [0, *estimates]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text: str) -> list[bytes]:
        padded = b"\xfe" * (self.order - 1) + text.encode() + b"\xff"
        return [padded[i : i + self.order] for i in range(len(padded) - self.order + 1)]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / 256
        backoff_prob = self.probability(ngram[1:])
        next_counts = self.following[ngram[:-1]]
        if not next_counts:
            return backoff_prob
        discount = self.discounts[len(ngram)]
        count = next_counts.get(ngram[-1], 0)
        discounted_mass = sum(
            discount[min(next_count, 3)] for next_count in next_counts.values()
        )
        return (count - discount[min(count, 3)] + discounted_mass * backoff_prob) / sum(
            next_counts.values()
        )

    def perplexity(self, text: str) -> float:
        nll = -sum(math.log(self.probability(ngram)) for ngram in self.grams(text))
        return math.exp(nll / (len(re.findall(rb"[\w\x80-\xff]+", text.encode())) + 1))


@pytest.mark.parametrize(
    "array_entries", [1 << 20, 300], ids=["all in arrays", "rare ones joined"]
)
def test_perplexity_matches_reference_model(spark, array_entries):
    corpora = {
        "en": [generate_text(40, seed) for seed in range(30)],
        None: [generate_text(50, 1, 9), "", "語"],
    }
    training_rows = [(text, lang) for lang, texts in corpora.items() for text in texts]
    model = fit_model(
        prepare_training_texts(labelled(spark, training_rows)), 4, array_entries
    )
    assert len(model.common.hashes) <= array_entries

    rows = [*training_rows, ("Unseen | WORDS 😀", "en")]
    reference_models = {
        lang: ReferenceKneserNeyModel(texts, 4) for lang, texts in corpora.items()
    }
    expected = [reference_models[lang].perplexity(text) for text, lang in rows]
    assert column(
        evaluate_quality(labelled(spark, rows), model), "perplexity"
    ) == pytest.approx(expected, rel=1e-4)


@given(st.lists(st.text("ab é#\n\x0b", max_size=60), min_size=1, max_size=4))
def test_signals_match_brute_force(texts):
    signals = compute_text_signals(pa.array([text.encode() for text in texts]))
    for text, actual in zip(texts, zip(*signals.values(), strict=True), strict=True):
        words, lines = text.split(), [line for line in text.split("\n") if line.split()]
        ngrams = [words[i : i + 5] for i in range(len(words) - 4)]
        starts = [
            start for start, ngram in enumerate(ngrams) if ngrams.count(ngram) > 1
        ]
        repeated_positions = {start + offset for start in starts for offset in range(5)}
        counts = len("".join(words)), text.count("#"), len(lines) - len(set(lines))
        assert actual == (len(words), *counts, len(repeated_positions))


def test_per_language_perplexity_bands_reject_both_tails_after_base_rules(spark):
    rng = random.Random(1)
    gibberish = " ".join("".join(rng.choices("qwxzyjv", k=7)) for _ in range(100))
    low_perplexity_text = generate_text(300, 1, vocabulary=8)
    passing = [(generate_text(100, seed), "en") for seed in range(60)] + [
        (generate_text(50_000, 1), "en")
    ]
    passing += [(generate_text(300, seed, vocabulary=8), "xx") for seed in range(9)]
    at_limit = (
        f"{generate_text(5, 1)} {generate_text(40, 2)} {generate_text(5, 1)}",
        "en",
    )
    over_limit = (
        f"{generate_text(5, 1)} {generate_text(39, 2)} {generate_text(5, 1)}",
        "en",
    )
    failing = [
        over_limit,
        (generate_text(9, 3), "en"),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    docs = labelled(
        spark,
        [*passing, at_limit, (gibberish, "en"), (low_perplexity_text, "en"), *failing],
    )
    rows = collect_sorted_by_id(evaluate_quality(docs))
    assert [(row["base_failed"], row["kept"]) for row in rows] == (
        [(False, True)] * (len(passing) + 1)
        + [(False, False)] * 2
        + [(True, False)] * len(failing)
    )


def test_perplexity_bands_agree_with_held_out_labels(spark):
    docs, labels = (
        read_corpus_table(spark, get_data_dir("sf0.01"), n)
        for n in ("documents", "labels")
    )
    evaluated_df = (
        evaluate_quality(docs).filter("NOT base_failed").join(labels, "doc_id")
    )
    retention_by_label = dict(
        collect_sorted_rows(
            evaluated_df.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert retention_by_label[1] > 0.99
    assert retention_by_label[0] < 0.15
