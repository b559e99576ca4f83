"""Test every operator and stage on empty input, edge-case rows and column name collisions."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import get_data_dir, create_df, collect_sorted_rows
from tideway.llm.bpe.codec import decode, encode
from tideway.llm.bpe.vocabulary import Vocabulary
from tideway.llm.decontamination.leaks import find_contamination
from tideway.llm.jaccard.join import near_duplicate_groups
from tideway.llm.language.identify import identify_languages
from tideway.llm.licenses.scan import scan_licenses
from tideway.llm.pii.redaction import find_personal_data
from tideway.llm.quality.rules import evaluate_quality
from tideway.llm.repeats.dedup import remove_all_repeats, remove_later_repeats
from tideway.llm.sharding.assign import assign_shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ROWS = [
    *((doc_id, text, "en", "web", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
    *[(20, generate_text(60, 1), "en", None, 0)] * 2,
    (20, generate_text(60, 2), None, "", 0),
    (None, generate_text(60, 1), "en", "web", 0),
    (-(2**63), generate_text(60_000, 3), "en", "web", 0),
    (None, None, None, None, None),
]
# Operators' intermediate and output column names. Outputs overwrite same-named input columns.
INTERNAL_COLUMN_NAMES = (
    "text_id key row node root count first digest start part vote tied_id a.b".split()
)
OUTPUT_COLUMN_NAMES = (
    "component_id spans removed KEPT token_ids n_words language shard".split()
)

OPERATORS = {
    "jaccard": lambda docs, model: near_duplicate_groups(docs),
    "personal data": find_personal_data,
    "later repeats": lambda docs, model: remove_later_repeats(docs),
    "tokens": lambda docs, model: decode(
        encode(docs, Vocabulary.load()), Vocabulary.load()
    ),
    "licenses": lambda docs, model: scan_licenses(docs),
    "leaks": lambda docs, model: find_contamination(
        docs, docs.withColumn("item_id", lit(1))
    ),
    "quality": lambda docs, model: evaluate_quality(docs),
    "language": lambda docs, model: identify_languages(
        docs, col("lang"), col("source")
    ),
    "shards": lambda docs, model: assign_shards(docs, shards=3),
    "all repeats": lambda docs, model: remove_all_repeats(docs),
}
STAGES = dict(corpus_pipeline.STAGES)
EXPECTED_ROW_COUNTS = dict(zip(STAGES, (9, 12, 14, 14, 14), strict=True))


@pytest.fixture(scope="module", params=[ROWS, []], ids=["odd", "empty"])
def docs(request, spark):
    colliding_columns = (
        lit("mine").alias(name) for name in INTERNAL_COLUMN_NAMES + OUTPUT_COLUMN_NAMES
    )
    return create_df(spark, request.param, SCHEMA).select("*", *colliding_columns)


@pytest.fixture(scope="module")
def results(spark, docs, span_model):
    """Run all operators and stages concurrently, as one job this small leaves most cores idle."""

    def run(name):
        if name in STAGES:
            return STAGES[name](spark, docs, get_data_dir("sf0.001")).toArrow()
        return OPERATORS[name](docs, span_model).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run, name) for name in (*OPERATORS, *STAGES)}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(docs, results, name):
    result = results[name].result()
    passthrough_df = docs.drop(*OUTPUT_COLUMN_NAMES)
    assert len({name.lower() for name in result.column_names}) == result.num_columns
    assert collect_sorted_rows(
        result.select(passthrough_df.columns)
    ) == collect_sorted_rows(passthrough_df)


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_expected_columns_and_row_count(docs, results, name):
    result = results[name].result()
    expected_columns = docs.columns
    if name == "bpe_tokens":
        expected_columns = [*docs.drop("text").columns, "n_tokens", "lossless"]
    assert result.column_names == expected_columns
    assert len(result) == min(EXPECTED_ROW_COUNTS[name], docs.count())
