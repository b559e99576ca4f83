"""Test the reports and pipeline on a stored corpus against SQL or brute-force references."""

import os
import re
from hashlib import sha256
from zlib import crc32

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id
from tests.llm.test_jaccard import brute_force_components
from tests.llm.test_repeats import brute_force_remove_later_repeats
from tests.support import assert_same_table, get_data_dir, collect_sorted_rows
from tideway.llm import __main__ as command_line
from tideway.llm.bpe.codec import decode
from tideway.llm.bpe.vocabulary import Vocabulary
from tideway.llm.plans import compliance, duplicates, packaging, selection

TABLES = ("documents", "benchmark", "pages")
SQL_BY_PLAN = {
    duplicates.repeated_words: duplicates.REPEATED_WORDS_SQL,
    compliance.licenses: compliance.LICENSE_MENTIONS_SQL,
    compliance.benchmark_leaks: compliance.BENCHMARK_LEAKS_SQL,
    selection.quality: selection.QUALITY_SIGNALS_SQL,
}


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    """Copy the smallest stored corpus, append edge-case documents and return its directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        name: pq.read_table(f"{get_data_dir('sf0.001')}/{name}.parquet")
        for name in TABLES
    }
    docs = tables["documents"].sort_by("doc_id")
    edge_cases = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in enumerate(EDGE_CASE_TEXTS, len(docs))
    ]
    tables["documents"] = pa.concat_tables(
        [docs, pa.Table.from_pylist(edge_cases, docs.schema)]
    )
    for name, table in tables.items():
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def texts(corpus):
    return (
        pq.read_table(f"{corpus}/documents.parquet")["text"].fill_null("").to_pylist()
    )


def query(corpus: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{corpus}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(spark, corpus, plan):
    expected = query(corpus, SQL_BY_PLAN[plan])
    assert_same_table(plan(spark, corpus).select(*expected.column_names), expected)


def test_near_duplicates(spark, corpus, texts):
    actual = [
        row[1:]
        for row in collect_sorted_rows(duplicates.near_duplicates(spark, corpus))
    ]
    assert actual == brute_force_components(texts, 3, 90)


def test_repeated_bytes(spark, corpus, texts):
    originals = [text.encode() for text in texts]
    assert collect_sorted_rows(
        duplicates.repeated_bytes(spark, corpus).drop("n_spans")
    ) == [
        (
            doc_id,
            len(originals[doc_id]),
            len(originals[doc_id]) - len(deduplicated),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, deduplicated in enumerate(
            brute_force_remove_later_repeats(originals, 100)
        )
    ]


def test_token_round_trip(spark, corpus, texts):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert collect_sorted_rows(packaging.token_round_trip(spark, corpus)) == [
        (
            doc_id,
            len(encoding),
            digest(",".join(map(str, encoding.ids))),
            digest(texts[doc_id]),
        )
        for doc_id, encoding in enumerate(
            tokenizer.encode_batch(texts, add_special_tokens=False)
        )
    ]


def test_shard_manifest(spark, corpus, texts):
    rows = collect_sorted_by_id(packaging.shard_manifest(spark, corpus))
    expected = [(len(text.encode()) + 16, crc32(text.encode())) for text in texts]
    assert [(row["size"], row["text_crc32"]) for row in rows] == expected
    shard_sizes = [
        sum(row["size"] for row in rows if row["shard"] == shard) for shard in range(40)
    ]
    assert sum(shard_sizes) == sum(size for size, _ in expected)
    assert max(shard_sizes) <= sum(shard_sizes) / 40 + max(size for size, _ in expected)


def test_detected_language_matches_declared_for_documents_and_pages(spark, corpus):
    rows = collect_sorted_by_id(
        selection.languages(spark, corpus).filter("declared IS NOT NULL")
    )
    assert {row["doc_id"] is None for row in rows} == {True, False}
    assert all(row["kept"] and row["language"] == row["declared"] for row in rows)


def test_cli_writes_report_to_parquet(spark, corpus, texts, folder, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["licenses", "--data", corpus, "--output", folder])
    assert spark.read.parquet(folder).count() == len(texts)


def test_pipeline_deduplicates_decontaminates_and_redacts(spark, corpus, texts):
    rows = collect_sorted_by_id(
        decode(corpus_pipeline.run(spark, corpus), Vocabulary.load())
    )
    source_texts = texts[: -len(EDGE_CASE_TEXTS)]
    canonical_ids = {root for _, root in brute_force_components(source_texts, 5, 80)}
    contaminated = query(
        corpus, f"FROM ({compliance.BENCHMARK_LEAKS_SQL}) WHERE contaminated"
    )
    decoded = {
        row["doc_id"]: row["decoded"]
        for row in rows
        if row["doc_id"] < len(source_texts)
    }
    assert decoded.keys() == canonical_ids - set(contaminated["doc_id"].to_pylist())
    for doc_id, text in decoded.items():
        assert not re.search(r"@|\d\d", text)
        assert text == source_texts[doc_id] or re.search(r"\d\d", source_texts[doc_id])
    assert all(
        row["lossless"] and row["n_chars"] == len(row["decoded"]) for row in rows
    )
