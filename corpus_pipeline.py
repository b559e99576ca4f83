"""Convert raw documents to training tokens in five stages, materializing each stage's output.

Each stage takes the Spark session, the previous stage's output, and the corpus table directory.
All stages except the last preserve the input columns. Null and empty texts are dropped in the
first stage, and every stage accepts an empty DataFrame. See each operator's docstring for how it
handles other edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from tideway.llm.bpe.codec import round_trip
from tideway.llm.bpe.vocabulary import Vocabulary
from tideway.llm.decontamination.leaks import drop_contaminated
from tideway.llm.jaccard.join import drop_near_duplicates
from tideway.llm.language.identify import drop_unidentified
from tideway.llm.pii.examples import generate_synthetic_examples
from tideway.llm.pii.model import SpanModel
from tideway.llm.pii.redaction import redact
from tideway.llm.plans.inputs import read_corpus_table
from tideway.session import build_session, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be confidently identified."""
    return drop_unidentified(docs, declared=col("lang"), address=col("source"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (0.8 Jaccard threshold, 5-word shingles), keeping each group's first."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with any benchmark item."""
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window=10
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data and secrets by placeholders, and count the characters anew."""
    redacted_df = redact(docs, SpanModel.fit(generate_synthetic_examples(spark)))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, adding ``n_tokens`` and a ``lossless`` round-trip flag."""
    check_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "lossless": col("decoded") == coalesce("text", lit("")),
    }
    return (
        round_trip(docs, Vocabulary.load())
        .withColumns(check_columns)
        .drop("text", "decoded")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("personal_data", redact_personal_data),
    ("bpe_tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the tokens")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data).write.parquet(options.output)
