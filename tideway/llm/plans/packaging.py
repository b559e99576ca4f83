"""Reports on packaging a corpus for training: tokenization and sharding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from tideway.llm.bpe.codec import round_trip
from tideway.llm.bpe.vocabulary import Vocabulary
from tideway.llm.core.frames import utf8_bytes
from tideway.llm.plans.inputs import read_corpus_table
from tideway.llm.sharding.assign import assign_shards


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    serialized_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return round_trip(read_corpus_table(spark, data_dir), Vocabulary.load()).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard (out of 40) and slot, with a checksum for verification.

    Shards are balanced by byte size, as recorded in ``law``. This strategy does not guarantee
    where a document would be assigned if a shard were added, so ``grown_shard`` is null.
    """
    docs = read_corpus_table(spark, data_dir).withColumn(
        "text_crc32", crc32(utf8_bytes())
    )
    return assign_shards(docs, shards=40).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
