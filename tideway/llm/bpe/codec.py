"""BPE encoding and decoding of DataFrames, matching the output of the ``tokenizers`` library.

All operations are row-wise with no shuffle, so document ids, duplicate rows and empty DataFrames
need no special handling.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tideway.llm.bpe.merging import merge_words
from tideway.llm.bpe.splitting import PreTokenizer
from tideway.llm.bpe.vocabulary import Vocabulary
from tideway.llm.core.arrays import (
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    slices_by_weight,
    make_struct_array,
    segment_sum,
)
from tideway.llm.core.frames import (
    apply_text_udf,
    configure_small_batches,
    with_struct_fields,
)
from tideway.llm.core.texts import Texts

_BATCH_TOKENS = 1 << 19
_ROUND_TRIP_SCHEMA = "token_ids array<int>, decoded string"


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode ``text`` into ``token_ids`` without truncation; null or empty text yields no tokens.

    Special tokens are not inserted, but any that appear in the text map to their ids. Invalid
    UTF-8 bytes are read as U+FFFD.
    """
    encode_batch = partial(
        _encode, vocabulary=vocabulary, splitter=PreTokenizer(vocabulary.added_ids)
    )
    return docs.withColumn(
        "token_ids", apply_text_udf(docs, encode_batch, "array<int>")
    )


def decode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 sequences
    become U+FFFD.
    """

    def decode_batch(token_ids: pa.Array) -> pa.Array:
        row_slices = slices_by_weight(_counts(token_ids), _BATCH_TOKENS)
        return pa.concat_arrays(
            [_decode(token_ids[rows], vocabulary) for rows in row_slices]
        )

    configure_small_batches(docs.sparkSession)
    return docs.withColumn("decoded", arrow_udf(decode_batch, "string")("token_ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, to show that tokenization is lossless."""
    splitter = PreTokenizer(vocabulary.added_ids)

    def encode_and_decode(batch: pa.RecordBatch) -> pa.StructArray:
        token_ids = _encode(batch, vocabulary, splitter)
        return make_struct_array(
            token_ids=token_ids, decoded=_decode(token_ids, vocabulary)
        )

    return with_struct_fields(
        docs,
        apply_text_udf(docs, encode_and_decode, _ROUND_TRIP_SCHEMA),
        _ROUND_TRIP_SCHEMA,
    )


def _encode(
    batch: pa.RecordBatch, vocabulary: Vocabulary, splitter: PreTokenizer
) -> pa.ListArray:
    """Encode a batch, applying BPE merges only once per distinct word."""
    words, doc_offsets = splitter.split(batch["text"])
    dict_encoded = words.to_arrow().dictionary_encode()
    unique_words = Texts.of(dict_encoded.dictionary)
    word_indices = dict_encoded.indices.to_numpy()
    ids, counts = merge_words(unique_words, vocabulary)
    for token, token_id in vocabulary.added_ids.items():
        if (
            word_index := pc.index(dict_encoded.dictionary, token.encode()).as_py()
        ) >= 0:
            ids[unique_words.offsets[word_index]], counts[word_index] = token_id, 1
    counts = counts[word_indices]
    return make_list_array(
        segment_sum(counts, doc_offsets),
        ids[concat_ranges(unique_words.offsets[word_indices], counts)],
    )


def _counts(token_ids: pa.ListArray) -> np.ndarray:
    return token_ids.value_lengths().fill_null(0).to_numpy()


def _decode(token_ids: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    ids = token_ids.flatten().fill_null(-1).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(vocabulary.spellings))
    tokens = Texts.of(vocabulary.spellings.take(pa.array(ids, mask=is_unknown)))
    texts = Texts(
        tokens.data, tokens.offsets[lengths_to_offsets(_counts(token_ids))]
    ).to_arrow()
    return pa.array(
        [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
    )
