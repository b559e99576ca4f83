import os
import random
import sys

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text
from tests.support import create_df
from tideway.llm.bpe.codec import decode, encode
from tideway.llm.bpe.splitting import PreTokenizer
from tideway.llm.bpe.vocabulary import Vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")


def generate_adversarial_texts() -> list[str | None]:
    rng = random.Random(1)
    fragments = [
        *"  \n\t\r\x1c\x85\xa0\u3000'sS1²é語😀.",
        "'ll",
        "<|endoftext|>",
        "<|end",
        "the",
    ]
    return [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=30)) for _ in range(300)),
        *("".join(rng.choices("abet", k=size)) for size in (63, 64, 65, 20_000)),
        *(char * size for char in "a= \n0" for size in (2, 3, 7, 64, 1001)),
        generate_text(100_000, 1),
    ]


def test_encode_matches_reference_tokenizer_and_round_trips(spark, vocabulary, library):
    texts = generate_adversarial_texts()
    encoded = encode(documents(spark, texts), vocabulary)
    texts = [text or "" for text in texts]
    expected = library.encode_batch(texts, add_special_tokens=False)
    assert column(encoded, "token_ids") == [encoding.ids for encoding in expected]
    assert column(decode(encoded, vocabulary), "decoded") == texts


def test_pre_tokenizer_matches_reference_across_unicode_planes(library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, sys.maxunicode, 29),
    ]
    text = "".join(f"a{chr(cp)}1{chr(cp)}!{chr(cp)}" for cp in code_points)
    words, _ = PreTokenizer([]).split(pa.array([text.encode()]))
    expected = library.pre_tokenizer.pre_tokenize_str(text)
    assert words.lengths.tolist() == [len(word) for word, _ in expected]


def test_decode_matches_reference_for_invalid_and_unknown_ids(
    spark, vocabulary, library
):
    rng = random.Random(2)
    sequences = [
        [50256, 99999, 13],
        *(rng.choices(range(94, 190), k=8) for _ in range(200)),
    ]
    df = create_df(
        spark,
        enumerate([*sequences, None, [None, -1]]),
        "doc_id long, token_ids array<int>",
    )
    expected = library.decode_batch(sequences, skip_special_tokens=False)
    assert column(decode(df, vocabulary), "decoded") == [*expected, "", ""]


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")
