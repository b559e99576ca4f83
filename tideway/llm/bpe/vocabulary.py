"""A byte-level BPE vocabulary stored as flat arrays, loaded from a ``tokenizers`` JSON file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa

from tideway.llm.core.arrays import find_sorted

NO_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """Token and merge lookup tables for byte-level BPE.

    ``spellings`` maps token ids to bytes, and ``merged_ids`` maps merge ranks to merged token ids.
    """

    spellings: pa.BinaryArray
    byte_ids: np.ndarray
    added_ids: dict[str, int]
    merged_ids: np.ndarray
    sorted_pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def load(cls, name: str = "byte_bpe_50k.json", folder: str | None = None) -> Self:
        """Load a tokenizer file from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        config = json.loads(
            Path(folder or os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
        )
        if not _is_plain_byte_level(config):
            raise ValueError(f"{name} is not a plain byte-level BPE vocabulary")
        token_to_id = config["model"]["vocab"]
        added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
        alphabet = _build_byte_alphabet()
        char_to_byte = {char: byte for byte, char in enumerate(alphabet)}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in added_ids.items()
        }

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        pair_keys = np.array(
            [token_to_id[left] << 32 | token_to_id[right] for left, right in merges],
            np.int64,
        )
        sort_order = np.argsort(pair_keys).astype(np.int32)
        return cls(
            spellings=pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
            ),
            byte_ids=np.array([token_to_id[char] for char in alphabet], np.int32),
            added_ids=added_ids,
            merged_ids=np.array(
                [token_to_id[left + right] for left, right in merges], np.int32
            ),
            sorted_pairs=pair_keys[sort_order],
            pair_ranks=sort_order,
        )

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each token pair, or ``NO_RANK`` if it has no merge rule."""
        found, indices = find_sorted(
            self.sorted_pairs, left.astype(np.int64) << 32 | right
        )
        return np.where(found, self.pair_ranks.take(indices, mode="clip"), NO_RANK)


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
    )


def _build_byte_alphabet() -> list[str]:
    """Build the byte-to-Unicode mapping used by the tokenizer file.

    Visible Latin-1 bytes map to themselves; the rest map to consecutive code points from U+0100.
    """
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    return [
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte)
        for byte in range(256)
    ]
