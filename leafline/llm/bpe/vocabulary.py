"""Tokens and ranked merges of a byte-level BPE tokenizer, stored as NumPy lookup tables."""

from __future__ import annotations

import json
from functools import cached_property
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa

from leafline.llm.bpe.pretokens import PreTokenizer
from leafline.llm.support.ragged import RaggedArray

# Sentinels: the rank of a pair with no merge rule, and a symbol that appears in no merge rule.
NO_MERGE = 2**30
BLANK = 2**30

_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_EMPTY_SLOT = -1


class Vocabulary:
    """A vocabulary parsed from a ``tokenizers`` JSON file. Truncation and padding settings are ignored."""

    def __init__(self, spec: dict[str, Any]):
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        ]
        special_tokens = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        byte_decoder = _build_byte_decoder()

        id_to_bytes = {
            token_id: bytes(map(byte_decoder.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: content for content, token_id in special_tokens.items()
        }
        # The extra trailing entry is empty and is used to decode all unknown ids.
        self.spellings = RaggedArray.of_bytes(
            pa.array([id_to_bytes.get(i) for i in range(max(id_to_bytes) + 2)])
        )
        byte_ids = [vocab[char] for char in sorted(byte_decoder, key=byte_decoder.get)]
        self.pre_tokenizer = PreTokenizer(byte_ids, special_tokens, self.spellings)

        merge_triples = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left, right, self.merged_ids = (
            np.array(merge_triples, np.int64).reshape(-1, 3).T.copy()
        )
        self._fill_table(left << 32 | right)
        token_ranks = np.full(len(self.spellings), -1)
        np.maximum.at(token_ranks, self.merged_ids, np.arange(len(merges)))
        # Holds for every trained vocabulary: a merge never creates a pair with a lower rank than its own.
        self.ranks_only_rise = bool(
            (
                np.maximum(token_ranks[left], token_ranks[right])
                < np.arange(len(merges))
            ).all()
        )

    @classmethod
    def from_file(cls, path: str | Path) -> Vocabulary:
        return cls(json.loads(Path(path).read_bytes()))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of 64-bit symbols, or ``NO_MERGE`` if it has none."""
        pairs = left << 32 | right
        slots = self._home_slots(pairs)
        stored_pairs = self._pairs[slots]
        collisions = np.flatnonzero(
            (stored_pairs != pairs) & (stored_pairs != _EMPTY_SLOT)
        )
        while len(collisions):
            slots[collisions] += 1
            stored_pairs = self._pairs[slots[collisions]]
            collisions = collisions[
                (stored_pairs != pairs[collisions]) & (stored_pairs != _EMPTY_SLOT)
            ]
        return self._ranks[slots]

    @cached_property
    def rank_by_pair(self) -> dict[int, int]:
        """Merge ranks keyed by ``left << 32 | right``, for scalar lookups."""
        is_occupied = self._pairs != _EMPTY_SLOT
        return dict(
            zip(self._pairs[is_occupied].tolist(), self._ranks[is_occupied].tolist())
        )

    def _fill_table(self, pairs: np.ndarray) -> None:
        """Build a linear-probing hash table with a load factor of at most 0.25 and overflow slots at the end."""
        self._slot_bits = len(pairs).bit_length() + 2
        self._pairs = np.full(2**self._slot_bits + len(pairs), _EMPTY_SLOT)
        self._ranks = np.full(len(self._pairs), NO_MERGE, np.int32)
        for rank, (pair, slot) in enumerate(
            zip(pairs.tolist(), self._home_slots(pairs).tolist())
        ):
            while self._pairs[slot] not in (_EMPTY_SLOT, pair):
                slot += 1
            self._pairs[slot], self._ranks[slot] = pair, rank

    def _home_slots(self, pairs: np.ndarray) -> np.ndarray:
        return (
            pairs.view(np.uint64) * _HASH_MULTIPLIER >> (64 - self._slot_bits)
        ).view(np.int64)


def _build_byte_decoder() -> dict[str, int]:
    """Map tokenizer file characters to bytes. Printable bytes encode as themselves, the rest as U+0100 onwards."""
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    return {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }


def _check_supported(spec: dict[str, Any]) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
        or spec["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token[flag]
            for token in spec["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported: no normalizer, prefix space, affixes or dropout"
        )
