r"""Split texts into pre-tokens, the units within which BPE merges are applied.

Boundaries follow the standard byte-level regex and are computed for a whole batch of texts at once:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Texts are also split between any two bytes that are never adjacent in a token. No merge can cross such a boundary,
so this breaks up long runs without spaces while leaving the resulting tokens unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from leafline.llm.support.ragged import RaggedArray, concat_ranges

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
# Contraction suffixes, without the leading apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Only the first four Unicode planes contain letters, numbers or whitespace.
_CLASSIFIED_CODE_POINTS = np.r_[0:0xD800, 0xE000:0x40000]


class PreTokenizer:
    """Splits a batch into deduplicated pre-tokens so that each is merged only once."""

    def __init__(
        self,
        byte_ids: Sequence[int],
        special_tokens: Mapping[bytes, int],
        token_bytes: RaggedArray,
    ):
        self._is_parting = np.ones(2**16, bool)
        self._is_parting[
            _byte_pairs(token_bytes.values)[np.diff(token_bytes.owners()) == 0]
        ] = False
        self._byte_ids = np.array(byte_ids, np.int64)
        self._specials = dict(special_tokens)
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special_pattern = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )
        self._classes = _build_character_classes()

    def split(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Return the symbols of each distinct pre-token and the pre-token indices for each text.

        Each special token becomes a single-symbol pre-token.
        """
        text_bytes = RaggedArray.of_bytes(texts)
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_boundary[1:-1] = self._is_parting[_byte_pairs(text_bytes.values)]
        is_boundary[self._cuts(text_bytes)] = True
        boundaries = np.flatnonzero(is_boundary)
        dict_encoded = pc.dictionary_encode(
            RaggedArray(text_bytes.values, boundaries).to_binary()
        )
        indices_by_text = RaggedArray(
            dict_encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_bytes.offsets),
        )
        return self._symbols(dict_encoded.dictionary), indices_by_text

    def _cuts(self, text_bytes: RaggedArray) -> np.ndarray:
        raw_bytes = text_bytes.values.tobytes()
        code_points = np.frombuffer(raw_bytes.decode().encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(np.append(text_bytes.values & 0xC0 != 0x80, True))
        text_spans = pairwise(text_bytes.offsets.tolist())
        match_spans = [
            match.span()
            for span in text_spans
            for match in self._special_pattern.finditer(raw_bytes, *span)
        ]
        special_spans = np.searchsorted(
            byte_offsets, np.array(match_spans, np.int64).reshape(-1, 2)
        )

        # Pre-tokens never cross a text or special token boundary.
        is_hard_boundary = np.zeros(len(code_points) + 1, bool)
        is_hard_boundary[np.searchsorted(byte_offsets, text_bytes.offsets)] = (
            is_hard_boundary[special_spans]
        ) = True
        classes = self._classes[code_points]
        is_boundary = is_hard_boundary.copy()
        is_boundary[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run. If it is a space, attach it to the next pre-token.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == _WHITE) & (classes[1:] != _WHITE) & ~is_hard_boundary[1:-1]
        )
        is_boundary[last_whitespace] = True
        is_boundary[last_whitespace + 1] = code_points[last_whitespace] != ord(" ")

        apostrophes = np.flatnonzero((code_points == ord("'")) & is_boundary[:-1])
        for suffix in _CONTRACTIONS:
            starts = apostrophes
            for offset, letter in enumerate(suffix, 1):
                starts = starts[~is_hard_boundary[starts + offset]]
                starts = starts[code_points[starts + offset] == ord(letter)]
            is_boundary[starts + 1], is_boundary[starts + 1 + len(suffix)] = False, True

        is_boundary[
            concat_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return byte_offsets[np.flatnonzero(is_boundary)]

    def _symbols(self, pre_tokens: pa.Array) -> RaggedArray:
        pre_token_bytes = RaggedArray.of_bytes(pre_tokens)
        symbols = self._byte_ids[pre_token_bytes.values]
        starts = pre_token_bytes.offsets[:-1]
        lengths = pre_token_bytes.lengths
        is_special = pc.is_in(pre_tokens, pa.array(list(self._specials), pa.binary()))
        for index in pc.indices_nonzero(is_special).to_pylist():
            symbols[starts[index]], lengths[index] = (
                self._specials[pre_tokens[index].as_py()],
                1,
            )
        return RaggedArray.of_lengths(symbols[concat_ranges(starts, lengths)], lengths)


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


@cache
def _build_character_classes() -> np.ndarray:
    """Classify every code point by probing ``tokenizers``, since other packages use different Unicode versions."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    code_points = _CLASSIFIED_CODE_POINTS[_CLASSIFIED_CODE_POINTS != ord(" ")]
    classes = np.full(0x110000, _OTHER, np.uint8)
    classes[ord(" ")] = _WHITE
    for _, (start, end) in pre_tokenize(
        code_points.astype("<u4").tobytes().decode("utf-32-le")
    ):
        for char_class, probe_char in ((_LETTER, "a"), (_NUMBER, "1"), (_WHITE, "\t")):
            if len(pre_tokenize(probe_char + chr(code_points[start]))) == 1:
                classes[code_points[start:end]] = char_class
    return classes
