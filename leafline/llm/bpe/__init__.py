"""Byte-level byte-pair encoding (BPE): encoding, decoding and token counting."""

from leafline.llm.bpe.operators import count_tokens, decode, encode, round_trip
from leafline.llm.bpe.vocabulary import Vocabulary

__all__ = ["Vocabulary", "count_tokens", "decode", "encode", "round_trip"]
