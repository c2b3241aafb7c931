"""Removal of all long duplicated byte substrings, using suffix arrays built with external induced sorting."""

from leafline.llm.suffixes.dedup import remove_repeated_bytes

__all__ = ["remove_repeated_bytes"]
