"""WARC utilities for writing pages, making whole-file gzip streams seekable, and reading records by offset."""

from leafline.llm.warc.archives import normalise_archives, read_records, write_archives

__all__ = ["normalise_archives", "read_records", "write_archives"]
