"""Boilerplate line removal and document quality filtering.

Menus, footers and notices are detected by their high document frequency within a host or across the corpus. Only
line hashes are shuffled for counting, and every count uses partial aggregation, so neither a very large host nor a
very common line skews a single task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    lower,
    make_valid_utf8,
    posexplode,
    regexp_replace,
    sort_array,
    split,
    xxhash64,
)

from leafline.llm.support.columns import DOCUMENT_KEY, document_key
from leafline.llm.support.joins import (
    join_to_documents,
    materialize_and_cleanup,
    salted_join,
)
from leafline.llm.support.tasks import (
    Columns,
    rows_to_columns,
    to_utf8_bytes,
    with_arrow_columns,
)
from leafline.operators.lookup import SizedTable
from leafline.storage import stage

_SYMBOLS = b"#*$%&|<>"
# ASCII whitespace and UTF-8 continuation bytes.
_NOT_WORD_CHARS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for boilerplate removal and document filtering.

    A line is removed if it occurs in more than ``max_host_docs`` documents of its host or more than
    ``max_corpus_docs`` overall. A document must have at least ``min_words`` words before and after removal, and
    retain at least ``min_kept_percent`` of its words. Repeated trigrams may cover at most ``max_repeat_percent`` of
    its words.
    """

    max_host_docs: int = 10
    max_corpus_docs: int = 100
    min_words: int = 50
    min_kept_percent: int = 50
    max_repeat_percent: int = 50


class TextCounts(NamedTuple):
    """Text metrics, all computed before cleaning except ``n_kept_words``. Words are split on ASCII whitespace."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    n_kept_words: int


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Add ``removed_lines`` (zero-based), ``kept_text``, the ``TextCounts`` fields and three quality flags.

    ``base_failed`` means the original text is too short or repetitive, ``depleted`` means too little remains after
    boilerplate removal, and ``kept`` means neither applies.

    Documents with identical text are counted once, so exact copies and duplicate rows are left to deduplication.
    Null hosts are grouped as one host. Null text is treated as empty and fails. Lines containing only punctuation
    and whitespace are never removed.
    """
    removals = materialize_and_cleanup(
        docs.sparkSession,
        lambda: _find_frequent_lines_by_document(docs, rules, host_col),
    )
    joined = join_to_documents(docs, removals).withColumn(
        "removed_lines", coalesce("removed_lines", array())
    )
    schema = ", ".join(
        ["kept_text string", *(f"{name} bigint" for name in TextCounts._fields)]
    )
    cleaned = with_arrow_columns(
        joined, _clean_batch, schema, make_valid_utf8("text"), "removed_lines"
    )

    n_words = col("n_words")
    n_kept = col("n_kept_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    depleted = (n_kept < n_words) & (
        (n_kept < rules.min_words) | (100 * n_kept < rules.min_kept_percent * n_words)
    )
    return cleaned.withColumns(
        {
            "base_failed": base_failed,
            "depleted": depleted,
            "kept": ~(base_failed | depleted),
        }
    )


def normalise_line(line: Column) -> Column:
    """Lowercase a line, remove punctuation and whitespace, and replace each run of digits with 0."""
    return regexp_replace(
        regexp_replace(lower(line), r"[\x20\x09-\x0D\p{P}]+", ""), "[0-9]+", "0"
    )


def _find_frequent_lines_by_document(
    docs: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    numbered_lines = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = docs.select(
        *document_key(), xxhash64(host_col).alias("host"), numbered_lines
    )
    hashed = stage(lines.withColumn("line", xxhash64(normalise_line(col("line")))))
    hashed = hashed.filter(col("line") != xxhash64(lit(""))).withColumn(
        "host_line", xxhash64("host", "line")
    )

    def find_frequent_lines(key: str, max_docs: int) -> DataFrame:
        counts = hashed.groupBy(key).agg(
            count_distinct("text_hash").alias("n_docs"), count("*").alias("n_rows")
        )
        frequent_keys = SizedTable.of(counts.filter(col("n_docs") > max_docs))
        return salted_join(
            hashed, frequent_keys, key, xxhash64("doc_id", "line_no")
        ).select(*DOCUMENT_KEY, "line_no")

    boilerplate = find_frequent_lines("host_line", rules.max_host_docs).union(
        find_frequent_lines("line", rules.max_corpus_docs)
    )
    return boilerplate.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_set("line_no")).alias("removed_lines")
    )


def _clean_batch(texts: pa.Array, removed_lines: pa.Array) -> Columns:
    cleaned = map(
        _clean_text, to_utf8_bytes(texts), map(set, removed_lines.to_pylist())
    )
    return rows_to_columns(
        ["kept_text", *TextCounts._fields],
        ((text, *counts) for text, counts in cleaned),
    )


def _clean_text(
    text: bytes, removed_lines: Collection[int]
) -> tuple[bytes, TextCounts]:
    words, lines = text.split(), text.split(b"\n")
    non_blank_lines = [line for line in lines if line.strip()]
    counts = TextCounts(
        n_words=len(words),
        word_chars=len(text.translate(None, _NOT_WORD_CHARS)),
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(non_blank_lines) - len(set(non_blank_lines)),
        n_repeat_words=_count_repeated_trigram_words(words),
        n_kept_words=len(words)
        - sum(len(lines[line_no].split()) for line_no in removed_lines),
    )
    return (
        b"\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed_lines
        ),
        counts,
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
