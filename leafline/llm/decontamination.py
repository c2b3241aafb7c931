"""Detect and drop training documents that contain benchmark passages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
)

from leafline.llm.phrase_index import PhraseIndex
from leafline.llm.support.columns import DOCUMENT_KEY
from leafline.llm.support.joins import join_to_documents, materialize_and_cleanup
from leafline.operators.lookup import lookup_join
from leafline.storage import scratch_path


@dataclass(frozen=True)
class ContaminationRule:
    """N-gram overlap thresholds for flagging a document as contaminated.

    A word is a hit if it lies within a match of ``window`` consecutive words of a benchmark item, or of the whole item
    if it is shorter. A document is contaminated if it has at least one hit and at least ``min_hit_percent`` of its
    words are hits. A match may contain up to ``slop`` inserted words.
    """

    window: int = 13
    min_hit_percent: int = 5
    slop: int = 0


def detect_contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated`` per indexed row.

    ``benchmark`` must have ``item_id`` and ``text``. Null and empty texts on either side have no words. Duplicate
    documents each get a row, and items that share an id count as one. Items with a null id contribute hits but are
    omitted from ``item_ids``.
    """
    # Wrap the key columns in a struct to make the join null-safe.
    join_key = struct(*DOCUMENT_KEY).alias("document")

    def aggregate_hits() -> DataFrame:
        matches_by_document = index.search(benchmark, rule.window, rule.slop).groupBy(
            join_key
        )
        return matches_by_document.agg(
            _count_covered_positions(
                sort_array(collect_set(struct("start", "end")))
            ).alias("n_hit"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )

    joined = lookup_join(
        index.documents().select("*", join_key),
        materialize_and_cleanup(benchmark.sparkSession, aggregate_hits),
        ["document"],
    )
    stats = joined.withColumns(
        {"n_hit": coalesce("n_hit", lit(0)), "item_ids": coalesce("item_ids", array())}
    )
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= rule.min_hit_percent * col("n_words")
    )
    return stats.select(
        *DOCUMENT_KEY,
        "n_words",
        "n_hit",
        "item_ids",
        is_contaminated.alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the uncontaminated rows unchanged. Builds a temporary index that is deleted after the search."""
    spark = docs.sparkSession

    def find_contaminated_keys() -> DataFrame:
        index = PhraseIndex.build(docs, scratch_path(spark))
        return (
            detect_contamination(index, benchmark, rule)
            .filter("contaminated")
            .select(*DOCUMENT_KEY)
        )

    return join_to_documents(
        docs, materialize_and_cleanup(spark, find_contaminated_keys), "left_anti"
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span. ``spans`` must be sorted in ascending order."""

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        n_new = max_end - greatest(acc["reach"], span["start"])
        return struct((acc["n"] + n_new).alias("n"), max_end.alias("reach"))

    return aggregate(spans, expr("named_struct('n', 0L, 'reach', 0L)"), merge_span)["n"]
