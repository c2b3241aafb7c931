"""Synthetic test documents."""

from __future__ import annotations

import random
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from leafline.operators.reshape import create_small_dataframe

# Column names that the operators use internally but do not add to their output.
COLLIDING_COLUMN_NAMES = (
    "text_hash",
    "_added0",
    "_lane",
    "n_rows",
    "group",
    "line",
    "start",
    "anchors",
    "pieces",
    "row",
    "a.b",
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    source: str | None = "host"


def generate_text(n_words: int, seed: object) -> str:
    """Generate random words. Texts with different seeds share no long word sequences."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdeéßÑ語", k=rng.randint(2, 6))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            generate_text(1, rng.random())
        ]
    return " ".join(words)


def edge_case_corpus() -> list[Doc]:
    """Build a corpus of exact and near duplicates, shared passages, edge-case ids and null, empty, periodic and long texts."""
    original = generate_text(400, "original")
    passage = generate_text(70, "passage")
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "One",
        "two words\x00 HERE\x1c",
        original,
        original,
        original.replace(" ", "  \n"),
        *(apply_random_edits(original, 1 + seed % 4, seed) for seed in range(12)),
        *(
            f"{generate_text(seed, seed)} {passage} {generate_text(60 - seed, -seed)}"
            for seed in range(0, 60, 2)
        ),
        *(
            f"{generate_text(9, n)} {generate_text(n, 'run')} {generate_text(9, -n)}"
            for n in (149, 49, 50, 51)
        ),
        generate_text(120, "twice") + " and " + generate_text(120, "twice"),
        "la " * 400,
        "la " * 90 + "di da",
        "=" * 3_000,
        generate_text(40_000, "long") + " " + passage,
        *(generate_text(80, f"clean {i}") for i in range(5)),
    ]
    doc_ids = random.Random(0).sample(range(-30, 100), len(texts))
    return [
        *(
            Doc(doc_id, text, [None, "a", "b"][doc_id % 3])
            for doc_id, text in zip(doc_ids, texts)
        ),
        *[Doc(200, generate_text(90, "repeated row"))] * 3,
        Doc(201, generate_text(90, "shared id")),
        Doc(
            201,
            apply_random_edits(generate_text(90, "repeated row"), 1, 5)
            + " "
            + generate_text(60, "more"),
        ),
        Doc(2**63 - 1, passage),
        Doc(-(2**63), generate_text(55, "twice")),
        Doc(None, original),
        Doc(None, generate_text(70, "no id")),
        Doc(None, None, None),
    ]


def to_dataframe(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a DataFrame with the row index as ``no`` and each of ``COLLIDING_COLUMN_NAMES`` set to its own name."""
    indexed_rows = ((i, *doc) for i, doc in enumerate(docs))
    df = create_small_dataframe(
        spark, indexed_rows, "no int, doc_id bigint, text string, source string"
    )
    return df.withColumns({name: lit(name) for name in COLLIDING_COLUMN_NAMES})


def collect_in_input_order(result_df: DataFrame) -> list[dict]:
    """Collect a result derived from ``to_dataframe`` in input order, asserting that the colliding columns are unchanged."""
    rows = sorted(result_df.toArrow().to_pylist(), key=lambda row: row["no"])
    assert all(row[name] == name for row in rows for name in COLLIDING_COLUMN_NAMES)
    return rows
