"""Fixtures for a synthetic edge-case corpus and for forcing small tables onto large-table code paths."""

import pytest

from leafline.llm import components, pigeonhole
from leafline.llm.suffixes import dedup
from leafline.llm.support import joins
from leafline.operators import lookup
from tests.llm.corpora import to_dataframe, edge_case_corpus


@pytest.fixture(scope="session")
def odd_rows():
    return edge_case_corpus()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return to_dataframe(spark, odd_rows)


@pytest.fixture(params=["as it is", "as if huge"])
def either_size(request, monkeypatch):
    """Run with default thresholds, then with broadcasts disabled and keys treated as skewed after only a few rows."""
    if request.param == "as if huge":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "LANE_ROWS", 2)
        monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
        monkeypatch.setattr(pigeonhole, "CROWDED_FINGERPRINTS", 3)
        monkeypatch.setattr(dedup, "GROUP_BYTES", 700)
        monkeypatch.setattr(dedup, "SHARD_BYTES", 20_000)
