"""Registry of predefined queries, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from leafline.plans import (
    evaluation,
    features,
    files,
    fitting,
    serving,
    streams,
    training_data,
    tuning,
    whole_jobs,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in (
        whole_jobs,
        files,
        training_data,
        features,
        fitting,
        tuning,
        serving,
        evaluation,
        streams,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_description(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).partition("\n")[0]


def takes_output_dir(name: str) -> bool:
    """Return whether the query accepts an ``output_dir`` for the tables or models it writes."""
    return "output_dir" in inspect.signature(QUERIES[name]).parameters
