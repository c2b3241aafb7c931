"""Expression helpers for quoting identifiers, building literals and avoiding repeated evaluation."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    explode,
    from_json,
    get,
    lit,
    transform,
    when,
)


def quoted(name: str) -> str:
    """Backtick-quote a column name so it is safe in expressions even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def array_sql(items: Iterable[str], item_type: str = "double") -> str:
    """Return SQL for an array of expressions that is correctly typed even when empty."""
    return f"CAST(array({', '.join(items)}) AS array<{item_type}>)"


def double_sql(value: float) -> str:
    """Return an exact SQL literal for a finite double."""
    return f"{float(value)!r}D"


def nested_literal(value: object, data_type: str) -> Column:
    """Build a single literal from nested lists and dicts. ``lit`` would build one expression per element."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return transform(array(value), body)[0]


def count_below(value: Column, sorted_values: Column, max_length: int) -> Column:
    """Count the elements less than ``value`` in an ascending array, using binary search."""
    steps = [2**power for power in reversed(range(max_length.bit_length()))]
    return aggregate(
        nested_literal(steps, "array<int>"),
        lit(0),
        lambda count, step: when(
            get(sorted_values, count + step - 1) < value, count + step
        ).otherwise(count),
    )


def count_below_sql(value: str, sorted_values: Sequence[float]) -> str:
    """Return the SQL equivalent of ``count_below`` for finite doubles known when the query is built."""
    values_sql = f"from_json('{json.dumps(list(sorted_values))}', 'array<double>')"
    steps = array_sql(
        (str(2**power) for power in reversed(range(len(sorted_values).bit_length()))),
        "int",
    )
    is_below = f"get({values_sql}, _count + _step - 1) < {value}"
    return (
        f"aggregate({steps}, 0, (_count, _step) -> _count + if({is_below}, _step, 0))"
    )


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Spark inlines a regular column's expression into every downstream filter on it. Routing the value
    through a generator prevents this, because the optimizer does not inline across generators.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))
