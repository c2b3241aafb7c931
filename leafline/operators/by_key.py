"""Deduplication by key that tolerates skewed keys with many versions or duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from leafline.functions.expressions import quoted

# Rows fetched per requested key in each pass of ``take_lowest_keys``, to allow for duplicates.
DUPLICATES_PER_PASS = 100


def get_latest_by_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row for each key that ranks highest by the SQL expressions in ``order_by``. Nulls rank lowest.

    Uses an aggregate instead of a window so that each task shuffles only one row per key, regardless
    of how many versions or duplicates it has.
    """
    value_cols_sql = ", ".join(
        quoted(name) for name in df.columns if name not in key_cols
    )
    latest_df = df.groupBy(*key_cols).agg(
        expr(
            f"max_by(struct({value_cols_sql}), struct({', '.join(order_by)})) AS _latest"
        )
    )
    return latest_df.selectExpr(
        *(
            quoted(name) if name in key_cols else f"_latest.{quoted(name)}"
            for name in df.columns
        )
    )


def take_lowest_keys(df: DataFrame, key_col: str, n_keys: int) -> DataFrame:
    """Return one row for each of the ``n_keys`` lowest distinct values of ``key_col``, which must be non-null.

    A global distinct would shuffle every key. Instead, each task returns its lowest keys. Another pass
    scans above the highest key found so far only if duplicates leave too few distinct keys.
    """
    distinct_keys: list[object] = []
    remaining_df = df.select(key_col)
    rows_per_pass = n_keys * DUPLICATES_PER_PASS
    while len(distinct_keys) < n_keys:
        fetched_keys = [
            row[0] for row in remaining_df.orderBy(key_col).take(rows_per_pass)
        ]
        distinct_keys += dict.fromkeys(fetched_keys)
        if len(fetched_keys) < rows_per_pass:
            break
        remaining_df = remaining_df.filter(col(key_col) > distinct_keys[-1])
    return df.filter(col(key_col).isin(distinct_keys[:n_keys])).dropDuplicates(
        [key_col]
    )
