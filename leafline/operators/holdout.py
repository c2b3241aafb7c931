"""Train/test splitting."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, rand, when, xxhash64

from leafline.functions.text import key_bucket
from leafline.storage import new_folder, write_table

DEFAULT_WEIGHTS = (7, 3)
DRAW_RESOLUTION = 2**32


@dataclass(frozen=True)
class Holdout:
    """A train/test split: the full dataset plus a ``side`` column set to 'train' or 'test'."""

    rows: DataFrame

    @property
    def train(self) -> DataFrame:
        """The training set."""
        return self.rows.filter("side = 'train'")

    @property
    def test(self) -> DataFrame:
        """The test set."""
        return self.rows.filter("side = 'test'")

    def write(self, path: str) -> Holdout:
        """Write both splits to a single new table and return a ``Holdout`` backed by it."""
        return Holdout(write_table(self.rows, path))


def split_by_key(
    df: DataFrame, key: str, weights: tuple[int, int] = DEFAULT_WEIGHTS
) -> Holdout:
    """Split by key hash, so assignments are stable across runs, cluster sizes and table growth.

    The weights are bucket counts: by default, keys in the first 7 of 10 buckets go to the training set.
    """
    get_train_fraction(weights)
    if not all(isinstance(weight, int) for weight in weights):
        raise ValueError(f"a split by key takes whole weights: {weights}")
    return _assign_split(df, key_bucket(key, sum(weights)) < weights[0])


def split_by_seeded_hash(
    df: DataFrame,
    unique_key: Sequence[str],
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = 0,
) -> Holdout:
    """Split rows pseudo-randomly by the ``unique_key`` columns, which must uniquely identify each row.

    The assignment uses a seeded hash of those columns, so it is deterministic across task retries.
    """
    hash_bucket = pmod(xxhash64(lit(seed), *unique_key), DRAW_RESOLUTION)
    return _assign_split(
        df, hash_bucket < get_train_fraction(weights) * DRAW_RESOLUTION
    )


def split_at_random(
    df: DataFrame,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = 0,
    path: str | None = None,
) -> Holdout:
    """Randomly assign each row independently, including duplicates, and write the result to ``path``.

    The assignment depends on row order, so it must be materialized to keep the splits stable
    across reads.
    """
    holdout = _assign_split(df, rand(seed) < get_train_fraction(weights))
    return holdout.write(path or new_folder(df.sparkSession, "split"))


def get_train_fraction(weights: Sequence[float]) -> float:
    """Validate the (train, test) weights, which need not sum to 1, and return the training fraction."""
    if len(weights) != 2 or min(weights) < 0 or not 0 < sum(weights) < float("inf"):
        raise ValueError(
            f"expected a training and a test weight, not negative and not both 0: {weights}"
        )
    return weights[0] / sum(weights)


def _assign_split(df: DataFrame, is_train: Column) -> Holdout:
    return Holdout(df.withColumn("side", when(is_train, "train").otherwise("test")))
