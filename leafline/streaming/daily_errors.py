"""Track the daily error of a demand tree, handling late data and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    current_timestamp,
    date_from_unix_date,
    explode,
    expr,
    struct,
    unix_date,
    when,
)

from leafline.datasets import DEMAND_TASK
from leafline.feeds import HOUR_ORDER
from leafline.functions.values import finite_sql, to_iso_date
from leafline.operators.lookup import SizedTable
from leafline.sinks.keyed_table import KeyedTable
from leafline.streaming.feed_job import FeedJob, batch_name
from leafline.trees.scoring import score
from leafline.trees.tree import Tree


class DailyErrors(FeedJob):
    """Maintains ``n_hours`` and ``rmse`` per ``rental_day``, using the latest message for each hour.

    A correction may change an hour's error, move it to another day or invalidate it. The streaming
    state tracks every day an hour has contributed to, so that a correction can retract those contributions.
    Each batch adds its errors to the daily sums and retracts only the errors it supersedes. Sums are stored
    as integers, one per binary exponent, so retracting even an extreme value leaves no rounding error.
    """

    HOURS = "day int, instant bigint, squared_error double, is_repeat boolean, batch_no bigint"
    SUMS = "day int, exponent int, n_hours bigint, mantissas decimal(38, 0), batch_no bigint"

    def __init__(self, spark: SparkSession, folder: str, tree: Tree) -> None:
        self.hours = KeyedTable(
            spark, f"{folder}/hours", self.HOURS, ["day", "instant"], ["batch_no"]
        )
        self.sums = KeyedTable(
            spark, f"{folder}/sums", self.SUMS, ["day", "exponent"], ["batch_no"]
        )
        super().__init__(spark, folder, self.hours.log)
        self.tree = tree

    def prepare(self, hour_feed: DataFrame) -> DataFrame:
        is_valid = col("prediction").isNotNull() & DEMAND_TASK.has_label()
        day = when(is_valid, unix_date(to_iso_date(col("dteday"))))
        squared_error = expr("pow(prediction - cnt, 2)")
        scored_df = score(hour_feed, self.tree).withColumns(
            {"day": day, "squared_error": squared_error}
        )
        hourly_state = (
            scored_df.withColumn("batch_time", current_timestamp())
            .groupBy("instant")
            .agg(
                F.max(struct(*HOUR_ORDER, "day", "squared_error")).alias("newest"),
                collect_set("day").alias("days"),
                expr("min(batch_time) < max(batch_time) AS is_repeat"),
            )
        )
        return hourly_state.withColumn("day", explode("days")).selectExpr(
            "day",
            "instant",
            "if(newest.day = day, newest.squared_error, NULL) AS squared_error",
            "is_repeat",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert_unique(
            batch_name(batch_id), batch_df.selectExpr("*", f"{batch_id}L AS batch_no")
        )

    def refresh(self, batch_id: int) -> None:
        name = batch_name(batch_id)
        batch_df = self.hours.read_batch(name)
        deltas = _squared_error_terms(batch_df, 1, batch_id)
        if (
            batch_id > 0
            and (
                updated_keys := SizedTable.of(
                    batch_df.filter("is_repeat").select(*self.hours.key)
                )
            ).n_rows
        ):
            deltas = deltas.union(
                _squared_error_terms(
                    self.hours.read_matching(updated_keys, before=name), -1, batch_id
                )
            )
        totals = (
            self.sums.read()
            .unionByName(deltas)
            .groupBy(*self.sums.key)
            .agg(
                *map(
                    expr,
                    [
                        "sum(n_hours) AS n_hours",
                        "sum(mantissas) AS mantissas",
                        "max(batch_no) AS batch_no",
                    ],
                )
            )
        )
        self.sums.upsert_unique(name, totals.filter(f"batch_no = {batch_id}"))

    def result(self) -> DataFrame:
        by_day = (
            self.sums.read()
            .filter("n_hours > 0")
            .groupBy(date_from_unix_date("day").alias("rental_day"))
        )
        rmse = "sqrt(sum(double(mantissas) * pow(2, exponent)) / sum(n_hours))"
        return by_day.agg(expr("sum(n_hours) AS n_hours"), expr(f"{rmse} AS rmse"))


def _squared_error_terms(
    hourly_errors: DataFrame, sign: int, batch_id: int
) -> DataFrame:
    """Decompose each squared error exactly into an integer mantissa and a binary exponent. Infinity maps to 2**1024."""
    is_finite = finite_sql("squared_error")
    exponent = f"int(if({is_finite}, greatest(floor(log2(squared_error)) - 54, -1074), 1024)) AS exponent"
    mantissa = f"CAST({sign} * if({is_finite}, bigint(squared_error / pow(2, exponent)), 1) AS decimal(38, 0))"
    non_null_errors = hourly_errors.filter("squared_error IS NOT NULL").selectExpr(
        "day", "squared_error", exponent
    )
    return non_null_errors.selectExpr(
        "day",
        "exponent",
        f"{sign}L AS n_hours",
        f"{mantissa} AS mantissas",
        f"{batch_id}L AS batch_no",
    )
