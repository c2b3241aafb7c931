"""Weekly quality metrics for a page classifier, comparing its predictions with subsequent verdicts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from leafline.datasets import PAGE_TASK
from leafline.operators.histogram import Histogram
from leafline.operators.lookup import SizedTable
from leafline.operators.metrics import CONFUSION_CELLS, class_auc
from leafline.sinks.keyed_table import KeyedTable
from leafline.streaming.feed_job import FeedJob, batch_name, deduplicate_stream
from leafline.trees.scoring import score
from leafline.trees.tree import Tree

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A bucket holds the events of one kind (fetch or verdict) for one page and day.
_BUCKET_KEY = ["urlid", "day", "kind"]
_FETCH, _VERDICT = 0, 1


class WeeklyQuality(FeedJob):
    """Maintains confusion matrix counts and ``auc`` per fetch week.

    Each fetch is paired with every verdict on the same page from the fetch time to ``horizon_hours`` later.
    A stream-stream join would materialize all of those pairs and skew a hot page into a single task, so this
    job only counts them: each batch adds its pages' current pair counts minus their previous ones.
    Individual prior events are needed only for the first and last day of a new event's window.
    The days in between use pre-aggregated counts.
    """

    EVENTS = "urlid bigint, day int, kind int, event_id bigint, micros bigint, prediction double, label double"
    COUNTS = "urlid bigint, day int, kind int, prediction double, label double, batch_no bigint, n bigint"
    WEEKS = (
        "week_start date, tp bigint, fp bigint, tn bigint, fn bigint, batch_no bigint"
    )

    def __init__(
        self, spark: SparkSession, folder: str, tree: Tree, horizon_hours: int = 168
    ) -> None:
        self.events = KeyedTable(
            spark,
            f"{folder}/events",
            self.EVENTS,
            [*_BUCKET_KEY, "event_id"],
            ["micros"],
        )
        count_key = [*_BUCKET_KEY, "prediction", "label", "batch_no"]
        self.counts = KeyedTable(
            spark, f"{folder}/counts", self.COUNTS, count_key, ["n"]
        )
        self.weeks = KeyedTable(
            spark, f"{folder}/weeks", self.WEEKS, ["week_start"], ["batch_no"]
        )
        super().__init__(spark, folder, self.events.log)
        self.tree = tree
        self.horizon = horizon_hours * MICROS_PER_HOUR

    def prepare(self, fetches: DataFrame, verdicts: DataFrame) -> DataFrame:
        fetch_events = score(
            fetches.filter(PAGE_TASK.has_features()), self.tree
        ).selectExpr(
            f"{_FETCH} AS kind",
            "fetch_id AS event_id",
            "urlid",
            _timestamp_to_micros("fetched_at"),
            "prediction",
        )
        verdict_events = verdicts.filter(PAGE_TASK.has_label()).selectExpr(
            f"{_VERDICT} AS kind",
            "verdict_id AS event_id",
            "urlid",
            _timestamp_to_micros("judged_at"),
            "label",
        )
        events = deduplicate_stream(
            fetch_events.unionByName(verdict_events, allowMissingColumns=True),
            ["kind", "event_id"],
        )
        return events.selectExpr("*", f"{_micros_to_day('micros')} AS day")

    def store(self, batch: DataFrame, batch_no: int) -> None:
        self.events.upsert_unique(batch_name(batch_no), batch)

    def refresh(self, batch_no: int) -> None:
        batch_key = batch_name(batch_no)
        batch_no_col = lit(batch_no).cast("bigint")
        new_events = self.events.read_batch(batch_key)
        new_counts = (
            new_events.withColumn("batch_no", batch_no_col)
            .groupBy(*self.counts.key)
            .agg(expr("count(*) AS n"))
        )
        self.counts.upsert_unique(batch_key, new_counts)

        events = new_events.selectExpr("*", "1L AS n", "1 AS sign")
        if batch_no > 0:
            prior_events = self.earlier_partners(batch_key).selectExpr(
                "*", "explode(array(1, -1)) AS sign"
            )
            events = events.unionByName(prior_events, allowMissingColumns=True)
        totals = (
            _signed_pair_counts(events, self.horizon)
            .unionByName(self.weeks.read().drop("batch_no"))
            .groupBy("week_start")
            .agg(*(F.sum(cell).alias(cell) for cell in CONFUSION_CELLS))
        )
        self.weeks.upsert_unique(batch_key, totals.withColumn("batch_no", batch_no_col))

    def result(self) -> DataFrame:
        return (
            self.weeks.read()
            .filter("tp + fp + tn + fn > 0")
            .drop("batch_no")
            .withColumn("auc", class_auc())
        )

    def earlier_partners(self, batch_key: str) -> DataFrame:
        """Return events from earlier batches that may pair with this batch's. Each row represents ``n`` events."""
        window_start = f"micros - if(kind = {_VERDICT}, {self.horizon}, 0)"
        windows = self.events.read_batch(batch_key).selectExpr(
            "urlid",
            f"if(kind = {_FETCH}, {_VERDICT}, {_FETCH}) AS kind",
            f"{_micros_to_day(window_start)} AS first_day",
            f"{_micros_to_day(f'{window_start} + {self.horizon}')} AS last_day",
        )
        days = windows.distinct().selectExpr(
            "*", "explode(sequence(first_day, last_day)) AS day"
        )
        buckets = SizedTable.of(
            days.groupBy(*_BUCKET_KEY).agg(
                expr("bool_or(day IN (first_day, last_day)) AS is_end")
            )
        )
        boundary_buckets = replace(
            buckets, rows=buckets.rows.filter("is_end").select(_BUCKET_KEY)
        )
        interior_buckets = replace(
            buckets, rows=buckets.rows.filter("NOT is_end").select(_BUCKET_KEY)
        )
        events = self.events.read_matching(
            boundary_buckets, before=batch_key
        ).selectExpr("*", "1L AS n")
        counts = self.counts.read_matching(
            interior_buckets, before=batch_key
        ).selectExpr("*", f"day * {MICROS_PER_DAY} AS micros")
        return events.drop("event_id").unionByName(counts.drop("batch_no"))


def _signed_pair_counts(events: DataFrame, horizon_micros: int) -> DataFrame:
    """Return partial pair counts per week and confusion cell among events of equal ``sign``, times that sign.

    A fetch's verdict count is the running total at the end of its window minus the total at the start.
    Timestamp ties are ordered window start, verdicts, window end, so both bounds are inclusive.
    """
    sweep_points = events.selectExpr(
        "*",
        "trunc(date_from_unix_date(day), 'week') AS week_start",
        f"""inline(if(label IS NULL,
                      array((3 * micros, -1), (3 * (micros + {horizon_micros}) + 2, 1)),
                      array((3 * micros + 1, 0)))) AS (value, direction)""",
    )
    point_totals = sweep_points.groupBy(
        "urlid", "sign", "value", "week_start", "prediction"
    ).agg(
        expr("sum(n * sign * direction) AS weight"),
        expr("sum(if(label = 0, n, 0)) AS n0"),
        expr("sum(if(label = 1, n, 0)) AS n1"),
    )
    timeline = Histogram.of_any_size(point_totals.selectExpr("*", "0 AS column_no"))
    running_totals = timeline.running_totals(["urlid", "sign"], ["n0", "n1"])
    cell_exprs = [
        f"if(prediction = {pred}, weight * n{label}_so_far, 0) AS {cell}"
        for cell, (pred, label) in CONFUSION_CELLS.items()
    ]
    return running_totals.filter("prediction IS NOT NULL").selectExpr(
        "week_start", *cell_exprs
    )


def _micros_to_day(micros: str) -> str:
    return f"int(({micros} - pmod({micros}, {MICROS_PER_DAY})) DIV {MICROS_PER_DAY})"


def _timestamp_to_micros(timestamp_col: str) -> str:
    """Return SQL for wall-clock microseconds since the epoch, independent of the session time zone."""
    return f"bigint(CAST({timestamp_col} - TIMESTAMP_NTZ '1970-01-01' AS decimal(19, 6)) * 1000000) AS micros"
