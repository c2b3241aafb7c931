"""Command-line interface. Deployment and tuning are left to ``spark-submit`` and the Spark configuration."""

from __future__ import annotations

import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from leafline import storage
from leafline.jobs import (
    PRESETS,
    JobConfig,
    RejectedLinesError,
    predict,
    run_job,
    with_fields_from_header,
)
from leafline.plans.catalog import QUERIES, get_query_description, takes_output_dir

_INPUT_HELP = "a text file, a folder or pattern of them, or a .parquet table of lines; a bare path or a URI"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    arguments.command(arguments)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="leafline", description="Decision-tree jobs on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    job_parser = subparsers.add_parser(
        "job", help="fit and evaluate a tree on delimited files"
    )
    job_parser.add_argument(
        "config",
        type=_load_job_config,
        help=f"a JSON file that describes the job, or: {', '.join(PRESETS)}",
    )
    job_parser.add_argument("input", help=_INPUT_HELP)
    job_parser.add_argument(
        "--output", help="a new folder for the scored records, the model and the report"
    )
    job_parser.add_argument(
        "--seed", type=int, help="draw other training and test sides"
    )
    job_parser.set_defaults(command=_run_job_command)

    predict_parser = subparsers.add_parser(
        "predict", help="score further files with a saved job"
    )
    predict_parser.add_argument("job", help="the --output folder of an earlier job")
    predict_parser.add_argument("input", help=_INPUT_HELP)
    predict_parser.add_argument(
        "output", help="a new folder for the table of predictions"
    )
    predict_parser.set_defaults(command=_run_predict_command)

    query_parser = subparsers.add_parser(
        "query", help="run a ready-made query on a data folder"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those that 'list' shows"
    )
    query_parser.add_argument("data_dir", help="the folder that holds the tables")
    query_parser.add_argument(
        "--output",
        help="where the query keeps the tables, models or checkpoints that it writes",
    )
    query_parser.add_argument(
        "--result",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    query_parser.set_defaults(command=_run_query_command)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_run_list_command
    )
    return parser


def _load_job_config(preset_or_path: str) -> JobConfig | dict[str, Any]:
    """Load a preset or JSON job config. Return the raw dict if the fields must still be read from the input header."""
    if preset_or_path in PRESETS:
        return PRESETS[preset_or_path]
    try:
        raw_config = json.loads(Path(preset_or_path).read_text(encoding="utf-8"))
        return JobConfig.from_dict(raw_config) if "fields" in raw_config else raw_config
    except (OSError, TypeError, ValueError) as error:
        raise ArgumentTypeError(
            f"neither a preset nor a usable job description: {error}"
        ) from error


def _resolve_config_from_header(
    spark: SparkSession, config: JobConfig | dict[str, Any], path: str
) -> JobConfig:
    if isinstance(config, JobConfig):
        return config
    try:
        return JobConfig.from_dict(with_fields_from_header(spark, config, path))
    except (TypeError, ValueError) as error:
        sys.exit(
            f"leafline: the job description does not suit the header in {path}: {error}"
        )


def _run_job_command(arguments: Namespace) -> None:
    spark = _get_spark_session()
    if arguments.output and storage.glob(spark, f"{arguments.output}/*"):
        sys.exit(
            f"leafline: {arguments.output} is not empty, and results are never overwritten"
        )
    config = _resolve_config_from_header(spark, arguments.config, arguments.input)
    if arguments.seed is not None:
        config = replace(config, seed=arguments.seed)
    try:
        result = run_job(spark, arguments.input, config)
    except RejectedLinesError as error:
        sys.exit(f"leafline: {error}")
    print(result.report())
    if arguments.output:
        result.save(arguments.output)


def _run_predict_command(arguments: Namespace) -> None:
    scored_df = storage.write_table(
        predict(_get_spark_session(), arguments.job, arguments.input), arguments.output
    )
    n_lines, n_predicted = scored_df.selectExpr("count(*)", "count(prediction)").first()
    print(f"{n_predicted} of {n_lines} lines have a prediction in {arguments.output}")


def _run_query_command(arguments: Namespace) -> None:
    if arguments.output and not takes_output_dir(arguments.name):
        sys.exit(
            f"leafline: {arguments.name} writes nothing of its own; use --result to keep its rows"
        )
    # Enable INFO because queries log their reports and chosen output directories.
    logging.getLogger("leafline").setLevel(logging.INFO)
    options = {"output_dir": arguments.output} if arguments.output else {}
    result_df = QUERIES[arguments.name](
        _get_spark_session(), arguments.data_dir, **options
    )
    if arguments.result:
        result_df.write.parquet(arguments.result)
    else:
        result_df.show(truncate=False)


def _run_list_command(_: Namespace) -> None:
    width = max(map(len, QUERIES))
    for name in QUERIES:
        print(f"{name:{width}}  {get_query_description(name)}")


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("leafline").getOrCreate()
