"""Tests for jobs on synthetic files with a custom schema, run from Python and the CLI."""

import json
from dataclasses import replace

import pytest

from leafline.cli import main
from leafline.plans.catalog import QUERIES
from tests.support import records

APARTMENTS_CONFIG = {
    "fields": {
        "no": "bigint",
        "part of town": "string",
        "size.m2": "double",
        "rent": "double",
    },
    "delimiter": ";",
    "label": "rent",
    "features": ["part of town", "size.m2"],
    "keep": ["no"],
    "tree": {"impurity": "variance", "max_depth": 2},
    "metric": "mae",
}
RENTS = {
    ('"old; town"', 30): 900,
    ('"old; town"', 80): 2_000,
    ("harbour", 30): 500,
    ("harbour", 80): 1_200,
}


@pytest.fixture
def flats(tmp_path):
    valid_lines = [
        f"{row_id};{district};{size};{rent}"
        for row_id, ((district, size), rent) in enumerate([*RENTS.items()] * 25)
    ]
    invalid_lines = [
        "100;harbour;?;500",
        "101;;30;500",
        "102;harbour;30;",
        '103;"harbour;30;500',
        "104;harbour",
        "",
    ]
    path = tmp_path / "flats.csv"
    path.write_text(
        "\n".join([";".join(APARTMENTS_CONFIG["fields"]), *valid_lines, *invalid_lines])
        + "\n"
    )
    return str(path)


def test_cli_fits_saves_and_predicts(spark, flats, tmp_path, capsys):
    (tmp_path / "job.json").write_text(json.dumps(APARTMENTS_CONFIG))
    job_args = [
        "job",
        str(tmp_path / "job.json"),
        flats,
        "--output",
        str(tmp_path / "saved"),
    ]
    main(job_args)
    assert "test mae: 0.0" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="never overwritten"):
        main(job_args)

    (tmp_path / "new.csv").write_text(
        "size.m2;part of town;no\n85;harbour;1\n?;harbour;2\n3\n"
    )
    main(
        [
            "predict",
            str(tmp_path / "saved"),
            str(tmp_path / "new.csv"),
            str(tmp_path / "predicted"),
        ]
    )
    predictions_df = (
        spark.read.parquet(str(tmp_path / "predicted"))
        .orderBy("line_no")
        .select("no", "prediction", "reason")
    )
    assert predictions_df.collect() == [
        (1, 1_200.0, None),
        (2, None, None),
        (None, None, "field_count"),
    ]


def test_cli_lists_and_runs_queries(spark, tiny_dir, tmp_path, capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    main(["query", "demand_rmse", tiny_dir, "--result", str(tmp_path / "errors")])
    assert spark.read.parquet(str(tmp_path / "errors")).count() == 2
    with pytest.raises(SystemExit, match="writes nothing"):
        main(["query", "demand_rmse", tiny_dir, "--output", str(tmp_path)])
