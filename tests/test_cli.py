"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from rooftally import cli
from rooftally.plans import named_queries
from rooftally.sources.extracts import land_extract
from rooftally.sources.warehouse import WarehouseTable
from tests.made_up import EXTRACT_TYPES, make_extract_row, write_parquet


def test_commands_process_extract_end_to_end(spark, frame, tmp_path, capsys):
    raw_dir, staged_dir, side_output_dir, table_dir = (
        str(tmp_path / name) for name in ("delivered", "cleaned", "aside", "table")
    )
    rows = [
        make_extract_row(table_id=1),
        make_extract_row(table_id=2),
        make_extract_row(inventory=None),
    ]
    land_extract(frame(rows, EXTRACT_TYPES), raw_dir)
    # Each step is (command, expected stdout substring, expected table row count afterwards).
    steps = [
        (["archive", raw_dir, side_output_dir], "", 0),
        (["quarantine", raw_dir, staged_dir, side_output_dir], "inventory", 0),
        (["clean", raw_dir, staged_dir], "staged_rows=2", 0),
        (["list", staged_dir], ".parquet", 0),
        (["validate", staged_dir], "type_differs", 0),
        (["load", staged_dir, table_dir], "loaded", 2),
        (["reload", staged_dir, table_dir], "", 2),
        (["undo", table_dir, ".*/part-.*"], "2 rows taken back", 0),
        (["load", staged_dir, table_dir, "--pattern", ".*/none"], "", 0),
        (["create", table_dir], "", 0),
        (["catch-up", staged_dir, table_dir, r"(?i).*\.PARQUET"], "loaded", 2),
        (
            ["sql", table_dir, "homes", "SELECT max(city) || count(*) FROM homes"],
            "Oakby2",
            2,
        ),
        (["compact", table_dir], "/v1", 2),
        (["watch", staged_dir, table_dir, str(tmp_path / "checkpoint")], "", 2),
        (
            ["monthly", raw_dir, str(tmp_path), table_dir, "june"],
            "raw_rows=3, staged_rows=2, loaded_rows=2",
            4,
        ),
        (["history", table_dir], "loaded", 4),
        (["describe", table_dir], "timestamp_ntz", 4),
        (["dashboard", table_dir, "--year", "2023"], "Oakby, NL", 4),
        (["backfill", raw_dir, table_dir], "", 2),
        (["widen", raw_dir, table_dir, "extra_1:string"], "", 2),
        (["describe", table_dir], "extra_1", 2),
    ]
    assert {command[0] for command, _, _ in steps} == set(cli.COMMANDS)
    for command, expected_output, expected_count in steps:
        cli.main(command)
        assert expected_output in capsys.readouterr().out, command
        assert (
            WarehouseTable(spark, table_dir).read().count() == expected_count
        ), command


def test_validate_saves_all_errors_and_exits_nonzero(spark, tmp_path):
    write_parquet(
        tmp_path / "stage/bad.parquet",
        [{"homes_sold": "n/a"}] * 30,
        {"homes_sold": "string"},
    )
    with pytest.raises(SystemExit, match="1"):
        cli.main(
            ["validate", str(tmp_path / "stage"), "--save", str(tmp_path / "report")]
        )
    assert spark.read.parquet(str(tmp_path / "report/errors")).count() == 30
    assert (
        spark.read.parquet(str(tmp_path / "report/verdicts")).first().verdict
        == "errors"
    )


def test_query_accepts_options_and_saves_result(spark, given_tables, tmp_path):
    result_dir = str(tmp_path / "saved")
    cli.main(
        [
            "query",
            "dashboard_kpi_cube",
            given_tables,
            "--out-dir",
            str(tmp_path),
            "--save",
            result_dir,
        ]
    )
    assert (
        spark.read.parquet(result_dir).count()
        == spark.read.parquet(str(tmp_path / "kpi_cube")).count()
        > 0
    )


def test_help_and_readme_list_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for text in (capsys.readouterr().out, readme):
        assert set(named_queries()) <= set(re.findall(r"\w+", text))
