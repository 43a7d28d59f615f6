"""Tests for landing, reading and cleaning extracts. The corrupted values are synthetic."""

import gzip
import json
import random
from collections import Counter
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from rooftally.jobs.clean import (
    CleaningReport,
    archive_extract,
    clean_to_stage,
    clean_with_quarantine,
)
from rooftally.operators.cleaning import (
    CLEANING_MODES,
    MissingColumnsError,
    clean_typed,
)
from rooftally.operators.lines import parse_lines
from rooftally.plans.extracts import scan_extract_inferred
from rooftally.plans.sql import load_duckdb_sql
from rooftally.schema import CORE_COLUMNS, WAREHOUSE_TYPES
from rooftally.sources.extracts import land_extract, read_extract, read_lines
from rooftally.sources.tables import read_table
from tests.made_up import EXTRACT_TYPES, make_extract_row
from tests.support import assert_matches_sql, run_sql

ROWS = [
    make_extract_row(table_id=1, city="Oakby, Town of", period_end="2024-02-29"),
    make_extract_row(table_id=2, city=","),
    make_extract_row(table_id=3, period_begin="2012-13-45"),
    make_extract_row(table_id=4, median_sale_price=None),
    make_extract_row(table_id=5, state=""),
    make_extract_row(table_id=6, median_ppsf="NaN"),
    make_extract_row(table_id=7, homes_sold="NaN"),
    make_extract_row(table_id=8, homes_sold="n/a"),
]


def write_gzip(path, columns, rows, line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        "\t".join(columns),
        *(
            "\t".join(str(row[name.strip('"').lower()]) for name in columns)
            for row in rows
        ),
    ]
    path.write_bytes(gzip.compress("".join(line + line_end for line in lines).encode()))


@pytest.mark.parametrize(
    ("reading", "survivors"),
    [("text", [1, 2, 3, 6, 7, 8]), ("inferred", [1, 2, 3, 7, 8]), ("typed", [1, 2, 3])],
)
def test_cleaning_mode_determines_staged_rows(
    spark, frame, tmp_path, reading, survivors
):
    raw_dir = str(tmp_path / "raw")
    staged_dir = tmp_path / "staged"
    land_extract(frame(ROWS, EXTRACT_TYPES), raw_dir)
    for _ in ("first run", "rerun"):
        assert clean_to_stage(
            spark, raw_dir, str(staged_dir), reading
        ) == CleaningReport(8, 58, len(survivors), 28)

    rows = spark.read.parquet(str(staged_dir)).orderBy("table_id").collect()
    assert [int(row.table_id) for row in rows] == survivors
    assert (staged_dir / "_SUCCESS").exists()
    assert list(json.loads((staged_dir / "_report.json").read_text()).values()) == [
        8,
        58,
        len(survivors),
        28,
        0,
    ]
    assert [row.city for row in rows[:2]] == ["Oakby Town of", ""]
    assert rows[0].parent_metro_region_metro_code == "00710"
    assert (rows[0].period_end, *rows[0][-4:]) == (
        date(2024, 2, 29),
        2023,
        2024,
        "June",
        "February",
    )
    assert (rows[2].period_begin, *rows[2][-4:]) == (None, None, 2023, None, "June")


@pytest.mark.parametrize("reading", CLEANING_MODES)
def test_header_only_file_produces_empty_stage(spark, tmp_path, reading):
    write_gzip(tmp_path / "raw.tsv.gz", CORE_COLUMNS, [])
    report = clean_to_stage(
        spark, str(tmp_path / "raw.tsv.gz"), str(tmp_path / "staged"), reading
    )
    assert report == CleaningReport(0, 24, 0, 28)
    assert spark.read.parquet(str(tmp_path / "staged")).columns == list(WAREHOUSE_TYPES)


@pytest.mark.parametrize("reading", CLEANING_MODES)
def test_unclosed_quote_does_not_corrupt_other_lines(spark, tmp_path, reading):
    rows = [make_extract_row(table_id=i, remark="fine") for i in range(1000)]
    rows[10]["city"], rows[20]["remark"] = '"Oakby', "one field\ttoo many"
    raw_path = tmp_path / "raw.tsv.gz"
    write_gzip(raw_path, [*CORE_COLUMNS, "remark"], rows)
    assert clean_to_stage(
        spark, str(raw_path), str(tmp_path / "staged"), reading
    ) == CleaningReport(1000, 25, 999, 28, 2)

    archived_df = archive_extract(spark, str(raw_path), str(tmp_path / "archive"))
    raw_bytes = gzip.decompress(raw_path.read_bytes())
    malformed_lines = sorted(
        row.ragged_line for row in archived_df.collect() if row.ragged_line
    )
    assert (
        archived_df.count() == 1000
        and malformed_lines == raw_bytes.decode().splitlines()[11:22:10]
    )


def test_multi_line_option_allows_newlines_in_quoted_values(spark, tmp_path):
    write_gzip(
        tmp_path / "raw.tsv.gz", CORE_COLUMNS, [make_extract_row(city='"Oak\nby"')]
    )
    (row,) = read_extract(spark, str(tmp_path), multi_line=True).collect()
    assert (row.city, row.ragged_line) == ("Oak\nby", None)
    assert (
        read_extract(spark, str(tmp_path)).filter("ragged_line IS NOT NULL").count()
        == 2
    )


def test_columns_resolve_by_name_ignoring_case_and_order(spark, frame, tmp_path):
    write_gzip(
        tmp_path / "raw.tsv000.gz",
        [f'"{name.upper()}"' for name in reversed(CORE_COLUMNS)],
        ROWS[:1],
        "\r\n",
    )
    cleaned_df = clean_typed(read_extract(spark, str(tmp_path / "raw.tsv000.gz")))
    assert cleaned_df.collect() == clean_typed(frame(ROWS[:1], EXTRACT_TYPES)).collect()


def test_error_lists_all_missing_columns(frame):
    with pytest.raises(MissingColumnsError, match="city, inventory"):
        clean_typed(frame(ROWS, EXTRACT_TYPES).drop("city", "inventory"))


def test_mismatched_headers_fail_csv_read_but_parse_as_lines(spark, tmp_path):
    write_gzip(tmp_path / "a.tsv.gz", CORE_COLUMNS, ROWS[:2])
    write_gzip(tmp_path / "b.tsv.gz", CORE_COLUMNS[::-1], ROWS[2:3])
    with pytest.raises(Py4JJavaError, match="CSV header does not conform"):
        read_extract(spark, str(tmp_path)).collect()
    parsed_rows = parse_lines(read_lines(spark, str(tmp_path))).collect()
    actual = sorted(
        (row.file_name[-8], row.line_no, row.table_id) for row in parsed_rows
    )
    assert actual == [("a", 2, "1"), ("a", 3, "2"), ("b", 2, "3")]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "large.tsv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 5001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines = read_lines(session, str(tmp_path)).collect()
    assert sorted((row.line_no, int(row.line_text)) for row in lines) == [
        (line_no, line_no) for line_no in range(1, 5001)
    ]


def test_extract_round_trip_is_lossless(spark, tmp_path):
    rng = random.Random(1)
    chars = [
        "a",
        " ",
        '"',
        "\\",
        "\t",
        "\n",
        "\r",
        ",",
        "#",
        "\x00",
        "\ufeff",
        "\u2028",
        "\U0001f3e0",
    ]
    rows = [
        tuple(
            "".join(rng.choices(chars, k=rng.randint(0, 5))) or None for _ in range(3)
        )
        for _ in range(5000)
    ]
    rows += [("a", "b", "c"), (None, None, None), ("x" * 100_000, None, None)]
    land_extract(
        spark.createDataFrame(rows, "a string, b string, c string"), str(tmp_path)
    )
    assert Counter(map(tuple, read_extract(spark, str(tmp_path)).collect())) == Counter(
        rows
    )


def test_scan_with_inferred_schema_preserves_values(spark, tables):
    scanned_df = scan_extract_inferred(spark, tables)
    inferred_columns = run_sql(
        load_duckdb_sql("infer_extract_types"), tables
    ).to_pylist()
    expected_types = {
        column["column_name"]: column["inferred_type"] for column in inferred_columns
    }
    assert {
        name: dtype.removesuffix("_ntz") for name, dtype in scanned_df.dtypes
    } == expected_types
    casts = ", ".join(
        f"nullif({name}::string, '')::{dtype} AS {name}"
        for name, dtype in expected_types.items()
    )
    assert_matches_sql(scanned_df, f"SELECT {casts} FROM market_extract", tables)


def test_every_row_is_staged_or_quarantined(spark, awkward_tables, tmp_path):
    extract_df = read_table(spark, awkward_tables, "market_extract", all_columns=True)
    for _ in ("first run", "rerun"):
        rejected_df = clean_with_quarantine(
            extract_df, str(tmp_path / "staged"), str(tmp_path / "quarantine")
        )
    assert rejected_df.columns == [
        *extract_df.columns,
        "missing_columns",
        "malformed_columns",
    ]
    assert rejected_df.filter(
        "missing_columns = '' AND malformed_columns = ''"
    ).isEmpty()
    assert (
        rejected_df.count() + spark.read.parquet(str(tmp_path / "staged")).count()
        == extract_df.count()
    )
