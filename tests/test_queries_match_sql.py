"""Tests that every query expressible in SQL returns the same rows as its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from typing import NamedTuple

import pytest

from rooftally.plans import named_queries, sql
from tests.support import LARGE_DATA_SETTINGS, assert_matches_sql

QUERIES = named_queries()
QUERIES_WITH_SQL = sorted(
    file.name.removesuffix(".sql")
    for file in resources.files(sql).iterdir()
    if file.name.endswith(".sql")
)

# Queries whose plan changes when keys are skewed or a join input is too large to broadcast.
ADAPTIVE_QUERIES = [
    "city_premium_over_metro",
    "comparable_markets",
    "link_region_identities",
    "list_stage_files",
    "load_folders_all_or_nothing",
    "load_stage_by_position",
    "metro_price_percentiles",
    "monthly_rerun_append",
    "repeated_observation_report",
    "revision_history",
    "revision_size_by_age",
    "scan_extract_files",
    "stream_revision_alerts",
]


class Case(NamedTuple):
    """A query, the dataset to run it on, and whether to use the small-data or large-data query plans."""

    query: str
    tables: str
    plans: str = "small"


CASES = [
    Case(query, dataset)
    for dataset in ("given", "awkward", "empty")
    for query in QUERIES_WITH_SQL
]
CASES += [Case(query, "awkward", "huge") for query in ADAPTIVE_QUERIES]


@pytest.fixture(scope="module")
def folders(given_tables, awkward_tables, empty_tables):
    return {"given": given_tables, "awkward": awkward_tables, "empty": empty_tables}


@pytest.fixture(scope="module")
def runs(spark, folders, request):
    """Run the selected cases concurrently, since a query on small tables uses only one core."""
    sessions = {"small": spark, "huge": spark.newSession()}
    for name, value in LARGE_DATA_SETTINGS.items():
        sessions["huge"].conf.set(name, value)

    def run_case(case):
        return QUERIES[case.query](sessions[case.plans], folders[case.tables]).toArrow()

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {case: pool.submit(run_case, case) for case in selected_cases}


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql(runs, folders, case):
    assert_matches_sql(
        runs[case].result(), sql.load_duckdb_sql(case.query), folders[case.tables]
    )
