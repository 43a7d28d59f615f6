"""Test each audit and report against hand-computed results on small inputs with ties, gaps and nulls.

The malformed values are synthetic.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from math import inf, nan
from typing import NamedTuple

import pyarrow as pa
import pytest

from rooftally.plans import named_queries
from rooftally.schema import CORE_COLUMNS, WAREHOUSE_TYPES
from tests.made_up import (
    ARROW_TYPES,
    PUBLISHED_AT,
    make_extract_row,
    make_fact,
    months_from,
    write_tables,
)
from tests.support import assert_same_rows

MONTHS = months_from(date(2023, 1, 1), 14)
JAN, FEB, MAR, APR, MAY, JUN = MONTHS[:6]
LATER = datetime(2024, 8, 1)
LATEST = datetime(2024, 9, 1)
SERIES_SCHEMA = "table_id bigint, property_type_id int"
STAGE_PREFIX = "transformed-data/"


class Case(NamedTuple):
    """Input tables and the expected ``rows`` after filtering the result by ``where`` and selecting ``columns``."""

    tables: dict[str, list[dict]]
    columns: str
    rows: list[tuple]
    where: str = "true"


def make_sale(price=100.0, sold=1.0, month=JUN, **overrides):
    return make_fact(
        median_sale_price=price, homes_sold=sold, period_begin=month, **overrides
    )


def make_monthly_facts(column, values, **overrides):
    """Build one fact row per month starting in January, skipping months whose value is None."""
    pairs = zip(MONTHS, values, strict=False)
    return [
        make_fact(period_begin=month, **{column: value}, **overrides)
        for month, value in pairs
        if value is not None
    ]


def facts(*rows, updates=()):
    return {"market_facts": list(rows), "market_updates": list(updates)}


def make_extract(*row_overrides):
    return {
        "market_extract": [make_extract_row(**overrides) for overrides in row_overrides]
    }


def staged(name, columns=None):
    file_columns = columns and [
        {"col_name": column, "col_type": dtype.removesuffix("_ntz")}
        for column, dtype in columns
    ]
    return {
        "object_key": STAGE_PREFIX + name,
        "size_bytes": 5,
        "modified_at": PUBLISHED_AT,
        "file_columns": file_columns,
    }


def records(name, count):
    return [
        {"object_key": STAGE_PREFIX + name, "row_no": i + 1, "payload": "{"}
        for i in range(count)
    ]


def make_notification(
    notice_id, name, event_name, event_time=PUBLISHED_AT, received=LATER
):
    key = f"{STAGE_PREFIX}{name}.parquet"
    return dict(
        notice_id=notice_id,
        object_key=key,
        event_name=event_name,
        event_time=event_time,
        received_at=received,
    )


# January includes a stale row, a tie and a NaN; its price resolves to 100.
JANUARY_SALES = [
    make_sale(999.0, 9.0, JAN, last_updated=None),
    make_sale(90.0, 9.0, JAN),
    make_sale(100.0, 1.0, date(2023, 1, 15)),
]
JANUARY_SALES += [make_sale(nan, 9.0, JAN, last_updated=LATER)]

# One observation's price is 100, then 120 for two releases, then 100 again. A second observation arrives late.
REVISED_TABLES = facts(
    make_sale(100.0, 2.0),
    updates=[
        make_sale(100.0, 4.0, last_updated=datetime(2024, 10, 1)),
        make_sale(120.0, 3.0, last_updated=LATER),
        make_sale(110.0, 1.0, last_updated=LATER),
        make_sale(120.0, 3.0, last_updated=LATEST),
        make_sale(50.0, nan, table_id=2, last_updated=LATER),
        make_sale(last_updated=None),
    ],
)

CASES = {
    "above_list_spells": Case(
        facts(
            *make_monthly_facts("avg_sale_to_list", [1.1, 1.2, 1.0, 1.3, None, 1.01]),
            make_fact(avg_sale_to_list=0.5),
        ),
        f"{SERIES_SCHEMA}, first_month date, last_month date, spell_months int, peak_ratio double, ongoing boolean",
        [
            (1, 22, JAN, FEB, 2, 1.2, False),
            (1, 22, APR, APR, 1, 1.3, False),
            (1, 22, JUN, JUN, 1, 1.01, True),
        ],
    ),
    "chained_price_index": Case(
        facts(
            *JANUARY_SALES,
            make_sale(200.0, month=FEB),
            *make_monthly_facts("median_sale_price", [10, 80, None, 5], table_id=2),
        ),
        "metro_code string, month date, matched_series bigint, link double, price_index double",
        [
            ("00710", JAN, 0, 1.0, 100.0),
            ("00710", FEB, 2, 4.0, 400.0),
            ("00710", APR, 0, 1.0, 400.0),
        ],
    ),
    "check_extract_files": Case(
        {
            "extract_lines": [
                {"file_name": "f", "line_no": line_no, "line_text": text}
                for line_no, text in enumerate(
                    [
                        "\t".join([*CORE_COLUMNS[2:], '"CITY"']),
                        "",
                        "\t" * 22,
                        '"a\tb"' + "\t" * 21,
                        "\t" * 23,
                    ],
                    5,
                )
            ]
        },
        "file_name string, header_fields int, missing_columns string, repeated_columns string, data_lines bigint, "
        "empty_lines bigint, short_lines bigint, long_lines bigint, usable boolean",
        [("f", 23, "period_begin,period_end", "city", 3, 1, 1, 1, False)],
    ),
    "city_comma_changes": Case(
        make_extract(
            {"city": "A,b"},
            {"city": "Ab", "table_id": 2},
            {"city": "ab"},
            {"city": ",", "state_code": None},
        ),
        "state_code string, clean_city string, row_count bigint, changed_rows bigint, spellings bigint, "
        "region_ids bigint",
        [("NL", "Ab", 2, 1, 2, 2), (None, "", 1, 1, 1, 1)],
    ),
    "city_premium_over_metro": Case(
        facts(
            make_sale(100.0, 2.0),
            make_sale(50.0, 9.0),
            make_sale(300.0, table_id=2),
            make_sale(300.0, table_id=3),
            make_sale(1.0, 0.0),
        ),
        "table_id bigint, price double, metro_price double, premium double, price_rank bigint, peers bigint",
        [
            (1, 100.0, 100.0, 1.0, 3, 3),
            (2, 300.0, 100.0, 3.0, 1, 3),
            (3, 300.0, 100.0, 3.0, 1, 3),
        ],
    ),
    "dashboard_kpi_cube": Case(
        facts(
            make_sale(100.0, 1.0),
            make_sale(200.0, 3.0, median_dom=nan),
            make_sale(0.0, 5.0, state_code=None, table_id=None),
        ),
        "rolled_up int, state_code string, year int, row_count bigint, regions bigint, homes_sold double, "
        "weighted_price double, mean_dom double, mean_sale_to_list double",
        [
            (3, "NL", None, 2, 1, 4.0, 175.0, 25.5, 0.98),
            (3, None, None, 1, 0, 5.0, None, 25.5, 0.98),
            (7, None, None, 3, 1, 9.0, 175.0, 25.5, 0.98),
        ],
        "rolled_up IN (3, 7)",
    ),
    "extract_change_set": Case(
        facts(make_fact(inventory=nan), make_fact(table_id=2), make_fact(table_id=3))
        | make_extract(
            {"inventory": "n/a"},
            {"table_id": 2},
            {"table_id": 2, "homes_sold": " 5 "},
            {"table_id": 4},
        ),
        "table_id bigint, change string, old_price double, old_homes_sold double, new_homes_sold double",
        [
            (2, "changed", 250e3, 4.0, 5.0),
            (3, "withdrawn", 250e3, 4.0, None),
            (4, "new", None, None, 4.0),
        ],
    ),
    "extract_size_report": Case(
        make_extract(
            {"period_end": "x"},
            {"city": ""},
            {"inventory": "NaN"},
            {"homes_sold": "NaN"},
            {"homes_sold": "-"},
        ),
        "reading string, row_count bigint, column_count int, dropped_rows bigint",
        [
            ("raw", 5, 58, 0),
            ("text", 4, 28, 1),
            ("inferred", 3, 28, 2),
            ("typed", 1, 28, 4),
        ],
    ),
    "fill_series_gaps": Case(
        facts(
            *JANUARY_SALES,
            make_sale(0.0, month=FEB),
            make_sale(130.0, month=APR),
            make_sale(7.0, month=MAR, table_id=2),
        ),
        f"{SERIES_SCHEMA}, month date, price double, months_stale int, gap_length int",
        [
            (1, 22, JAN, 100.0, 0, 0),
            (1, 22, FEB, 100.0, 1, 2),
            (1, 22, MAR, 100.0, 2, 2),
            (1, 22, APR, 130.0, 0, 0),
        ]
        + [(2, 22, MAR, 7.0, 0, 0)],
    ),
    "infer_extract_types": Case(
        make_extract(
            {
                "extra_1": "1",
                "extra_2": "1",
                "extra_3": "2024-02-29",
                "extra_4": "2023-02-29",
                "extra_5": "",
            },
            {
                "extra_1": "2147483648",
                "extra_2": "NaN",
                "extra_3": "2024-02-29 10:00:00",
                "extra_4": "1",
            },
        ),
        "column_name string, inferred_type string, integer_values bigint, decimal_values bigint, date_values bigint, "
        "timestamp_values bigint, other_values bigint",
        [
            ("extra_1", "bigint", 2, 0, 0, 0, 0),
            ("extra_2", "double", 1, 1, 0, 0, 0),
            ("extra_3", "timestamp", 0, 0, 1, 1, 0),
            ("extra_4", "string", 1, 0, 0, 0, 1),
            ("extra_5", "string", 0, 0, 0, 0, 0),
        ],
        "column_name RLIKE 'extra_[1-5]$'",
    ),
    "latest_market_snapshot": Case(
        facts(
            *JANUARY_SALES[:3],
            make_sale(nan, month=APR, table_id=2),
            make_sale(inf, month=APR, table_id=2),
            make_sale(table_id=None),
        ),
        "table_id bigint, period_begin date, median_sale_price double, months_behind int",
        [(1, date(2023, 1, 15), 100.0, 3), (2, APR, nan, 0)],
    ),
    "link_region_identities": Case(
        facts(
            *(
                make_fact(table_id=table_id, city=city)
                for table_id, city in [(1, "Oak,by"), (2, " OAKBY"), (4, ","), (5, ",")]
            ),
            updates=[
                make_fact(table_id=table_id, city=city)
                for table_id, city in [(2, "Élan"), (3, "ÉLAN"), (6, "élan")]
            ],
        ),
        "table_id bigint, region_key bigint, linked_ids bigint",
        [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)],
    ),
    "list_stage_files": Case(
        {
            "stage_objects": [
                staged("a/_SUCCESS"),
                staged("a/x.parquet"),
                staged("a/b/y.PARQUET"),
            ],
            "stage_records": records("a/x.parquet", 2),
        },
        "folder string, file_name string, matches_pattern boolean, folder_complete boolean, row_count bigint",
        [
            (f"{STAGE_PREFIX}a", "_SUCCESS", False, True, 0),
            (f"{STAGE_PREFIX}a", "x.parquet", True, True, 2),
            (f"{STAGE_PREFIX}a/b", "y.PARQUET", False, False, 0),
        ],
    ),
    "live_dashboard": Case(
        facts(),
        "tile string, label string, row_count bigint, homes_sold double",
        [("total", None, 0, None)],
    ),
    "measure_correlations": Case(
        facts(
            make_sale(1.0, 1.0),
            make_sale(2.0, 3.0),
            make_sale(3.0, 2.0, inventory=None),
            make_sale(4.0, nan),
        ),
        "measure_b string, pair_rows bigint, correlation double",
        [("homes_sold", 3, 0.5), ("inventory", 3, None)],
        "measure_a = 'median_sale_price' AND measure_b IN ('homes_sold', 'inventory')",
    ),
    "metro_price_percentiles": Case(
        facts(
            *make_monthly_facts("median_ppsf", [40, 10, 20, 0, nan]),
            make_fact(period_begin=MONTHS[12], median_ppsf=7),
        ),
        "metro_code string, year int, row_count bigint, p10 double, p25 double, p50 double, p75 double, p90 double",
        [
            ("00710", 2023, 3, 12.0, 15.0, 20.0, 30.0, 36.0),
            ("00710", 2024, 1, 7.0, 7.0, 7.0, 7.0, 7.0),
        ],
    ),
    "null_drop_bias": Case(
        make_extract(
            {},
            {"inventory": "NaN", "median_sale_price": "1E2"},
            {"state_code": "", "homes_sold": "n/a"},
        ),
        "state_code string, raw_rows bigint, dropped_rows bigint, dropped_share double, homes_sold_lost double, "
        "kept_price double, dropped_price double",
        [("NL", 2, 1, 0.5, 4.0, 250e3, 100.0), (None, 1, 1, 1.0, 0.0, None, 250e3)],
    ),
    "null_drop_causes": Case(
        make_extract(
            {"city": ""},
            {"city": None, "state": None, "inventory": "NaN"},
            {"city": "NaN"},
            {"homes_sold": " "},
        ),
        "column_name string, missing_rows bigint, sole_cause_rows bigint, missing_share double, usual_companion string",
        [
            ("city", 2, 1, 0.5, "state"),
            ("inventory", 1, 0, 0.25, "city"),
            ("homes_sold", 0, 0, 0.0, None),
        ],
        "column_name IN ('city', 'inventory', 'homes_sold')",
    ),
    "period_date_audit": Case(
        make_extract(
            *(
                {"period_end": end}
                for end in (
                    "",
                    "2023-05-31",
                    "2023-06-29",
                    "2023-06-30 00:00:00",
                    "2023-06-30",
                )
            ),
            {"period_begin": "2023-02-29"},
        ),
        "finding string, year int, month_name string, row_count bigint",
        [
            (finding, 2023, "June", 1)
            for finding in ("missing", "reversed", "not_a_month", "has_time", "ok")
        ]
        + [("unreadable", None, None, 1)],
    ),
    "price_band_histogram": Case(
        facts(
            make_sale(49_999.5, 2.0),
            make_sale(50e3, 3.0),
            make_sale(2e6, 1.0),
            make_sale(9e6, 4.0),
            make_sale(inf),
            make_sale(-1.0),
        ),
        "year int, band_from bigint, row_count bigint, homes_sold double, cumulative_share double",
        [
            (2023, 0, 1, 2.0, 0.2),
            (2023, 50_000, 1, 3.0, 0.5),
            (2023, 2_000_000, 2, 5.0, 1.0),
        ],
    ),
    "price_change_month_year": Case(
        facts(
            *JANUARY_SALES,
            make_sale(150.0, month=FEB),
            make_sale(75.0, month=APR),
            make_sale(80.0, month=MONTHS[12]),
        ),
        "month date, price double, month_ratio double, year_ratio double",
        [
            (JAN, 100.0, None, None),
            (FEB, 150.0, 1.5, None),
            (APR, 75.0, None, None),
            (MONTHS[12], 80.0, None, 0.8),
        ],
    ),
    "price_drawdown": Case(
        facts(
            *make_monthly_facts("median_sale_price", [100, 100, 50, None, 50, 100]),
            *make_monthly_facts("median_sale_price", [1, 1, 2], table_id=2),
        ),
        f"{SERIES_SCHEMA}, peak_month date, peak_price double, trough_month date, trough_ratio double, recovery_month date",
        [(1, 22, FEB, 100.0, MAR, 0.5, JUN), (2, 22, None, None, None, 1.0, None)],
    ),
    "price_outliers": Case(
        facts(
            *make_monthly_facts("median_sale_price", [30, 106, *[99] * 5, *[101] * 5]),
            *make_monthly_facts(
                "median_sale_price", [30, *[99] * 5, *[101] * 5], table_id=2
            ),
            *make_monthly_facts("median_sale_price", [30, *[100] * 11], table_id=3),
        ),
        f"{SERIES_SCHEMA}, month date, price double, series_median double, series_mad double, score double",
        [(1, 22, JAN, 30.0, 100.0, 1.0, -70.0)],
    ),
    "property_type_mix": Case(
        facts(
            make_sale(sold=2.0),
            make_sale(month=MONTHS[12]),
            make_sale(sold=3.0, month=MONTHS[13], property_type="Barn"),
        ),
        "year int, property_type string, homes_sold double, sales_share double, previous_share double",
        [
            (2023, "Flat", 2.0, 1.0, None),
            (2024, "Flat", 1.0, 0.25, 1.0),
            (2024, "Barn", 3.0, 0.75, 0.0),
        ],
    ),
    "reconcile_stage_notices": Case(
        {
            "stage_objects": [staged(f"{name}.parquet") for name in "abc"],
            "stage_records": records("a.parquet", 1) + records("b.parquet", 2),
            "stage_notices": [
                make_notification(1, "a", "Put", received=LATEST),
                make_notification(1, "a", "Put"),
                make_notification(2, "b", "put"),
            ]
            + [make_notification(3, "d", "Put"), make_notification(4, "d", "Delete")]
            + [
                make_notification(5, "e", "Delete"),
                make_notification(6, "e", "Copy", LATER),
            ],
        },
        "status string, put_events bigint, first_heard timestamp_ntz, rows_missed bigint",
        [
            ("announced", 1, LATER, 0),
            ("other_event", 0, None, 2),
            ("unannounced", 0, None, 0),
        ]
        + [("deleted", 1, LATER, 0), ("vanished", 0, None, 0)],
    ),
    "repeated_observation_report": Case(
        facts(
            *(make_sale(nan, table_id=table_id) for table_id in range(1, 6)),
            updates=[
                make_sale(nan, table_id=1, city="Other"),
                make_sale(nan, table_id=2, last_updated=LATER),
                make_sale(None, table_id=3, last_updated=LATER),
                make_sale(1.0, table_id=4),
            ],
        ),
        "table_id bigint, row_count bigint, publications bigint, value_sets bigint, kind string",
        [
            (1, 2, 1, 1, "copy"),
            (2, 2, 2, 1, "resent"),
            (3, 2, 2, 2, "revised"),
            (4, 2, 1, 2, "conflict"),
        ],
    ),
    "revision_history": Case(
        REVISED_TABLES,
        "table_id bigint, version int, median_sale_price double, homes_sold double, valid_from timestamp_ntz, "
        "valid_to timestamp_ntz, is_current boolean",
        [
            (1, 1, 100.0, 2.0, PUBLISHED_AT, LATER, False),
            (1, 2, 120.0, 3.0, LATER, datetime(2024, 10, 1), False),
            (1, 3, 100.0, 4.0, datetime(2024, 10, 1), None, True),
            (2, 1, 50.0, None, LATER, None, True),
        ],
    ),
    "revision_size_by_age": Case(
        REVISED_TABLES,
        "age_months int, releases bigint, first_releases bigint, revisions bigint, mean_change double, "
        "max_change double",
        [
            (14, 2, 1, 1, 0.2, 0.2),
            (15, 1, 0, 0, None, None),
            (16, 1, 0, 1, 1 / 6, 1 / 6),
        ],
    ),
    "rolling_year_metrics": Case(
        facts(
            *JANUARY_SALES,
            make_sale(200.0, 3.0, MONTHS[11]),
            make_sale(400.0, 1.0, MONTHS[12]),
        ),
        "month date, months_present int, homes_sold_12m double, weighted_price_12m double, low_price_12m double, "
        "high_price_12m double",
        [
            (JAN, 1, 1.0, 100.0, 100.0, 100.0),
            (MONTHS[11], 2, 4.0, 175.0, 100.0, 200.0),
            (MONTHS[12], 2, 4.0, 250.0, 200.0, 400.0),
        ],
    ),
    "sales_by_month_name": Case(
        facts(
            *make_monthly_facts("homes_sold", [1, 4, nan, 2]),
            make_sale(sold=2.0, month=APR),
        ),
        "year int, january double, february double, march double, april double, year_total double, peak_month string",
        [(2023, 1.0, 4.0, None, 4.0, 9.0, "February")],
    ),
    "state_monthly_trend": Case(
        facts(
            make_sale(100.0, 1.0, inventory=6.0, sold_above_list=1.0),
            make_sale(
                200.0, 3.0, date(2023, 6, 30), inventory=inf, sold_above_list=0.0
            ),
            make_sale(900.0, 0.0, inventory=5.0),
        ),
        "month date, homes_sold double, inventory double, supply_months double, weighted_price double, "
        "above_list_share double",
        [(JUN, 4.0, 11.0, 6.0, 175.0, 0.25)],
    ),
    "top_cities_by_price": Case(
        facts(
            *(make_sale(table_id=table_id) for table_id in range(1, 13)),
            make_sale(200.0, 3.0, table_id=12, city="Zed"),
        ),
        "price_rank int, table_id bigint, city string, homes_sold double, weighted_price double",
        [
            (1, 12, "Zed", 4.0, 175.0),
            *(
                (table_id + 1, table_id, "Oakby", 1.0, 100.0)
                for table_id in range(1, 10)
            ),
        ],
    ),
    "totals_as_published": Case(
        facts(
            make_sale(sold=2.0),
            make_sale(sold=5.0, table_id=2),
            updates=[
                make_sale(sold=3.0, last_updated=LATER),
                make_sale(sold=3.0, last_updated=LATEST, state_code=None),
            ],
        ),
        "as_of date, state_code string, period_begin date, observations bigint, homes_sold double",
        [(PUBLISHED_AT.date(), "NL", JUN, 2, 7.0), (LATER.date(), "NL", JUN, 2, 8.0)]
        + [(LATEST.date(), "NL", JUN, 1, 5.0), (LATEST.date(), None, JUN, 1, 3.0)],
    ),
    "validate_stage_schemas": Case(
        {
            "stage_objects": [
                staged("same.parquet", WAREHOUSE_TYPES.items()),
                staged("none.parquet"),
                staged(
                    "odd.parquet",
                    [
                        ("PERIOD_END", "timestamp"),
                        ("City", "int"),
                        ("x", "date"),
                        *list(WAREHOUSE_TYPES.items())[1:],
                    ],
                ),
            ]
        },
        "column_name string, issue string, file_type string, table_type string",
        [
            ("*", "unreadable", None, None),
            ("period_begin", "missing", None, "date"),
            ("period_end", "timestamp_for_date", "timestamp", "date"),
            ("city", "type_differs", "int", "string"),
            ("x", "extra", "date", None),
        ],
    ),
}


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory, request):
    """Run the selected cases concurrently and return their futures, keyed by case name."""

    def run_case(name, input_dir):
        return (
            named_queries()[name](spark, input_dir).filter(CASES[name].where).toArrow()
        )

    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    input_dirs = {
        name: write_tables(tmp_path_factory.mktemp(name), **CASES[name].tables)
        for name in selected
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_case, name, input_dir)
            for name, input_dir in input_dirs.items()
        }


@pytest.mark.parametrize("name", CASES)
def test_report_matches_hand_computed_result(runs, name):
    types = dict(column.split() for column in CASES[name].columns.split(", "))
    schema = pa.schema(
        {
            column: (ARROW_TYPES | {"boolean": pa.bool_()})[dtype]
            for column, dtype in types.items()
        }
    )
    expected = pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in CASES[name].rows], schema
    )
    assert_same_rows(runs[name].result().select(list(types)), expected)
