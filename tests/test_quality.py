"""Tests that data quality checks and seasonal adjustment detect known patterns in synthetic data."""

import math
from datetime import date

import pytest

from rooftally.operators.inventory import count_overlapping_rows
from rooftally.reports.dashboard import live_tiles
from rooftally.reports.quality import find_implausible_rows, measure_drift
from rooftally.reports.seasons import adjusted_sales
from rooftally.schema import MEASURE_COLUMNS
from rooftally.sources.tables import TABLE_TYPES
from tests.made_up import make_fact, months_from


def test_each_rule_flags_its_violation_and_ignores_missing_values(frame):
    overrides_by_rule = {
        "price_not_positive": {"median_ppsf": 0.0},
        "sale_far_from_list": {"median_sale_price": 25e3},
        "negative_count": {"homes_sold": -1.0},
        "negative_days": {"median_dom": -2.0},
        "share_out_of_range": {"sold_above_list": 25.0},
        "supply_mismatch": {"months_of_supply": 3.5},
        "period_reversed": {"period_end": date(2023, 5, 31)},
        "published_early": {"period_begin": date(2024, 8, 1)},
        "negative_days,share_out_of_range": {
            "median_dom": -2.0,
            "sold_above_list": -0.1,
        },
    }
    valid_rows = [
        make_fact(),
        make_fact(**dict.fromkeys(MEASURE_COLUMNS)),
        make_fact(**dict.fromkeys(MEASURE_COLUMNS, math.nan)),
    ]
    invalid_rows = [
        make_fact(table_id=i, **overrides)
        for i, overrides in enumerate(overrides_by_rule.values())
    ]
    flagged_df = find_implausible_rows(frame(valid_rows + invalid_rows)).orderBy(
        "table_id"
    )
    assert [row.broken_rules for row in flagged_df.collect()] == list(overrides_by_rule)


def test_drift_detects_unit_change_and_ignores_new_months(frame):
    prices = [200e3 + 1e3 * step for step in range(50)]
    stored = [make_fact(median_sale_price=price) for price in prices]
    incoming = [
        make_fact(median_sale_price=price / 1000, inventory=None) for price in prices
    ]
    incoming += [make_fact(period_begin=date(2024, 1, 1), median_dom=900.0)] * 50
    distances = {
        row.measure: row.distance
        for row in measure_drift(frame(stored), frame(incoming)).collect()
    }
    assert distances == dict.fromkeys(MEASURE_COLUMNS, 0.0) | {
        "median_sale_price": 1.0,
        "inventory": None,
    }


def test_overlap_counts_only_rows_seen_in_earlier_files(frame):
    payloads_by_file = {"a": "xxy", "b": "yz", "c": "zx"}
    records = [
        {
            "object_key": f"transformed-data/{name}.parquet",
            "row_no": row_no,
            "payload": payload,
        }
        for name, payloads in payloads_by_file.items()
        for row_no, payload in enumerate(payloads, start=1)
    ]
    report_df = count_overlapping_rows(
        frame(records, TABLE_TYPES["stage_records"])
    ).orderBy("object_key")
    assert [row[1:] for row in report_df.collect()] == [
        (3, 0, False),
        (2, 1, False),
        (2, 2, True),
    ]


def test_seasonal_adjustment_removes_seasonality_and_requires_two_full_years(frame):
    def make_seasonal_sales(state_code, num_months):
        periods = months_from(date(2020, 1, 1), num_months)
        return [
            make_fact(
                state_code=state_code, period_begin=month, homes_sold=float(month.month)
            )
            for month in periods
        ]

    result = adjusted_sales(
        frame(make_seasonal_sales("long", 30) + make_seasonal_sales("short", 23))
    ).collect()
    assert [
        row.adjusted_sales for row in result if row.state_code == "long"
    ] == pytest.approx([6.5] * 30)
    assert [row.adjusted_sales for row in result if row.state_code == "short"] == [
        None
    ] * 23


def test_dashboard_filters_apply_to_every_tile(frame):
    excluded_rows = [
        make_fact(state_code="SL"),
        make_fact(property_type="Barn"),
        make_fact(period_begin=date(2020, 6, 1)),
    ]
    tiles = live_tiles(
        frame([make_fact(), *excluded_rows]),
        state_code="NL",
        property_type="Flat",
        year=2023,
    ).collect()
    assert {row.row_count for row in tiles} == {1}
    assert {row.tile: row.label for row in tiles} == {
        "total": None,
        "year": "2023",
        "month": "June",
        "state": "Northland",
        "property_type": "Flat",
        "city": "Oakby, NL",
    }
