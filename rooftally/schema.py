"""Column names and types for the market data."""

from collections.abc import Mapping

# Columns selected from an extract, in warehouse order, mapped to their warehouse types.
CORE_TYPES = {
    "period_begin": "date",
    "period_end": "date",
    "period_duration": "int",
    "region_type": "string",
    "region_type_id": "int",
    "table_id": "bigint",
    "is_seasonally_adjusted": "string",
    "city": "string",
    "state": "string",
    "state_code": "string",
    "property_type": "string",
    "property_type_id": "int",
    "median_sale_price": "double",
    "median_list_price": "double",
    "median_ppsf": "double",
    "median_list_ppsf": "double",
    "homes_sold": "double",
    "inventory": "double",
    "months_of_supply": "double",
    "median_dom": "double",
    "avg_sale_to_list": "double",
    "sold_above_list": "double",
    "parent_metro_region_metro_code": "string",
    "last_updated": "timestamp_ntz",
}

# Derived from period_begin and period_end; the warehouse stores all four as strings.
CALENDAR_COLUMNS = (
    "period_begin_in_years",
    "period_end_in_years",
    "period_begin_in_months",
    "period_end_in_months",
)

WAREHOUSE_TYPES = CORE_TYPES | dict.fromkeys(CALENDAR_COLUMNS, "string")

CORE_COLUMNS = tuple(CORE_TYPES)
DATE_COLUMNS = tuple(name for name, dtype in CORE_TYPES.items() if dtype == "date")
INTEGER_COLUMNS = tuple(
    name for name, dtype in CORE_TYPES.items() if dtype in ("int", "bigint")
)
MEASURE_COLUMNS = tuple(name for name, dtype in CORE_TYPES.items() if dtype == "double")

METRO_COLUMN = "parent_metro_region_metro_code"

# A series is keyed by city and property type; an observation is one period of a series.
SERIES_KEYS = ("table_id", "property_type_id")
OBSERVATION_KEYS = (*SERIES_KEYS, "period_begin")


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
