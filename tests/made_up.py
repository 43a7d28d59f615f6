"""Small synthetic tables of edge cases. All data is generated for the tests and corrupted on purpose."""

import calendar
import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

from rooftally.schema import (
    CORE_COLUMNS,
    CORE_TYPES,
    MEASURE_COLUMNS,
    METRO_COLUMN,
    WAREHOUSE_TYPES,
)
from rooftally.sources.tables import TABLE_TYPES

FILE_COLUMN = pa.struct({"col_name": pa.string(), "col_type": pa.string()})
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    TABLE_TYPES["stage_objects"]["file_columns"]: pa.list_(FILE_COLUMN),
}
EXTRACT_TYPES = TABLE_TYPES["market_extract"] | {
    f"extra_{i}": "string" for i in range(1, 35)
}

PUBLISHED_AT = datetime(2024, 7, 11, 14)

# The second timestamp falls in a daylight saving gap in New York, the test session's time zone.
PUBLICATION_TIMES = [
    PUBLISHED_AT,
    datetime(2024, 3, 10, 2, 30),
    PUBLISHED_AT + timedelta(seconds=1),
    datetime(2024, 8, 31, 23, 59, 59),
]
PUBLICATION_TIMES += [datetime(2024, 9, 1), datetime(2024, 10, 15, 9)]

CITIES = ["Oakby", "oakby ", "Oak,by", ",", "", "Élan", "E\u0301lan", "ÉLAN"]
CITIES += ["～", "\U0001f3e0", 'The "Quay"', "x" * 300]
TEXTS = ["a\tb", "line\nbreak", "cr\rlf\r\n", "back\\slash", "ends\\", '\\"', '""', '"']
TEXTS += [" pad ", " ", "#1", "null", "\ufeffb"]
NUMBERS = ["NaN", "n/a", "-", "$1,900", " 7 ", "2.5E3", "+3", ".5", "5."]
NUMBERS += ["1d", "0x10", "Infinity", "nan", "", " ", "\t4", "4\n"]
INTEGERS = [
    " 30 ",
    "+9",
    "007",
    "1.0",
    "1e1",
    "2147483648",
    "-2147483648",
    "NaN",
    "",
    "٣",
]
DATES = [
    "2023-02-29",
    "2024-02-29",
    "2023-06-01 00:00:00",
    "2023-06-30T10:15:00",
    "06/01/2023",
    "2023",
    "2023-6-1",
    "",
]
DATES += [" 2023-06-01", "2023-06-01x", "1500-03-01"]
TIMES = [
    "2024-03-10 02:30:00",
    "2024-01-01",
    "2024-01-01T10:00:00",
    "2024-01-01 25:00:00",
    "pending",
    "",
]


def make_fact(**overrides) -> dict:
    """Build a realistic warehouse row with optional column overrides."""
    period_begin = overrides.get("period_begin") or date(2023, 6, 1)
    return {
        "period_begin": period_begin,
        "period_end": period_begin.replace(
            day=calendar.monthrange(period_begin.year, period_begin.month)[1]
        ),
        "period_duration": 30,
        "region_type": "town",
        "region_type_id": 9,
        "table_id": 1,
        "is_seasonally_adjusted": "f",
        "city": "Oakby",
        "state": "Northland",
        "state_code": "NL",
        "property_type": "Flat",
        "property_type_id": 22,
        **dict(
            zip(
                MEASURE_COLUMNS,
                (250e3, 260e3, 210.5, 220.0, 4.0, 12.0, 3.0, 25.5, 0.98, 0.25),
                strict=True,
            )
        ),
        METRO_COLUMN: "00710",
        "last_updated": PUBLISHED_AT,
    } | overrides


def months_from(start: date, count: int) -> list[date]:
    """Return the first day of each of `count` consecutive months, beginning with the month of `start`."""
    month_offsets = range(start.month - 1, start.month - 1 + count)
    return [
        date(start.year + offset // 12, offset % 12 + 1, 1) for offset in month_offsets
    ]


def make_extract_row(**overrides) -> dict:
    """Build a well-formed extract row with optional column overrides."""
    return {
        name: value if name == "table_id" else str(value)
        for name, value in make_fact().items()
    } | overrides


def to_arrow_table(rows: list[dict], column_types: dict[str, str]) -> pa.Table:
    """Convert rows to an Arrow table with the given Spark types. Missing values become null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in column_types.items()}),
    )


def write_parquet(
    path: Path, rows: list[dict], column_types: dict[str, str] = CORE_TYPES
) -> None:
    """Write rows as a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    parquet.write_table(to_arrow_table(rows, column_types), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to `folder` and return its path. Omitted tables are written empty."""
    for name, column_types in (TABLE_TYPES | {"market_extract": EXTRACT_TYPES}).items():
        write_parquet(folder / f"{name}.parquet", tables.get(name, []), column_types)
    return str(folder)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all tables with nulls, ties, duplicates, malformed values and a hot key in a third of the rows."""
    rng = random.Random(seed)
    objects, records = _generate_stage(rng)
    return {
        "market_facts": _generate_facts(rng, 900),
        "market_updates": _generate_facts(rng, 600),
        "market_extract": [
            _generate_dirty_text(rng, row) for row in _generate_facts(rng, 700)
        ],
        "extract_lines": _generate_lines(rng),
        "stage_objects": objects,
        "stage_records": records,
        "stage_notices": _generate_notifications(
            rng,
            [row["object_key"] for row in objects] + ["transformed-data/gone.parquet"],
        ),
    }


def _generate_facts(rng: random.Random, count: int) -> list[dict]:
    rows = []
    for _ in range(count):
        table_id = rng.choice([-5, 0, 1, 2, 3, 4, 2**62, 2**62 + 1])
        type_id = rng.choice([21, 21, 22, -1])
        row = make_fact(
            table_id=table_id,
            property_type_id=type_id,
            property_type={21: "Flat", 22: "flat ", -1: ""}[type_id],
            period_begin=date(
                rng.choice([2020, 2022, 2023]),
                rng.randint(1, 12),
                rng.choice([1, 1, 1, 28]),
            ),
            city=rng.choice(CITIES) if rng.random() < 0.05 else f"Town {table_id}",
            state_code=rng.choice(["NL", "NL", "NL", "nl", ""]),
            last_updated=rng.choice(PUBLICATION_TIMES),
            median_sale_price=(
                rng.choice([49_999.5, 2e6, 9e6])
                if rng.random() < 0.05
                else rng.randint(20, 28) * 1e4
            ),
            median_list_price=rng.randint(20, 30) * 1e4,
            median_ppsf=rng.randint(400, 440) / 4,
            median_list_ppsf=0.1,
            homes_sold=rng.randint(0, 8) / 2,
            inventory=float(rng.randint(0, 9)),
            months_of_supply=rng.uniform(0, 9),
            median_dom=float(rng.randint(-3, 60)),
            avg_sale_to_list=rng.choice([0.97, 1.0, 1.01, 1.05]),
            **{METRO_COLUMN: rng.choice(["00710", "00710", "00710", "710", ""])},
        )
        if rng.random() < 1 / 3:
            updated_at = PUBLISHED_AT + timedelta(hours=rng.randint(0, 200))
            row |= {
                "table_id": 1,
                "property_type_id": 21,
                "period_begin": date(2023, 6, 1),
                "last_updated": updated_at,
            }
        for name in MEASURE_COLUMNS:
            if rng.random() < 0.03:
                row[name] = rng.choice([math.nan, math.inf, -math.inf, 0.0, -1.0])
        row |= {name: None for name in CORE_COLUMNS if rng.random() < 0.01}
        rows += [row] * rng.choice([1] * 8 + [2, 3])
    return [*rows, dict.fromkeys(CORE_COLUMNS)]


def _generate_dirty_text(
    rng: random.Random, typed_row: dict, text_values: list[str] = TEXTS
) -> dict:
    """Convert a typed row to a dirty extract row. Half of the measures may be corrupted; the rest stay numeric or NaN."""
    row = {
        name: None if value is None else str(value) for name, value in typed_row.items()
    }
    row["table_id"] = typed_row["table_id"]
    row |= {
        name: "NaN" for name in MEASURE_COLUMNS if row[name] in ("nan", "inf", "-inf")
    }
    pools = dict.fromkeys(MEASURE_COLUMNS[::2], NUMBERS) | dict.fromkeys(
        ("period_duration", "property_type_id"), INTEGERS
    )
    pools |= {
        "period_begin": DATES,
        "period_end": DATES,
        "last_updated": TIMES,
        "city": text_values,
        "state": text_values,
    }
    pools |= {"extra_1": text_values, "extra_34": ['long, "long"\t' * 1500]}
    pools |= {
        "extra_2": ["1", "-2147483648"],
        "extra_3": ["1", "2147483648"],
        "extra_4": ["1", "9" * 20],
    }
    pools |= {"extra_5": ["2024-02-29"], "extra_6": ["2024-02-29", TIMES[0]]}
    pools |= {"extra_7": ["2024-02-29", "1"], "extra_8": [""]}
    return row | {
        name: rng.choice(pool) for name, pool in pools.items() if rng.random() < 0.05
    }


def _format_tsv_field(rng: random.Random, value) -> str:
    text = "" if value is None else str(value)
    return (
        '"' + text.replace('"', '\\"') + '"'
        if "\t" in text or '"' in text or rng.random() < 0.1
        else text
    )


def _generate_lines(rng: random.Random) -> list[dict]:
    core_columns = list(CORE_COLUMNS)
    uppercase_columns = [name.upper() for name in reversed(core_columns)]
    headers = [
        core_columns,
        uppercase_columns,
        core_columns[:5] + core_columns[7:],
        ["extra_34", *core_columns, "CITY", "", ""],
    ]
    single_line_texts = [text for text in TEXTS if "\n" not in text]
    files = {
        "only header": ["\t".join(core_columns)],
        "blank header": ["", "a\tb", "", "a"],
    }
    for i, columns in enumerate(headers * 2):
        lines = files[f"raw/{CITIES[-i]}-{i}.tsv.gz"] = [
            "\t".join(_format_tsv_field(rng, name) for name in columns)
        ]
        for typed_row in _generate_facts(rng, 40):
            row = _generate_dirty_text(rng, typed_row, single_line_texts)
            values = [
                (
                    "second"
                    if name == "CITY" and "city" in columns
                    else row.get(name.lower())
                )
                for name in columns
            ]
            fields = [_format_tsv_field(rng, value) for value in values]
            malformed_lines = [
                "",
                "\t",
                lines[0],
                "\t".join(fields[:9]),
                "\t".join(fields * 2),
            ]
            lines.append(rng.choice(["\t".join(fields)] * 12 + malformed_lines))
    rows = [
        {"file_name": name, "line_no": 2 * i + len(name) % 3, "line_text": line}
        for name, lines in files.items()
        for i, line in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


# Raw JSON payload values by type, as (values that cast successfully, values that fail).
# DuckDB reformats numbers such as 1.50 and 1e3, so those are tested separately.
JSON_VALUES = {
    "string": (
        [
            "12",
            "1.5",
            "12345678.0",
            "true",
            '""',
            "null",
            '"\\u00e9\\n\\":1.0,"',
            '" NaN "',
        ],
        [],
    ),
    "int": (
        ['"+7"', '"007"', "-2147483648", "null"],
        ["2147483648", "30.0", '" 30"', '""', "true", "[1]"],
    ),
    "bigint": ([str(2**63 - 1), '"-5"'], [str(2**63), "12345678.0", '"1e3"']),
    "double": (
        ['"NaN"', '"2.5E3"', "7", "-0.5", '".5"', "1e-7"],
        ['"Infinity"', '" 7 "', '"1d"', '""', '"1,2"'],
    ),
    "date": (
        ['"2024-02-29"', "null"],
        [
            '"2023-02-29"',
            '"2023-06-01 00:00:00"',
            '"2023-06-01 25:00:00"',
            '"2023-6-1"',
            "2023",
        ],
    ),
    "timestamp_ntz": (
        ['"2024-03-10 02:30:00"'],
        ['"2024-01-01"', '"2024-01-01T10:00:00"', '"2024-01-01 10:00:00.5"'],
    ),
}
MALFORMED_PAYLOADS = [
    '{"city":"cut',
    "",
    "null",
    "[]",
    '[{"city":"a"}]',
    "7",
    '{"city":"a"} x',
    "{'city':'a'}",
    "{},{}",
]


def _generate_stage(rng: random.Random) -> tuple[list[dict], list[dict]]:
    base_schema = [(name, dtype, name) for name, dtype in WAREHOUSE_TYPES.items()]
    schemas = [base_schema] * 4 + [
        [(name.upper(), dtype, name) for name, dtype, _ in base_schema],
        base_schema[::-1],
        base_schema[:-1],
        [
            *base_schema,
            ("CITY", "int", "period_duration"),
            ("Remark", "string", "city"),
            ("remark", "int", "city"),
        ],
        [(f"_c{i}", dtype, name) for i, (name, dtype, _) in enumerate(base_schema)],
        [("period_begin", "timestamp_ntz", "last_updated"), *base_schema[1:]],
        [
            base_schema[0],
            ("Period_End", "timestamp_ntz", "last_updated"),
            *base_schema[2:],
        ],
    ]
    file_names = [f"run-{i // 3}/part {i}.parquet" for i in range(90)]
    file_names += [
        "top.parquet",
        "run-1/deep/\U0001f3e0.parquet",
        "run-1/_SUCCESS",
        "_SUCCESS",
        "run-2/x_SUCCESS",
    ]
    file_names += ["a.PARQUET", "a.parquet.tmp", "a_parquet"]
    keys = [
        *(f"transformed-data/{name}" for name in file_names),
        "transformed-data-old/a.parquet",
    ]
    objects, records = [], []
    for key in [*keys, "transformed-data/gone.parquet"]:
        schema = rng.choice(schemas)
        columns = [
            {"col_name": name, "col_type": dtype.removesuffix("_ntz")}
            for name, dtype, _ in schema
        ]
        if key in keys:
            file_columns = rng.choice([columns] * 15 + [None, []])
            metadata = {
                "object_key": key,
                "size_bytes": rng.randint(0, 9),
                "modified_at": PUBLISHED_AT,
            }
            objects.append(metadata | {"file_columns": file_columns})
        row_numbers = range(1, rng.choice([1, 4, 4, 6, 9]))
        records += [
            {
                "object_key": key,
                "row_no": row_no,
                "payload": _generate_payload(rng, schema),
            }
            for row_no in row_numbers
        ]
    return objects, records


def _generate_payload(rng: random.Random, schema: list[tuple[str, str, str]]) -> str:
    if rng.random() < 0.04:
        return rng.choice([*MALFORMED_PAYLOADS, "{}", " {} "])
    row = make_fact(table_id=rng.randint(1, 99))
    fields = []
    for name, dtype, source_column in schema:
        valid_values, invalid_values = JSON_VALUES[dtype]
        default_value = json.dumps(row.get(source_column, 2023), default=str)
        value = (
            rng.choice(invalid_values or valid_values)
            if rng.random() < 0.005
            else rng.choice([default_value] * 20 + valid_values)
        )
        fields.append(f'"{name}": {value}')
    return "{" + ",".join(fields) + "}"


def _generate_notifications(rng: random.Random, keys: list[str]) -> list[dict]:
    rows = []
    for notice_id, key in enumerate(rng.choices(keys, k=180) + keys[-1:] * 3):
        event_time = rng.choice(PUBLICATION_TIMES) + timedelta(
            minutes=rng.choice([0, 0, 29, 30, 60])
        )
        event = {"notice_id": notice_id, "object_key": key, "event_time": event_time}
        event["event_name"] = rng.choice(["Put", "Put", "Put", "put", "Copy", "Delete"])
        for delay in rng.choices(
            [-1.5, 0.000001, 12.25, 3600, 3600.000001, 9e5], k=rng.choice([1, 1, 3])
        ):
            rows.append(event | {"received_at": event_time + timedelta(seconds=delay)})
    rng.shuffle(rows)
    return rows
