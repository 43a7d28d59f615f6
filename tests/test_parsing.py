"""Tests that text is parsed into typed values and fields strictly according to the specified formats."""

import json
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql.functions import transform

from rooftally.functions.calendar import MONTH_NAMES, month_name
from rooftally.functions.delimited import split_fields, unquote
from rooftally.functions.parsing import (
    EXTRACT_TYPE_PATTERNS,
    STAGE_TYPE_PATTERNS,
    parse_column,
)
from rooftally.operators.inference import with_inferred_types
from rooftally.sources.payload_stage import convert_payloads
from rooftally.sources.stage import ALL_COLUMNS

RECORDS_SCHEMA = "object_key string, row_no bigint, payload string"

# Cases by data type: (input text, expected value for an extract, expected value for a staged file).
CASES = {
    "int": [
        ("+7", 7, 7),
        (" 7 ", 7, None),
        ("7.0", None, None),
        ("7\n", None, None),
        ("2147483648", None, None),
    ],
    "bigint": [
        (str(2**63 - 1), 2**63 - 1, 2**63 - 1),
        (str(2**63), None, None),
        ("", None, None),
    ],
    "double": [
        ("2.5E3", 2500.0, 2500.0),
        (" .5", 0.5, None),
        ("1d", None, None),
        ("Infinity", None, None),
    ],
    "date": [
        ("2024-02-29", date(2024, 2, 29), date(2024, 2, 29)),
        ("2024-02-29 23:59:59", date(2024, 2, 29), None),
        ("2023-02-29", None, None),
        ("2024", None, None),
        ("0000-01-01", None, None),
    ],
    "timestamp_ntz": [
        (
            "2024-03-10 02:30:00",
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, 3, 10, 2, 30),
        ),
        ("2024-03-10", None, None),
        ("2024-03-10 24:00:00", None, None),
    ],
}


@pytest.mark.parametrize("data_type", CASES)
def test_parse_column_accepts_only_specified_formats(spark, data_type):
    raw_df = spark.createDataFrame(
        [(text,) for text, _, _ in CASES[data_type]], "`odd.name` string"
    )
    parsed_df = raw_df.select(
        "*",
        parse_column("odd.name", data_type, EXTRACT_TYPE_PATTERNS),
        parse_column("odd.name", data_type, STAGE_TYPE_PATTERNS),
    )
    assert [tuple(row) for row in parsed_df.collect()] == CASES[data_type]


def test_month_name_returns_full_name_and_propagates_null(spark):
    dates_df = spark.createDataFrame(
        [(date(2024, month, 1),) for month in range(1, 13)] + [(None,)], "day date"
    )
    assert [name for (name,) in dates_df.select(month_name("day")).collect()] == [
        *MONTH_NAMES,
        None,
    ]


def test_quoted_fields_preserve_tabs_and_escaped_quotes(spark):
    cases = {
        "": [""],
        "a\t\t": ["a", "", ""],
        '"a\tb"\t"say \\"hi\\""\t""': ["a\tb", 'say "hi"', ""],
        '"\\"\t\\""\tb': ['"\t"', "b"],
        '5" pipe\t"open\tc': ['5" pipe', '"open', "c"],
        '"a\tb\\"\t"c"': ["a\tb\\", "c"],
        '"' + 'x\\"\t' * 50_000 + '"\tend': ['x"\t' * 50_000, "end"],
    }
    lines_df = spark.createDataFrame([(line,) for line in cases], "line string")
    assert (
        dict(
            lines_df.select("line", transform(split_fields("line"), unquote)).collect()
        )
        == cases
    )


def test_schema_inference_selects_narrowest_lossless_type(spark):
    rows = [
        ("1", "1", "3", "2024-01-31", "2024-01-31", "1", None),
        ("-2", str(2**40), "5.0", "2024-02-29", "2024-01-31 10:00:00", "1d", ""),
    ]
    typed_df = with_inferred_types(
        spark.createDataFrame(rows, ", ".join(f"{name} string" for name in "abcdefg"))
    )
    inferred_types = [data_type for _, data_type in typed_df.dtypes]
    assert inferred_types == [
        "int",
        "bigint",
        "double",
        "date",
        "timestamp_ntz",
        "string",
        "string",
    ]
    assert tuple(typed_df.first()) == (
        1,
        1,
        3.0,
        date(2024, 1, 31),
        datetime(2024, 1, 31),
        "1",
        None,
    )


def test_payload_numbers_are_not_reformatted(spark):
    rng = random.Random(6)

    def generate_numeric_literal():
        integer_part = rng.choice(["", "-"]) + str(
            rng.randrange(10 ** rng.randint(0, 10))
        )
        fraction = "".join(rng.choices("0001234567890", k=rng.randint(1, 10)))
        return f"{integer_part}.{fraction}{rng.choice(['', '', '', 'e3', 'E-2'])}"

    literals = [generate_numeric_literal() for _ in range(5000)]
    records_df = spark.createDataFrame(
        [(text, 1, f'{{"city":{text}}}') for text in literals], RECORDS_SCHEMA
    )
    assert convert_payloads(records_df).select("object_key", "city").collect() == [
        (text, text) for text in literals
    ]


def test_payload_parses_iff_it_is_a_single_json_object(spark):
    # Fuzz the parser with random corruptions of a synthetic payload.
    rng = random.Random(1)
    valid_payload = (
        '{"city":"Oak \\"by\\"","table_id":12,"homes_sold":1.50,"more":[1,true]}'
    )
    insertions = [
        *'{}[]",:\\ 0x.e-\t\n',
        "",
        "",
        "null",
        "tru",
        "/*c*/",
        "'",
        ",1]",
        ",null]",
        ",{}",
    ]

    def mutate_payload():
        offset = rng.randint(0, len(valid_payload))
        return (
            valid_payload[:offset]
            + rng.choice(insertions)
            + valid_payload[offset + rng.choice([0, 0, 1, 99]) :]
        )

    def is_json_object(payload):
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    payloads = {mutate_payload() for _ in range(8000)}
    parsed_df = convert_payloads(
        spark.createDataFrame(
            [(payload, 1, payload) for payload in payloads], RECORDS_SCHEMA
        )
    )
    errors = parsed_df.select("object_key", "faults.column_name").collect()
    assert {
        payload for payload, columns in errors if ALL_COLUMNS not in columns
    } == set(filter(is_json_object, payloads))


def test_numeric_literals_are_preserved_regardless_of_surrounding_json(spark):
    # Each synthetic payload maps to its expected (city, state).
    cases = {
        '{"city":"A{B","state":70010.50}': ("A{B", "70010.50"),
        '{"more":{"x":[1.0,{}]},"city":1e2,"state":-0}': ("1e2", "-0"),
        r'{"city":"\\\":1.50,\\", "state" : -0.0E+00 }': ('\\":1.50,\\', "-0.0E+00"),
        '{"city":{"x":1.50,"y":["2",-0]},"é-1":2.0,"state":1.10}': (
            '{"x":1.50,"y":["2",-0]}',
            "1.10",
        ),
        '{"city":"' + '\\"' * 50_000 + '","state":2.50}': ('"' * 50_000, "2.50"),
    }
    malformed = [
        '{"city":"a"},{"end of payload":1}] junk',
        '{"city":"a"}] junk',
        '{1:"a"}',
        '{"city":01}',
        '{"city":1.}',
    ]
    parsed_df = convert_payloads(
        spark.createDataFrame(
            [(text, 1, text) for text in (*cases, *malformed)], RECORDS_SCHEMA
        )
    )
    actual = {
        row.object_key: ALL_COLUMNS if row.faults else (row.city, row.state)
        for row in parsed_df.collect()
    }
    assert actual == cases | dict.fromkeys(malformed, ALL_COLUMNS)


def test_payload_values_preserve_original_text(spark):
    payload = '{"city": 1.50, "state":1e3, "state_code": ":1.50,", "table_id": 12345678.0, "inventory": "NaN"}'
    nested_payload = '{"city": {"x": 1.5}, "CITY": "second", "state": [1, "a"]}'
    records_df = spark.createDataFrame(
        [("f", 1, payload), ("f", 2, nested_payload)], RECORDS_SCHEMA
    )
    first, second = convert_payloads(records_df).collect()
    assert (first.city, first.state, first.state_code, first.table_id) == (
        "1.50",
        "1e3",
        ":1.50,",
        None,
    )
    assert math.isnan(first.inventory)
    assert [tuple(error) for error in first.faults] == [
        ("table_id", "bigint", "12345678.0")
    ]
    assert (second.city, second.state, second.faults) == ('{"x":1.5}', '[1,"a"]', [])
