"""Test JSON, number and timestamp parsing. The malformed inputs are synthetic."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, format_string

from logwharf.functions import numbers, times
from logwharf.functions.json_text import (
    split_json_array,
    is_json,
    json_type,
    mask_json_values,
    with_fields,
    with_members,
    with_variant,
)
from tests.support import collect_rows


def create_text_df(spark, values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def map_to_none(*values):
    return dict.fromkeys(values)


PARSER_CASES = {
    numbers.number: {
        **{"12": 12.0, "-0.5": -0.5, "+1e3": 1000.0, "1.5E-2": 0.015},
        **map_to_none(
            "abc",
            "12,5",
            "",
            " 1",
            "1\n",
            "NaN",
            "Infinity",
            "1d",
            "0x1p3",
            "1e999",
            None,
        ),
    },
    numbers.money: {
        **{
            "2.675": Decimal("2.68"),
            "-0.005": Decimal("-0.01"),
            "1e2": Decimal(100),
            "1e-999999999": Decimal(0),
        },
        "9999999999999999.994": Decimal("9999999999999999.99"),
        **map_to_none("9999999999999999.995", "1e999999999", "12,5", None),
    },
    times.epoch_millis: {
        **{"0": 0, "007": 7, "253402300799999": 253402300799999},
        **map_to_none(
            "253402300800000",
            "9" * 30,
            "-1",
            "+1",
            "1.0",
            "1e3",
            " 1",
            "1\n",
            "١٢",
            "",
            None,
        ),
    },
    times.instant: {
        "1741168800123": datetime(2025, 3, 5, 10, 0, 0, 123000),
        "2025-03-05T13:00:00.1239+03:00": datetime(2025, 3, 5, 10, 0, 0, 123000),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "1969-12-31T23:59:59.9999Z": datetime(1969, 12, 31, 23, 59, 59, 999000),
        **map_to_none(
            "2025-02-29T00:00:00Z",
            "2025-03-05",
            "2025-03-05T10:00:00+0300",
            "2025-03-05T23:59:60Z",
        ),
        **map_to_none("9999-12-31T23:00:00-03:00", "now", "", None),
    },
    times.wall_time: {
        "2025-03-09T02:30:07.120+03:00": datetime(2025, 3, 9, 2, 30, 7, 120000),
        "2025-03-05 10:00:07Z": datetime(2025, 3, 5, 10, 0, 7),
        **map_to_none(
            "2025-03-05T10:00:07+03:00",
            "2025-03-05T10:00:07.1+03:00",
            "1741168800123",
            "2025-03-05",
            None,
        ),
    },
    times.real_date: {
        "2024-02-29": date(2024, 2, 29),
        **map_to_none("2025-02-29", "2025-3-5", "0000-01-01", "", None),
    },
}


@pytest.mark.parametrize("read", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsing_is_strict_and_independent_of_session_time_zone(spark, read):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert (
        dict(
            collect_rows(
                create_text_df(session, PARSER_CASES[read]), "text", read(col("text"))
            )
        )
        == PARSER_CASES[read]
    )


def test_sql_parsers_match_column_parsers(spark):
    parser_pairs = {
        numbers.number_sql: numbers.number,
        times.epoch_millis_sql: times.epoch_millis,
        times.wall_time_sql: times.wall_time,
        times.epoch_text_sql: lambda text: times.format_timestamp_millis(
            times.from_millis(times.epoch_millis(text))
        ),
    }
    df = create_text_df(
        spark, [text for cases in PARSER_CASES.values() for text in cases]
    )
    sql_rows = collect_rows(df.selectExpr(*(parser("text") for parser in parser_pairs)))
    assert sql_rows == collect_rows(
        df, *(parser(col("text")) for parser in parser_pairs.values())
    )


def test_millisecond_format_preserves_trailing_zeros(spark):
    expected = {
        "0": "1970-01-01 00:00:00.000",
        "253402300799990": "9999-12-31 23:59:59.990",
    }
    assert (
        dict(
            collect_rows(
                create_text_df(spark, expected),
                "text",
                times.format_timestamp_millis(times.instant(col("text"))),
            )
        )
        == expected
    )


def test_with_fields_preserves_value_text(spark):
    expected = {
        '{"id":1.50,"at":{"x":-1E+2}}': (True, "1.50", "-1E+2"),
        '{"id" : 1e999,"at":{"x":"1.50"}}': (True, "1e999", "1.50"),
        '{"id":123456789012345678901234567890,"at":{"x":true}}': (
            True,
            "123456789012345678901234567890",
            "true",
        ),
        '{"id":"\\u00e7\\n","at":{"x":[1, {"y": 2.5}]}}': (
            True,
            "ç\n",
            '[1,{"y":2.5}]',
        ),
        '{"at":"no object","id":""}': (True, "", None),
        '{"at":[{"x":1}],"id":"after"}': (True, "after", None),
        '{"at":"","id":"after"}': (True, "after", None),
        '{"ID":1,"at.x":2,"id":null}': (True, None, None),
        '{"id":1}{"id":2}': (False, None, None),
        '{"id":1}],"closed":true}': (False, None, None),
        '{"id":1}],"more":[': (False, None, None),
        '[{"id":1}]': (False, None, None),
        None: (False, None, None),
    }
    parsed_df = with_fields(
        create_text_df(spark, expected), "text", {"id": "id", "x": "at.x"}
    )
    assert {
        text: tuple(fields) for text, *fields in collect_rows(parsed_df)
    } == expected


def test_strings_only_field_is_null_for_non_string_values(spark):
    expected = {
        '"{}"': "{}",
        '"1.50"': "1.50",
        "{}": None,
        "1.5": None,
        '{"a":1,"a":{"b":2,"b":3},"c":4}': None,
    }
    records_df = create_text_df(spark, expected).withColumn(
        "record", format_string('{"m":%s,"n":"after"}', "text")
    )
    parsed_df = with_fields(
        records_df, "record", {"m": "m", "n": "n"}, strings_only=["m"]
    )
    assert dict(collect_rows(parsed_df.filter("n = 'after'"), "text", "m")) == expected


def test_with_members_preserves_value_text(spark):
    parsed_df = with_members(
        create_text_df(spark, ['{"a":5.10,"b":7,"c":null,"d":{"e":[1.5]},"":false}']),
        "text",
    )
    [(members,)] = collect_rows(parsed_df, "members")
    assert dict(members) == {
        "a": "5.10",
        "b": "7",
        "c": None,
        "d": '{"e":[1.5]}',
        "": "false",
    }


def test_parsers_accept_deep_nesting_and_long_numbers_but_reject_wrapper_injection(
    spark,
):
    nested_array = "[" * 50_000 + "]" * 50_000
    long_number = "9" * 1200
    expected = {
        f'{{"m":{nested_array},"id":"x"}}': (True, "x", None, nested_array),
        f'{{"m":{long_number},"id":{long_number}}}': (
            True,
            long_number,
            None,
            long_number,
        ),
        '{"\\u006D" : "escaped key"}': (True, None, "escaped key", "escaped key"),
        '{"id":"x"},{"logwharf_frame":""}]} junk': (False, None, None, None),
    }
    fields_df = with_fields(
        create_text_df(spark, expected),
        "text",
        {"id": "id", "m": "m"},
        flag="is_read",
        strings_only=["m"],
    )
    parsed_df = with_members(fields_df, "text").filter("is_read = is_record")
    actual = collect_rows(
        parsed_df.filter(col("is_record") == is_json("text")),
        "text",
        "is_record",
        "id",
        "m",
        "members.m",
    )
    assert {text[:30]: tuple(values) for text, *values in actual} == {
        text[:30]: values for text, values in expected.items()
    }


def test_split_json_array_preserves_element_text(spark):
    elements = ['{"z": 1.50, "a": [1e3, {"]": ",\\"["}]}', '"[,"', "null", "[]", "-0"]
    expected = {
        " [\n" + " ,".join(elements) + "] ": elements,
        "[ ]": [],
        **map_to_none("[1,", "[1] x", "{}", "", None),
    }
    assert (
        dict(
            collect_rows(
                create_text_df(spark, expected), "text", split_json_array("text")
            )
        )
        == expected
    )


def test_mask_json_values_preserves_keys_and_types(spark):
    record = {
        'k1": "': '":1,\\',
        "-2": [-1.5e30, "x" * 100_000 + '"\n' * 50_000, {}],
        "3": True,
        "": None,
    }
    [(text,)] = collect_rows(
        create_text_df(spark, [json.dumps(record, indent=1)]),
        mask_json_values(col("text")),
    )
    assert json.loads(text) == {'k1": "': "0", "-2": [0, "0", {}], "3": True, "": None}


def test_all_parsers_match_python_on_fuzzed_json(spark):
    json_type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        type(None): "null",
    }

    def get_expected_type(text):
        try:
            return json_type_names.get(
                type(json.loads(text, parse_constant=int)), "number"
            )
        except ValueError:
            return None

    rng = random.Random(0)
    seed_inputs = [
        '{"id":-1.5e3,"at":{"x":"a\\"b","y":[true,null]}}',
        '{"at":[{"x":1},2],"id":"x"}',
        "[1]",
        "null",
        '""',
    ]
    mutation_tokens = [*"{}[]\",:\\'0 \t\n/", "", "", "NaN", "{}"]
    fuzzed_inputs = set()
    for text in rng.choices(seed_inputs, k=3000):
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(mutation_tokens)
                + text[position + rng.choice([0, 1, 99]) :]
            )
        fuzzed_inputs.add(text)

    parsed_df = with_fields(
        create_text_df(spark, fuzzed_inputs),
        "text",
        {"id": "id", "x": "at.x"},
        flag="has_fields",
    )
    parsed_df = with_variant(with_members(parsed_df, "text"), "text", "value")
    parse_results = collect_rows(
        parsed_df,
        "text",
        "has_fields",
        "is_record",
        is_json("text"),
        json_type(col("value")),
    )
    assert len(parse_results) == len(fuzzed_inputs)
    for text, *actual in parse_results:
        expected_type = get_expected_type(text)
        assert actual == [
            expected_type == "object",
            expected_type == "object",
            expected_type is not None,
            expected_type,
        ], text
