"""Tests for column expressions on known edge cases and against Python's standard parsers."""

import csv
import json
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F

from wardmart.functions import dates, numbers, records, text
from wardmart.mart.models import age_band, cost_band
from wardmart.sources.scratch import create_local_relation

WHITESPACE = [chr(code) for code in range(0x10000) if chr(code).isspace()]

batch_settings = settings(
    max_examples=12, deadline=None, database=None, derandomize=True
)


def text_lists(*fragments: str, longest: int = 10):
    """Return a strategy for lists of strings, each concatenating up to `longest` fragments."""
    string_strategy = st.lists(st.sampled_from(fragments), max_size=longest).map(
        "".join
    )
    return st.lists(string_strategy, min_size=100, max_size=150)


def evaluate_expression(spark, expression: Column, values, data_type="string") -> list:
    """Evaluate an expression over the `value` column and collect the results."""
    df = create_local_relation(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(expression).collect()]


def assert_expression_results(
    spark, expression: Column, cases: dict, data_type="string"
):
    assert (
        dict(
            zip(
                cases,
                evaluate_expression(spark, expression, cases, data_type),
                strict=True,
            )
        )
        == cases
    )


@batch_settings
@given(text_lists(*WHITESPACE, *"a~!é\x00\x7f", "\N{ZERO WIDTH SPACE}", longest=5))
def test_strip_matches_python(spark, values):
    assert evaluate_expression(spark, text.strip("value"), values) == [
        value.strip() for value in values
    ]


def test_strip_preserves_long_inner_whitespace(spark):
    inner = "é" + " " * 500_000 + "é"
    assert evaluate_expression(spark, text.strip("value"), [f"\t{inner}\xa0"]) == [
        inner
    ]


@batch_settings
@given(text_lists(*"aZßẞéÉǆǅİıŉʼﬁЖжª3_'- \t中", "\N{DESERET SMALL LETTER LONG I}"))
def test_case_conversion_matches_python(spark, values):
    for spark_func, python_func in [
        (text.title_case, str.title),
        (text.capitalize, str.capitalize),
    ]:
        assert evaluate_expression(spark, spark_func(F.col("value")), values) == list(
            map(python_func, values)
        )


def test_case_conversion_handles_final_sigma(spark):
    assert_expression_results(
        spark, text.title_case(F.col("value")), {"ΑΣ ΣΑΣΑ": "Ας Σασα"}
    )
    assert_expression_results(spark, text.capitalize(F.col("value")), {"ΑΣ": "Ας"})


def test_clean_text_applies_default_only_to_nulls(spark):
    cases = {None: "Unknown", "": "", " \t": "", "\xa0a b ": "a b"}
    assert_expression_results(spark, text.clean_text("value", "Unknown"), cases)


def test_isin_ignore_case_requires_full_match(spark):
    false_cases = dict.fromkeys([" true", "true\n", "1", "yes", "", None], False)
    cases = {"true": True, "tRUE": True} | false_cases
    assert_expression_results(spark, text.isin_ignore_case("value", "true"), cases)


def test_parse_integer(spark):
    valid_cases = {
        "+7": 7,
        "-3": -3,
        " 45\t": 45,
        "0" * 30 + "1": 1,
        str(-(2**63)): -(2**63),
    }
    invalid_values = ["45.0", "1e3", "1_000", "٤٥", "+", "", str(2**63), None]
    assert_expression_results(
        spark,
        numbers.parse_integer("value"),
        valid_cases | dict.fromkeys(invalid_values),
    )


def test_parse_decimal(spark):
    valid_cases = {
        "1e3": 1000.0,
        ".5": 0.5,
        "750.": 750.0,
        "-2E-1": -0.2,
        "1e-999": 0.0,
        " +1 ": 1.0,
    }
    invalid_values = [
        "1,200",
        "1.5d",
        "nan",
        "inf",
        "1e999",
        "0x1p3",
        ".",
        "1.2.3",
        "e5",
        "",
        None,
    ]
    assert_expression_results(
        spark,
        numbers.parse_decimal("value"),
        valid_cases | dict.fromkeys(invalid_values),
    )


def test_band_upper_bounds_are_exclusive(spark):
    ages = {
        -3: "Paediatric",
        17: "Paediatric",
        18: "Young Adult",
        40: "Middle-Aged",
        60: "Senior",
    }
    costs = {
        -1.0: "Low",
        4999.99: "Low",
        5000.0: "Medium",
        20000.0: "High",
        50000.0: "Critical",
    }
    assert_expression_results(spark, age_band(F.col("value")), ages, "bigint")
    assert_expression_results(spark, cost_band(F.col("value")), costs, "double")


def test_standard_date_parsing_matches_python(spark):
    def parse_with_python(value: str) -> date | None:
        if value.count("/") == 2:
            date_formats = ["%d/%m/%Y", "%m/%d/%Y"]
        else:
            date_formats = ["%Y-%m-%d" if value[:4].isdigit() else "%d-%m-%Y"]
        candidates = []
        for date_format in date_formats:
            try:
                candidates.append(datetime.strptime(value, date_format).date())
            except ValueError:
                candidates.append(None)
        return next(filter(None, candidates), None)

    day_month_values = [
        "0",
        "00",
        "1",
        "02",
        "2",
        "10",
        "12",
        "13",
        "29",
        "30",
        "31",
        "32",
        "001",
    ]
    years = ["0000", "0001", "1582", "1900", "2024", "9999", "24"]
    values = [
        separator.join(parts)
        for separator in "-/."
        for year in years
        for a in day_month_values
        for b in day_month_values
        for parts in [(year, a, b), (a, b, year)]
    ]
    assert evaluate_expression(spark, dates.parse_date(F.col("value")), values) == list(
        map(parse_with_python, values)
    )


def test_parse_date_returns_null_for_malformed_input(spark):
    malformed_values = [
        "2024-01-05 10:00",
        "2024-01-05\n",
        "+2024-01-05",
        "12024-01-05",
        "2024",
        "1/2-2024",
    ]
    invalid_cases = dict.fromkeys([*malformed_values, "２０２４-01-05", "", None])
    assert_expression_results(spark, dates.parse_date(F.col("value")), invalid_cases)


def test_detects_ambiguous_dates(spark):
    cases = {
        "03/04/2024": True,
        "04/04/2024": False,
        "04/13/2024": False,
        "03-04-2024": False,
    }
    assert_expression_results(
        spark, dates.is_ambiguous(F.col("value")), cases | {None: False}
    )


def test_parse_date_with_lenient_formats(spark):
    valid_values = [
        "2024/1/11",
        "11.01.2024",
        "20240111",
        "2024-1-11T",
        "2024-01-11 at\nnoon",
    ]
    invalid_values = [
        "2024111",
        "20241301",
        "00000111",
        "2024-01-11t10",
        "11x01x2024",
        "30.2.2024",
    ]
    cases = dict.fromkeys(valid_values, date(2024, 1, 11)) | dict.fromkeys(
        invalid_values
    )
    assert_expression_results(
        spark, dates.parse_date(F.col("value"), dates.LENIENT_FORMATS), cases
    )


@batch_settings
@given(text_lists('"', '""', '"a"', ",", ",", "a", " ", "\\", "\N{LINE SEPARATOR}"))
def test_csv_splitting_matches_python(spark, lines):
    expected = [next(csv.reader([line])) or [""] for line in lines]
    assert (
        evaluate_expression(spark, records.split_csv(F.col("value")), lines) == expected
    )


def test_long_quoted_csv_field_is_not_truncated(spark):
    line = 'x,"' + 'a,""' * 200_000
    assert evaluate_expression(spark, records.split_csv(F.col("value")), [line]) == [
        ["x", 'a,"' * 200_000]
    ]


@batch_settings
@given(
    text_lists(
        '{"a":"x"}', '{"a":"x"},', "{}", "{},", *'{}[], "', "null", '"a":', longest=4
    )
)
def test_json_object_parsing_matches_python(spark, values):
    def parse_with_python(value: str) -> list | None:
        try:
            items = json.loads(f"[{value}]")
        except ValueError:
            return None
        all_objects = items and all(isinstance(item, dict) for item in items)
        return [(item.get("a"),) for item in items] if all_objects else None

    parsed = evaluate_expression(
        spark, records.parse_json_objects(F.col("value"), ["a"]), values
    )
    assert parsed == [parse_with_python(value) for value in values]


@pytest.mark.parametrize(
    ("value", "expected"),
    [
        (
            '{"a": 123456789012345678901234567890}',
            [("123456789012345678901234567890",)],
        ),
        ('{"a": true, "A": "other", "b": {"a": 1}}', [("true",)]),
        ('{"a": "first", "a": " last\\t"}', [(" last\t",)]),
        ('{"a": "first", "a": null}', [(None,)]),
        # Deliberately malformed.
        ("{'a': 1}", None),
        ('{"a": NaN}', None),
        ('{"a": 01}', None),
        ('{"a": 1,}', None),
        ('{"b": "\t"}', None),
    ],
)
def test_json_parsing_edge_cases(spark, value, expected):
    assert evaluate_expression(
        spark, records.parse_json_objects(F.col("value"), ["a"]), [value]
    ) == [expected]
