"""Test the date, amount and CSV functions, using Python's standard library as the reference."""

import csv
import io
import math
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, transform

from orderline.functions import amounts, csv_text, dates
from orderline.schedule import InvalidRunDateError, run_date
from orderline.session import scoped_settings
from tests.builders import create_df

LEAP_DAY = date(2016, 2, 29)


def evaluate_expression(spark, data_type, values, expression):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression("value")).collect()]


def assert_cases(spark, data_type, expression, cases):
    assert (
        dict(zip(cases, evaluate_expression(spark, data_type, cases, expression)))
        == cases
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_dates_are_parsed_strictly(spark, ansi):
    malformed = [
        "2/29/2015",
        "13/1/2015",
        "1/4/15",
        " 1/4/2015",
        "1/4/2015\n",
        "2015-1-4",
        "",
    ]
    invalid_cases = dict.fromkeys(
        [*malformed, "2015-01-04 00:00", "9999-99-99", "1/4/0000", None]
    )
    us_cases = {"2/29/2016": LEAP_DAY, "02/29/2016": LEAP_DAY}
    iso_cases = {"2016-02-29": LEAP_DAY}
    key_cases = {
        20160229: LEAP_DAY,
        **dict.fromkeys([20150229, 160229, 0, -20160229, 2**31 - 1, None]),
    }
    conf_overrides = {
        "spark.sql.ansi.enabled": ansi,
        "spark.sql.session.timeZone": "Pacific/Apia",
    }
    with scoped_settings(spark, conf_overrides):
        assert_cases(
            spark,
            "string",
            dates.us_date,
            {**invalid_cases, **us_cases, **dict.fromkeys(iso_cases)},
        )
        assert_cases(
            spark,
            "string",
            dates.iso_date,
            {**invalid_cases, **iso_cases, **dict.fromkeys(us_cases)},
        )
        assert_cases(
            spark, "string", dates.line_date, {**invalid_cases, **us_cases, **iso_cases}
        )
        assert_cases(spark, "int", dates.key_date, key_cases)


@pytest.mark.parametrize(
    "text", ["2015-02-30", "20150104", "2015-W01-1", "../x", "", None]
)
def test_malformed_run_date_is_rejected(text):
    with pytest.raises(InvalidRunDateError):
        run_date(text)


def test_parse_amount_accepts_only_finite_decimal_numbers(spark):
    valid_cases = dict.fromkeys(["12.5", " 12.5 ", "+12.5", "1.25e+01", "012.50"], 12.5)
    invalid_inputs = [
        "NaN",
        "Infinity",
        "1e999",
        "$5",
        "1,234.5",
        "5d",
        "0x1p3",
        ".",
        "",
        "\t1",
        None,
    ]
    cases = {**valid_cases, "-3.": -3.0, ".5": 0.5, **dict.fromkeys(invalid_inputs)}
    assert_cases(spark, "string", amounts.parse_amount, cases)


def test_rounds_half_away_from_zero(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        2.675: 2.68,
        0.004: 0.0,
        0.125: 0.13,
        1e300: 1e300,
    }
    assert_cases(spark, "double", amounts.rounded, cases)


def test_total_skips_null_and_non_finite_amounts_and_preserves_precision(spark):
    groups = {
        "none": [None, math.nan, math.inf],
        "huge": [1e20, 0.01, -1e20, -math.inf],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    totals_df = (
        create_df(spark, "name string, x double", rows)
        .groupBy("name")
        .agg(amounts.total("x"))
    )
    assert dict(totals_df.collect()) == {"none": None, "huge": 0.01}


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(-(10**8), 10**8), min_size=1), min_size=30, max_size=40
    )
)
def test_totals_equal_decimal_arithmetic(spark, groups):
    rows = [
        (group_id, thousandths / 1000)
        for group_id, group in enumerate(groups)
        for thousandths in group
    ]
    totals_df = (
        create_df(spark, "number int, x double", rows)
        .groupBy("number")
        .agg(amounts.total("x"))
    )
    cent = Decimal("0.01")
    expected = [
        float((Decimal(sum(group)) / 1000).quantize(cent, ROUND_HALF_UP))
        for group in groups
    ]
    assert dict(totals_df.collect()) == dict(enumerate(expected))


def parse_csv(text):
    return transform(
        csv_text.split_records(text), lambda record: csv_text.fields(record)
    )


def test_csv_parsing_matches_stdlib_for_all_short_inputs(spark):
    tokens = ["a", ",", '"', "\n", "\r\n"]
    texts = [
        "".join(sequence)
        for size in range(7)
        for sequence in product(tokens, repeat=size)
    ]
    for text, records in zip(
        texts, evaluate_expression(spark, "string", texts, parse_csv), strict=True
    ):
        assert records == [row for row in csv.reader(io.StringIO(text)) if row], repr(
            text
        )


def test_extract_field_matches_stdlib(spark):
    def extract_first_fields(record):
        return array(*[csv_text.extract_field(record, index) for index in range(4)])

    records = [
        "".join(chars) for size in range(1, 8) for chars in product('a,"', repeat=size)
    ]
    cases = {
        record: [*next(csv.reader([record])), "", "", ""][:4] for record in records
    }
    assert_cases(
        spark,
        "string",
        extract_first_fields,
        cases | {'"a\n,b",c': ["a\n,b", "c", "", ""]},
    )


def test_megabyte_field_is_parsed_without_truncation(spark):
    field = 'x"\\,\n' * 200_000
    text = 'a,"' + field.replace('"', '""') + '",b'
    assert evaluate_expression(spark, "string", [text], parse_csv) == [
        [["a", field, "b"]]
    ]


def test_only_valid_utf8_is_decoded(spark):
    malformed = dict.fromkeys(
        [b"\xff", b"\xc0\xaf", b"\xed\xa0\x80", b"\xe2\x82", b"\xe9"]
    )
    cases = {"é😀".encode(): "é😀", b"\xef\xbb\xbfa": "a", b"": "", **malformed}
    assert_cases(spark, "binary", csv_text.utf8_text, cases)
