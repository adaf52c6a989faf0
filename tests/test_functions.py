"""Tests for column expressions. The malformed lines and values are synthetic test data."""

import itertools
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_proportion_close, values
from tillhouse.functions import measures, text
from tillhouse.functions.csv_fields import (
    first_validation_error,
    split_fields,
    cast_fields,
)
from tillhouse.functions.draws import RowRandomGenerator
from tillhouse.model import MEMBERS, Table
from tillhouse.session import create_report_df


def evaluate(spark, expression, inputs, data_type="string"):
    return values(
        create_report_df(spark, [(value,) for value in inputs], f"value {data_type}"),
        expression,
    )


def reference_split_fields(line: str) -> list[str] | None:
    fields = [""]
    state = "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "plain"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(7)
        for chars in itertools.product('a",\\', repeat=length)
    ]
    assert evaluate(spark, split_fields(F.col("value")), lines) == [
        reference_split_fields(line) for line in lines
    ]


def test_split_fields_handles_very_long_lines(spark):
    lines = ['"' + 'ab""' * 200_000 + '",x', '"a",' * 50_000, '"' + "x" * 1_000_000]
    assert evaluate(spark, split_fields(F.col("value")), lines) == [
        ['ab"' * 200_000, "x"],
        ["a"] * 50_000 + [""],
        None,
    ]


@pytest.mark.parametrize(
    ("kind", "fitting", "unfit"),
    [
        (
            "int",
            {"007": 7, "-2147483648": -(2**31), "-0": 0},
            [
                "2147483648",
                "+1",
                " 1",
                "1 ",
                "1\n",
                "1.0",
                "1e3",
                "-",
                "\N{ARABIC-INDIC DIGIT ONE}",
                "NA",
            ],
        ),
        (
            "bigint",
            {"9223372036854775807": 2**63 - 1, "0" * 30 + "1": 1},
            ["9223372036854775808", "1L"],
        ),
        (
            "double",
            {"-1.5": -1.5, "3": 3.0},
            [".5", "5.", "1e3", "Infinity", "9" * 400],
        ),
        (
            "decimal(5,2)",
            {"999.99": Decimal("999.99"), "0" * 50 + "5.5": Decimal("5.50")},
            ["1000", "1.234", "1,5"],
        ),
        (
            "date",
            {
                "2024-02-29": date(2024, 2, 29),
                "0001-01-01": date.min,
                "1582-10-10": date(1582, 10, 10),
            },
            ["2023-02-29", "2024-1-1", "0000-01-01", "2024-01-01 00:00:00"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-03-10",
                "2024-03-10T02:30:00",
                "2024-03-10 24:00:00",
                "2024-03-10 23:59:60",
            ],
        ),
        ("string", {"na": "na", " NULL": " NULL", " ": " "}, list(text.NULL_MARKERS)),
    ],
)
def test_cast_fields_accepts_only_strict_formats(spark, kind, fitting, unfit):
    cast_col = cast_fields("array(value)", Table("any", {"typed": kind}, required=()))[
        "typed"
    ]
    assert evaluate(spark, cast_col, [*fitting, *unfit]) == [
        *fitting.values(),
        *[None] * len(unfit),
    ]


def test_reports_first_validation_error_per_line(spark):
    expected = {
        "1,2024-01-01,2,M,50+,both,1,2024-01-02": None,
        '"1",2024-01-01,2,NA,,"",1,null': None,
        '1,2024-01-01,2,"M,50+,both,1,': "unreadable",
        "1,2024-01-01,2,M,50+,both,1": "wrong_field_count",
        "1,NA,x,M,50+,both,1,": "missing_registered_on",
        "1,2024-01-01,x,M,50+,both,,": "bad_city_id",
        "1,2024-01-01,2,M,50+,both,1,yesterday": "bad_last_purchase_on",
    }
    fields = [reference_split_fields(line) for line in expected]
    assert evaluate(
        spark, first_validation_error("value", MEMBERS), fields, "array<string>"
    ) == list(expected.values())


def test_barcode_check_digits(spark):
    codes = ["4006381333931", "0012345678905", "0000000000000", "9780306406157"]
    assert evaluate(spark, text.ean13_check_digit("value"), codes) == [
        int(code[-1]) for code in codes
    ]


def test_hour_of_day_parses_only_valid_hh_mm_times(spark):
    hours = {
        "00:00": 0,
        "23:59": 23,
        "24:00": None,
        "12:60": None,
        "9:05": None,
        "09:05\n": None,
        None: None,
    }
    assert evaluate(spark, text.hour_of_day(F.col("value")), hours) == list(
        hours.values()
    )


def test_net_amount_preserves_decimal_precision(spark):
    sales = [
        (3, Decimal("0.01"), Decimal("33.33")),
        (2**31 - 1, Decimal("9999999999999999.99"), Decimal(0)),
    ]
    df = create_report_df(
        spark,
        sales,
        "quantity int, unit_price decimal(18,2), discount_pct decimal(5,2)",
    )
    assert values(df, measures.net_amount()) == [
        Decimal("0.020001"),
        Decimal("21474836469999999978525163.53"),
    ]


def test_totals_match_decimal_sum_even_on_integer_overflow(spark):
    prices = map(
        Decimal,
        (
            "0.01",
            "-123.45",
            "9223372036854.77",
            "9223372036854.78",
            "9999999999999999.99",
        ),
    )
    sales = itertools.product(
        (-7, 1, 2**31 - 1), prices, map(Decimal, ("0", "33.33", "999.99"))
    )
    df = create_report_df(
        spark,
        sales,
        "quantity int, unit_price decimal(18,2), discount_pct decimal(5,2)",
    )
    totals_df = df.rollup("unit_price").agg(
        (measures.total_net_amount() == F.sum(measures.net_amount())).alias("is_same"),
        (
            measures.total_net_amount() + measures.total_discount()
            == F.expr("sum(quantity * unit_price)")
        ).alias("adds_up"),
    )
    assert set(values(totals_df, F.expr("is_same AND adds_up"))) == {True}


def test_within_tolerance_bounds_are_inclusive(spark):
    df = create_report_df(
        spark,
        [(count, 700) for count in (692, 693, 707, 708, None)],
        "actual bigint, expected bigint",
    )
    assert values(df, measures.within_tolerance("actual", "expected", 0.01)) == [
        False,
        True,
        True,
        False,
        None,
    ]


def test_random_integers_are_uniform_and_independent(spark):
    sample_size = 60_000
    rng = RowRandomGenerator(42, "table", F.col("id"))
    other_rngs = [
        RowRandomGenerator(43, "table", F.col("id")),
        RowRandomGenerator(42, "other", F.col("id")),
    ]
    columns = [
        rng.integer("a", -1, 1),
        rng.integer("b", 0, 1),
        *[other.integer("a", 0, 1) for other in other_rngs],
    ]
    counts = Counter(map(tuple, spark.range(sample_size).select(*columns).collect()))
    assert set(counts) == set(itertools.product((-1, 0, 1), (0, 1), (0, 1), (0, 1)))
    for count in counts.values():
        assert_proportion_close(count, sample_size, 1 / len(counts))


def test_random_dates_and_decimals_exclude_upper_bound(spark):
    ids_df = spark.range(500)
    rng = RowRandomGenerator(1, "table", F.col("id"))
    days = set(values(ids_df, rng.day("day", date(2024, 2, 28), date(2024, 3, 1))))
    assert days == {date(2024, 2, 28), date(2024, 2, 29)}
    assert set(values(ids_df, rng.hundredths("price", 0.1, 0.12))) == {
        Decimal("0.10"),
        Decimal("0.11"),
    }
