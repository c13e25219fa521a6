from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import array, expr, timestamp_seconds

from tillbook.functions import dates, spelling
from tillbook.functions.columns import single_row_df
from tillbook.functions.text import tidy
from tillbook.operators import cleaning


@pytest.fixture(params=["spark", "unusual_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def apply_to_texts(session, function, texts):
    df = session.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", function("text")).collect())


def timestamp_literal(text):
    return expr(f"TIMESTAMP_NTZ '{text}'")


def evaluate_expression(session, expression):
    return single_row_df(session, value=expression).first().value


def test_parse_whole_number(session):
    valid = {
        "7": 7,
        " -07 ": -7,
        "+3": 3,
        "9829.0": 9829,
        "5.000 ": 5,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        None,
        "",
        "NA",
        " ",
        "1.5",
        "1.",
        "1e3",
        "12 pcs",
        "\t1",
        "1\n",
        "- 1",
        str(2**63),
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply_to_texts(session, spelling.parse_whole_number, expected) == expected


def test_parse_price_rounds_half_up_and_rejects_invalid_or_overflowing_values(session):
    valid = {
        " 2.5 ": "2.5",
        "1.00005": "1.0001",
        "-1.00005": "-1.0001",
        "0.000049999": "0",
    }
    expected = {text: Decimal(price) for text, price in valid.items()}
    expected |= dict.fromkeys(
        [None, "NaN", "£3.1", "2,55", ".5", "1E2", "99999999.99995"]
    )
    assert apply_to_texts(session, spelling.parse_price, expected) == expected


def test_parse_timestamp_rejects_invalid_dates_but_accepts_dst_gaps(session):
    expected = {
        "2/29/2012 9:15": datetime(2012, 2, 29, 9, 15),
        " 03/11/2012 02:30:07 ": datetime(2012, 3, 11, 2, 30, 7),
    }
    invalid = ["2/30/2012 9:15", "1/1/2012 24:00", "1/1/2012 9:00:60", "0/0/0000 0:00"]
    expected |= dict.fromkeys([None, "pending", "1/1/12 9:00", "1/1/2012", *invalid])
    assert apply_to_texts(session, spelling.parse_timestamp, expected) == expected


def test_parse_text_matches_null_tokens_exactly(spark):
    expected = dict.fromkeys([None, "", "NA", "N/A", "NULL", "NaN"]) | {
        " NA": " NA",
        "na": "na",
    }
    assert apply_to_texts(spark, spelling.parse_text, expected) == expected


def test_elapsed_days_counts_full_days_not_date_boundaries(session):
    across_two_midnights = dates.elapsed_days(
        timestamp_literal("2024-01-01 18:00"), timestamp_literal("2024-01-03 09:00")
    )
    across_dst_change = dates.elapsed_days(
        timestamp_literal("2024-03-10 02:30"), timestamp_literal("2024-03-11 03:00")
    )
    assert evaluate_expression(
        session, array(across_two_midnights, across_dst_change)
    ) == [1, 1]


def test_shift_months_shifts_in_one_step_and_clamps_to_month_end(session):
    shifted = [
        dates.shift_months(timestamp_literal(start), 157)
        for start in ("2012-02-29 10:30", "2011-01-31 10:30")
    ]
    expected = [datetime(2025, 3, 29, 10, 30), datetime(2024, 2, 29, 10, 30)]
    assert evaluate_expression(session, array(*shifted)) == expected


def test_epoch_seconds_round_trip(session):
    seconds = dates.epoch_seconds(timestamp_literal("2024-03-10 02:30:00.000001"))
    assert evaluate_expression(session, seconds) == Decimal("1710037800.000001")
    round_tripped = dates.to_utc_ntz(timestamp_seconds(seconds))
    assert evaluate_expression(session, round_tripped) == datetime(
        2024, 3, 10, 2, 30, 0, 1
    )


def test_tidy_normalizes_case_whitespace_and_unicode(spark):
    expected = {" café\t\r\n mug ": "CAFÉ MUG", "i": "I", "a ": "A "}
    expected |= dict.fromkeys([None, "", " \n"])
    assert apply_to_texts(spark, tidy, expected) == expected


def test_clean_lines_treats_nan_as_null_in_float_columns(spark):
    nan, invoice_date = float("nan"), "1/2/2011 9:00"
    raw_df = spark.createDataFrame(
        [
            (1.0, 2, 1.5, invoice_date),
            (nan, 2, 1.5, invoice_date),
            (3.0, 2, nan, invoice_date),
            (4.0, -1, 1.5, "pending"),
        ],
        "customer_id double, quantity long, unit_price double, invoice_date string",
    )
    assert cleaning.clean_lines(raw_df).collect() == [
        (1.0, 2, 1.5, datetime(2011, 1, 2, 9), 3.0)
    ]


def test_parse_invoice_date_with_custom_format(session):
    raw_df = session.createDataFrame([("10.03.2024 02:30",)], "invoice_date string")
    parsed_df = cleaning.parse_invoice_date(raw_df, "dd.MM.yyyy HH:mm")
    assert parsed_df.first().invoice_date == datetime(2024, 3, 10, 2, 30)
