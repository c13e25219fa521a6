from datetime import date

import pytest

from tests.compare import assert_same_rows
from tests.shops import to_arrow_table, timestamp_at, make_line, make_message, raw_lines
from tillbook import schema
from tillbook.jobs import star_schema
from tillbook.jobs.consolidate import ConsolidatedLines, LoadReport
from tillbook.schema import DataQualityError

JANUARY = date(2023, 1, 1)


def table(spark, rows, table_schema):
    return spark.createDataFrame(to_arrow_table(rows, table_schema), table_schema)


def test_reloading_source_overwrites_only_its_own_lines(spark, tmp_path):
    consolidated = ConsolidatedLines(spark, str(tmp_path))
    values = [(1.00005, 7.0), (float("nan"), 7.5), (1e30, None)]
    rows = [
        make_line(invoice_no=5, unit_price=price) | {"customer_id": customer_id}
        for price, customer_id in values
    ]
    report = consolidated.load_dump(
        "dump", table(spark, rows, schema.FRAME_LINES_SCHEMA)
    )
    assert report == LoadReport("dump", 3, {"unit_price": 1, "customer_id": 1})
    csv_df = table(
        spark, [{"quantity": "two", "unit_price": "NA"}], schema.CSV_LINES_SCHEMA
    )
    assert consolidated.load_csv_fields("old", csv_df).unconverted == {"quantity": 1}

    consolidated.load_history("history", raw_lines(spark, [make_line(1, 40)]))
    consolidated.load_history("history", raw_lines(spark, [make_line(1, 0, 3)] * 2))
    expected = [
        ("dump", JANUARY, 3, 1, 1, 1, 1, 1.0001),
        ("history", JANUARY, 2, 2, 1, 1, 1, 6.0),
        ("old", None, 1, 0, 0, 0, 0, 0.0),
    ]
    assert_same_rows(consolidated.control_totals().collect(), expected)


def test_load_with_row_count_mismatch_is_rejected_and_not_visible(spark, tmp_path):
    consolidated = ConsolidatedLines(spark, str(tmp_path))
    # Deliberately invalid: the same message ID is delivered with two different payloads.
    messages = table(
        spark, [make_message(1, 0, 7), make_message(1, 0, 8)], schema.LINE_FEED_SCHEMA
    )
    with pytest.raises(DataQualityError, match="has 1 lines, but 2"):
        consolidated.load_feed("feed", messages)
    assert consolidated.lines().isEmpty()


def test_incremental_loads_preserve_keys_across_failures_and_retries(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(lines):
        raise OSError("made-up failure")

    warehouse = star_schema.StarSchema(spark, str(tmp_path))
    history = raw_lines(
        spark, [make_line(1, 0, 2), make_line(2, None, stock_code=None, country=None)]
    )
    warehouse.load_history(history)
    feed_rows = [make_message(1, 300, 1, 0, 3)] * 2 + [
        make_message(2, 300, 3, 300, 9, stock_code="CUP")
    ]
    messages = table(spark, feed_rows, schema.LINE_FEED_SCHEMA)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(star_schema, "_calendar", simulate_failure)
        warehouse.load_feed(messages, 0)
    with pytest.raises(ValueError, match="unfinished"):
        warehouse.load_feed(messages, 1)
    for batch_id in (0, 0, 1):
        warehouse.load_feed(messages, batch_id)
    warehouse.load_history(history)

    expected = [
        ("1-0", timestamp_at(0).date(), 1, "MUG", "Norway", 1, 1, 2, 5),
        ("2-None", None, 2, None, None, 0, 0, 1, 1),
        ("3-300", timestamp_at(300).date(), 3, "CUP", "Norway", 2, 1, 1, 9),
    ]
    assert_same_rows(warehouse.sales().collect(), expected)
    customers = warehouse.dimensions()["customer_id"].select(
        "customer_id", "monetary", "status"
    )
    assert sorted(customers.collect()) == [
        (1, 5, "Churned"),
        (2, 1, "Active"),
        (3, 9, "Active"),
    ]

    warehouse.markets.append(spark.sql("SELECT 1L AS market_key, 'Peru' AS country"), 9)
    with pytest.raises(DataQualityError, match="'market_key': 1"):
        warehouse.check()
