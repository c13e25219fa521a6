"""Test list prices and the calculations that depend on them against hand-computed cases."""

from datetime import date, datetime

from tests.compare import assert_same_rows
from tests.shops import make_line, raw_lines, create_cleaned_lines_df
from tillbook.operators import prices, returns, sales


def make_price_line(product, month, day, price, year=2023, **fields):
    invoice_date = datetime(year, month, day)
    return make_line(
        price=price,
        stock_code=product,
        invoice_date=invoice_date,
        invoice_no=str(invoice_date),
        **fields
    )


def test_flags_data_entry_errors_but_not_campaign_or_regular_prices(spark):
    # A November campaign discounts A and B from 10 to 6, along with RARE's only line that month.
    rows = [
        make_price_line(
            product, month, day, 6 if month == 11 and day > 1 and product != "C" else 10
        )
        for product in "ABC"
        for month in range(8, 13)
        for day in (1, 10, 20, 28)
    ]
    rows += [make_price_line("A", 11, 10, 10), make_price_line("RARE", 11, 10, 6)]
    rows += [make_price_line("RARE", month, 5, 10) for month in (1, 6)]
    # D has a permanent price increase in late September.
    rows += [
        make_price_line("D", 9, 1, 2),
        make_price_line("D", 9, 2, 2),
        make_price_line("D", 9, 29, 4),
    ]
    rows += [make_price_line("D", 10, 1, 4), make_price_line("D", 10, 2, 4)]
    rows += [make_price_line("RARE", 3, 5, 100, quantity=2)]
    rows += [make_price_line("A", 9, 2, 6), make_price_line("B", 11, 20, "0.6")]
    mispriced_df = prices.find_mispriced_lines(create_cleaned_lines_df(spark, rows))
    expected = [("RARE", 100, 10, 180), ("A", 6, 10, -4), ("B", 0.6, 10, -9.4)]
    columns = ("stock_code", "unit_price", "list_price", "excess")
    assert_same_rows(mispriced_df.select(*columns).collect(), expected)
    periods = prices.build_price_history(create_cleaned_lines_df(spark, rows)).collect()
    assert sorted(row.stock_code for row in periods) == [
        "A",
        "B",
        "C",
        "D",
        "D",
        "RARE",
    ]


def test_single_outlier_does_not_start_price_period(spark):
    rows = [
        make_price_line("A", month, 1, price)
        for month, price in enumerate([2, 2, 200, 2, 3, 3, 9], 1)
    ]
    rows += [
        make_price_line("B", month, 1, price)
        for month, price in enumerate([2, 200, 2], 1)
    ]
    rows.append(rows[2])
    expected = [
        ("A", date(2023, 1, 1), date(2023, 5, 1), 2, None),
        ("A", date(2023, 5, 1), None, 3, 50.0),
        ("B", date(2023, 1, 1), None, 2, None),
    ]
    assert_same_rows(
        prices.build_price_history(create_cleaned_lines_df(spark, rows)).collect(),
        expected,
    )


def test_returned_free_items_are_not_excess_returns(spark):
    purchase_rows = [
        make_line(1, 0, 0, quantity=5),
        make_line(2, 0, None, quantity=5),
        make_line(3, 0, quantity=2),
    ]
    return_rows = [make_line(customer, 1, quantity=-5) for customer in (1, 2, 3)]
    lines_df = raw_lines(
        spark, [*purchase_rows, *return_rows, make_line(3, 2, quantity=9)]
    )
    assert returns.find_excess_returns(lines_df).collect() == [(3, 5, 3, 1)]


def test_price_volume_mix_components_sum_to_year_over_year_sales_change(spark):
    prior_year_rows = [
        make_price_line("A", 1, 1, 2, quantity=10),
        make_price_line("B", 1, 1, 4, quantity=10),
    ]
    prior_year_rows += [
        make_price_line("OLD", 1, 1, 7),
        make_price_line(None, 1, 1, 5),
        make_price_line("A", 2, 1, 8),
    ]
    current_year_rows = [
        make_price_line("A", 1, 1, 3, 2024, quantity=10),
        make_price_line("B", 1, 1, 4, 2024, quantity=30),
    ]
    current_year_rows += [
        make_price_line("NEW", 1, 1, 9, 2024),
        make_price_line(None, 1, 1, 1, 2024),
        make_price_line("A", 3, 1, 6, 2024),
    ]
    lines_df = create_cleaned_lines_df(spark, prior_year_rows + current_year_rows)
    actual = prices.compute_price_volume_mix(lines_df).collect()
    expected = [
        (date(2024, 1, 1), 160, 10.0, 60.0, 20.0, 9, 72, 7, -4),
        (date(2024, 2, 1), 0, 0.0, 0.0, 0.0, 0, 8, 8, 0),
        (date(2024, 3, 1), 6, 0.0, 0.0, 0.0, 6, 0, 0, 0),
    ]
    assert_same_rows(actual, expected)
    monthly_totals = dict(sales.aggregate_monthly_sales(lines_df).collect())
    for month, _, price, volume, mix, new, _, dropped, uncoded in actual:
        yoy_change = monthly_totals.get(month, 0) - monthly_totals.get(
            month.replace(year=2023), 0
        )
        assert price + volume + mix + float(new - dropped + uncoded) == yoy_change
