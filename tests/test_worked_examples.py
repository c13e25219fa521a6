"""Report tests on a 12-line synthetic dataset with hand-calculated expected results.

Customer 1 spends 90 across four days and is the only high-value customer. Customer 2 spends 20 in
January and has churned. Customer 3 spends 10 in February, churns, and spends 5 on the last day.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from math import sqrt

import pytest

from tests.compare import assert_same_rows
from tests.shops import (
    timestamp_at,
    make_line,
    make_message,
    create_cleaned_lines_df,
    write_shop_tables,
)
from tillbook.operators import markets
from tillbook.plans.catalog import discover_reports


def make_date(month, day=1):
    return date(2023, month, day)


def make_noon_timestamp(month, day=1):
    return datetime(2023, month, day, 12)


def make_example_line(
    invoice_no,
    customer_id,
    month,
    day,
    stock_code,
    quantity,
    price,
    country,
    description=None,
):
    fields = dict(
        invoice_no=invoice_no,
        stock_code=stock_code,
        description=description,
        country=country,
    )
    return make_line(
        customer_id,
        0,
        price,
        quantity=quantity,
        invoice_date=make_noon_timestamp(month, day),
        **fields,
    )


LINES = [
    make_example_line("1", 1, 1, 1, "A", 2, 10, "Norway", "red  mug"),
    make_example_line("1", 1, 1, 1, "B", 2, 5, "Norway"),
    make_example_line("2", 1, 2, 1, "A", 1, 10, "Norway", "Red Mug "),
    make_example_line("3", 1, 6, 1, "A", 1, 10, "Peru", "cup"),
    make_example_line("4", 1, 10, 1, "A", 5, 8, "Norway"),
    *[make_example_line("5", 2, 1, 11, "B", 2, 5, "Peru")] * 2,
    make_example_line("6", 3, 2, 1, "A", 1, 10, "Peru"),
    make_example_line("7", 3, 10, 1, "B", 1, 5, "Peru"),
    make_example_line("7", None, 10, 1, "B", 1, 5, "Peru"),
    make_example_line("C8", 1, 6, 4, "A", -1, 10, "Peru"),
    make_example_line("9", 4, 6, 4, "B", 1, 0, "Peru"),
]
FEED = [
    *[make_message(1, 0, day=-1 / 24)] * 2,
    make_message(2, 0, day=-2),
    make_message(3, 0, day=1),
    make_message(4, 0, day=None),
]
HALF_YEAR = timedelta(days=180)

# Report name -> (SQL filter, expected rows).
EXPECTED = {
    "top_countries": ("true", [(1, "Norway", 80.0, 64.0), (2, "Peru", 45.0, 36.0)]),
    "market_monthly_growth": (
        "month(month) IN (2, 3) OR (month(month) = 6 AND rank = 1)",
        [
            ("Norway", make_date(2), 10.0, -200 / 3, 1),
            ("Peru", make_date(2), 10.0, -50.0, 1),
            ("Norway", make_date(3), 0.0, -100.0, 1),
            ("Peru", make_date(3), 0.0, -100.0, 1),
            ("Peru", make_date(6), 10.0, None, 1),
        ],
    ),
    "top_products_per_market": (
        "country = 'Peru'",
        [
            ("Peru", "High-Value", 1, "A", 10.0, 1),
            ("Peru", "Standard", 1, "B", 25.0, 2),
            ("Peru", "Standard", 2, "A", 10.0, 1),
        ],
    ),
    "market_rfm_scores": (
        "true",
        [
            ("Norway", 1, 1, 3, 80.0, 5, 1, 1, "High-Value"),
            ("Peru", 1, 123, 1, 10.0, 3, 1, 1, "Standard"),
            ("Peru", 2, 264, 1, 20.0, 1, 3, 5, "High-Value"),
            ("Peru", 3, 1, 2, 15.0, 5, 5, 3, "Standard"),
        ],
    ),
    "churn_by_market": (
        "true",
        [
            ("Norway", "High-Value", 1, 0, 0.0, 0.0),
            ("Peru", "Standard", 2, 1, 50.0, 20.0),
        ],
    ),
    "market_seasonality": (
        "country = 'Norway' AND month_of_year IN (2, 3, 10)",
        [
            ("Norway", 2, 28, 10 / 28, 10 / 28 * 274 / 80),
            ("Norway", 3, 31, 0.0, 0.0),
            ("Norway", 10, 1, 40.0, 137.0),
        ],
    ),
    "rolling_active_customers": (
        "country = 'Peru' AND day IN ('2023-02-07', '2023-02-08', '2023-02-10')",
        [
            ("Peru", make_date(2, 7), 1, 2, 2),
            ("Peru", make_date(2, 8), 0, 2, 2),
            ("Peru", make_date(2, 10), 0, 1, 2),
        ],
    ),
    "top_products": (
        "rank = 2",
        [("sales", 2, "B", 35.0, 7), ("units", 2, "B", 35.0, 7)],
    ),
    "year_end_uplift": (
        "true",
        [("A", 2023, 40.0, 50.0, 2.4, -20.0), ("B", 2023, 5.0, 30.0, 0.5, 0.0)],
    ),
    "product_sales_trend": (
        "true",
        [("A", 10, 9.0, 25 / 82.5), ("B", 10, 3.5, -112.5 / 82.5)],
    ),
    "product_abc_xyz": (
        "true",
        [
            ("A", 90.0, 72.0, "A", sqrt(2.4), "Z"),
            ("B", 35.0, 100.0, "A", sqrt(3.21) / 0.7, "Z"),
        ],
    ),
    "product_name_catalog": ("true", [("A", "RED MUG", 2, 6), ("B", None, 0, 6)]),
    "product_return_rates": (
        "true",
        [("A", 10, 1, 1, 10.0, 10.0), ("B", 8, 0, 0, 0.0, 0.0)],
    ),
    "return_matching": (
        "true",
        [("C8", 1, "A", make_noon_timestamp(6, 4), -1, make_noon_timestamp(6), 1, 3)],
    ),
    "restated_monthly_sales": (
        "month(month) = 6",
        [(make_date(6), 10.0, 10.0, 10.0, 0.0)],
    ),
    "cleaning_audit": (
        "true",
        [("basic", 12, 1, 1, 0, 10, 4, False), ("scored", 12, 1, 1, 1, 9, 3, False)],
    ),
    "monthly_quality_trend": (
        "month(month) > 2",
        [(make_date(6), 3, 0, 1, 1, 1, 0.0), (make_date(10), 3, 1, 0, 0, 2, 10.0)],
    ),
    "duplicate_line_audit": (
        "true",
        [("5", "B", None, 2, make_noon_timestamp(1, 11), 5, 2, "Peru", 2, 10.0)],
    ),
    "invoice_consistency_audit": ("true", []),
    "guest_sales_recovery": ("true", [(3, 1, 1, 5.0)]),
    "feed_lateness_audit": (
        "true",
        [(timestamp_at(0).date(), 4, 1, 1, 1, 1, 88_200.0, 171_108.0)],
    ),
    "dashboard_filter_cube": (
        "grouped_by IN ('total', 'country,status')",
        [
            ("total", None, None, None, None, 125.0, 7, 3, 125 / 7),
            ("country,status", None, "Norway", None, "Active", 80.0, 3, 1, 80 / 3),
            ("country,status", None, "Peru", None, "Active", 25.0, 3, 2, 25 / 3),
            ("country,status", None, "Peru", None, "Churned", 20.0, 1, 1, 20.0),
        ],
    ),
    "customer_status_history": (
        "customer_id != 2",
        [
            (1, make_noon_timestamp(1), None, "Active"),
            (3, make_noon_timestamp(2), make_noon_timestamp(2) + HALF_YEAR, "Active"),
            (3, make_noon_timestamp(2) + HALF_YEAR, make_noon_timestamp(10), "Churned"),
            (3, make_noon_timestamp(10), None, "Active"),
        ],
    ),
    "daily_churn_trend": (
        "newly_churned + won_back > 0",
        [
            (make_date(7, 10), 3, 0, 1, 1, 0, 100 / 3),
            (make_date(7, 31), 3, 0, 2, 1, 0, 200 / 3),
            (make_date(10), 3, 0, 1, 0, 1, 100 / 3),
        ],
    ),
    "churn_threshold_sweep": (
        "limit_days IN (120, 240, 270)",
        [
            (120, 1, 100 / 3, 3, 75.0),
            (240, 1, 100 / 3, 1, 50.0),
            (270, 0, 0.0, 0, None),
        ],
    ),
    "purchase_rhythm": (
        "true",
        [(1, 4, 120.0, 122, 0, False), (3, 2, 242.0, 242, 0, False)],
    ),
    "repeat_purchase_survival": (
        "true",
        [(make_date(1), 31, 3, 1, 2 / 3), (make_date(1), 242, 2, 1, 1 / 3)],
    ),
    "cohort_retention_value": (
        "age_months = 1",
        [
            (make_date(1), 1, 2, 1, 10.0, 50.0, 30.0),
            (make_date(2), 1, 1, 0, 0.0, 0.0, 10.0),
        ],
    ),
    "customer_sales_bridge": (
        "month(month) IN (2, 3, 10)",
        [
            (make_date(2), 20.0, 10.0, 0.0, 0.0, 20.0, 20.0),
            (make_date(3), 0.0, 0.0, 0.0, 0.0, 0.0, 20.0),
            (make_date(10), 45.0, 0.0, 45.0, 0.0, 0.0, 0.0),
        ],
    ),
    "entry_product_retention": (
        "true",
        [("A", 2, 100.0, 0.0, 52.5), ("B", 2, 50.0, 50.0, 55.0)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    data_dir = write_shop_tables(
        tmp_path_factory.mktemp("worked"), invoice_lines=LINES, line_feed=FEED
    )

    def run_report(name):
        return (
            discover_reports()[name]
            .run(spark, data_dir)
            .filter(EXPECTED[name][0])
            .collect()
        )

    with ThreadPoolExecutor(8) as pool:
        yield {name: pool.submit(run_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(name, outcomes):
    assert_same_rows(outcomes[name].result(), EXPECTED[name][1])


def test_order_anomalies_use_same_weekday_baseline(spark):
    orders_by_day = {day: 3 for day in range(0, 63, 7)} | {56: 11}
    lines_df = create_cleaned_lines_df(
        spark,
        [
            make_line(n, day)
            for day, count in orders_by_day.items()
            for n in range(count)
        ],
    )
    assert markets.detect_order_anomalies(lines_df).collect() == [
        ("Norway", timestamp_at(56).date(), 11, 3, 4.0)
    ]


def test_reports_shared_invoice_number_and_recurring_purchase(spark, tmp_path):
    rows = [make_line(1, day) for day in (0, 20, 40)] + [
        make_line(2, 50, invoice_no="1-40", country=None)
    ]
    data_dir = write_shop_tables(tmp_path, invoice_lines=rows)
    report_names = ("invoice_consistency_audit", "reorder_reminders")
    run_audit, run_reminders = (discover_reports()[name].run for name in report_names)
    assert run_audit(spark, data_dir).collect() == [
        ("1-40", 2, 2, 1, 2, timestamp_at(40), timestamp_at(50))
    ]
    assert run_reminders(spark, data_dir).collect() == [
        (1, "MUG", 3, timestamp_at(40).date(), 20, timestamp_at(60).date())
    ]
