"""Test report query plans for column pruning, predicate pushdown and a single table scan."""

import re

import pytest

from tillbook.plans.catalog import discover_reports


def get_invoice_line_scans(spark, data_root, report_name):
    report_df = discover_reports()[report_name].run(spark, str(data_root / "sf0.001"))
    plan = spark._jvm.PythonSQLUtils.explainString(
        report_df._jdf.queryExecution(), "formatted"
    )
    return [block for block in plan.split("\n\n") if "invoice_lines.parquet" in block]


@pytest.mark.parametrize(
    ("name", "extra_columns"),
    [
        ("total_sales", set()),
        ("top_products", {"stock_code"}),
        ("monthly_sales_growth", {"invoice_no", "invoice_date"}),
        ("quarterly_sales", {"invoice_date"}),
        ("daily_sales_trend", {"invoice_date"}),
        ("daily_churn_trend", {"invoice_date"}),
        ("customer_sales_bridge", {"invoice_date"}),
        ("year_end_uplift", {"stock_code", "invoice_date"}),
    ],
)
def test_scan_prunes_columns_and_pushes_down_cleaning_filters(
    spark, data_root, name, extra_columns
):
    (scan,) = get_invoice_line_scans(spark, data_root, name)
    columns = set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))
    assert columns == {"customer_id", "quantity", "unit_price"} | extra_columns
    for pushed_filter in (
        "IsNotNull(customer_id)",
        "GreaterThan(quantity,0)",
        "GreaterThan(unit_price,0",
    ):
        assert pushed_filter in scan


@pytest.mark.parametrize(
    "name",
    [
        "cleaning_audit",
        "null_counts",
        "approx_raw_profile",
        "invoice_consistency_audit",
    ],
)
def test_audits_scan_once(spark, data_root, name):
    assert len(get_invoice_line_scans(spark, data_root, name)) == 1
