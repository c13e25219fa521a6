import csv
import gzip
import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows
from tests.shops import (
    HEADER,
    to_csv_bytes,
    make_large_csv_with_stray_quote,
    make_line,
    raw_lines,
    create_cleaned_lines_df,
)
from tillbook import rules
from tillbook.jobs import basic, dashboard, scored
from tillbook.jobs.profile import run_profile
from tillbook.operators import rfm
from tillbook.operators.cleaning import clean_lines
from tillbook.schema import DataQualityError, SchemaError
from tillbook.sources import tables
from tillbook.sources.exports import read_export, write_export
from tillbook.sources.frame_dump import cast_frame_dump
from tillbook.sources.raw_csv import read_raw_csv

# Synthetic export. Customers 2 and 3 are one minute apart on either side of the churn threshold,
# and the lines with the latest dates are all dropped by cleaning.
SAMPLE_CSV = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A1,"CAFÉ MUG, 7"" TALL",2,1/31/2011 10:30,5.00,1,France
1001,B2,LAMP,1,1/31/2011 10:30,20.00,1,France
1002,A1,MUG,4,12/9/2011 12:00,5.00,1,France
1003,B2,LAMP,1,6/13/2011 12:01,20.00,2,Spain
1004,C3,RUG,1,6/13/2011 12:00,30.00,3,Spain
1005,C3,RUG,2,11/1/2011 9:00,30.00,4,Norway
1005,C3,RUG,2,11/1/2011 9:00,30.00,4,Norway
1006,B2,LAMP,2,12/1/2010 8:26,20.00,5.0,France
1007,D4,GIFT,1,12/5/2011 15:00,0.00,5,France
1008,A1,MUG,2,9/15/2011 18:00,5.00,6,Norway
1009,B2,LAMP,3,10/20/2011 11:00,20.00,7,Spain
1010,C3,RUG,1,11/25/2011 16:45,30.00,7,Spain
C1011,B2,LAMP,-1,12/20/2011 9:00,20.00,2,Spain
1012,A1,MUG,0,12/21/2011 9:00,5.00,8,France
1013,C3,RUG,5,12/22/2011 9:00,30.00,,Norway
1014,D4,GIFT,1,8/1/2011 9:00,,9,Spain
"""


@pytest.fixture
def export(tmp_path):
    def write_csv(text=SAMPLE_CSV):
        path = tmp_path / "raw export.csv"
        path.write_bytes(text.encode("ISO-8859-1"))
        return str(path)

    return write_csv


def read_exported_records(export_dir):
    records = []
    for part in sorted(export_dir.glob("*.csv")):
        with part.open(encoding="UTF-8", newline="") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def test_scored_job(spark, export, tmp_path):
    output_dir = tmp_path / "not" / "there" / "yet"
    result = scored.run_scored(spark, export(), str(output_dir), strict=True)
    assert result.report == scored.ScoredReport(16, 11, {}, [])
    assert sorted(result.customers.collect()) == [
        (1, 1, 2, 50, 5, 5, 4, "Standard", "Active"),
        (2, 180, 1, 20, 2, 1, 1, "Standard", "Active"),
        (3, 181, 1, 30, 1, 1, 2, "Standard", "Churned"),
        (4, 40, 1, 120, 4, 2, 5, "High-Value", "Active"),
        (5, 375, 1, 40, 1, 3, 3, "Standard", "Churned"),
        (6, 86, 1, 10, 3, 4, 1, "Standard", "Active"),
        (7, 15, 2, 90, 5, 5, 5, "High-Value", "Active"),
    ]
    assert ",".join(read_exported_records(output_dir / scored.CUSTOMER_EXPORT)[0]) == (
        "CustomerID,Recency,Frequency,Monetary,R_Score,F_Score,M_Score,Is_Top_20,Status"
    )
    first_record = read_exported_records(output_dir / scored.LINE_EXPORT)[0]
    assert (
        ",".join(first_record) == SAMPLE_CSV.splitlines()[0] + ",Sales,Is_Top_20,Status"
    )
    assert first_record["Description"] == 'CAFÉ MUG, 7" TALL'
    assert first_record["InvoiceDate"] == "2024-02-29 10:30:00.000000"
    for name, df in (
        (scored.CUSTOMER_EXPORT, result.customers),
        (scored.LINE_EXPORT, result.lines),
    ):
        assert_same_rows(
            read_export(spark, str(output_dir), name, df.schema).collect(), df.collect()
        )


def test_basic_rules_keep_zero_price_lines_and_do_not_shift_dates(spark, export):
    customers = rfm.build_basic_customers(
        clean_lines(read_raw_csv(spark, export()), rules.BASIC)
    )
    high_value = "Top 20% High-Value"
    standard = "Standard Client"
    assert sorted(customers.collect()) == [
        (1, 1, 2, 50, 50, 25, 0, standard),
        (2, 179, 1, 20, 20, 20, 0, standard),
        (3, 180, 1, 30, 30, 30, 0, standard),
        (4, 39, 1, 120, 120, 120, 0, high_value),
        (5, 4, 2, 40, 40, 20, 0, standard),
        (6, 85, 1, 10, 10, 10, 0, standard),
        (7, 14, 2, 90, 90, 45, 0, high_value),
        (9, 131, 1, 0, 0, 0, 0, standard),
    ]


def test_columns_are_resolved_by_name_and_extra_columns_pass_through(
    spark, export, tmp_path
):
    header = "CustomerID,Sales.Rep,UnitPrice,Quantity,unreadable,InvoiceDate,InvoiceNo"
    text = f'{header}\r\n7," a\r\nb\\",1.5,2,kept,1/2/2011 9:00,007\r\n\r\n'
    scored.run_scored(spark, export(text), str(tmp_path))
    (record,) = read_exported_records(tmp_path / scored.LINE_EXPORT)
    assert ",".join(record) == f"{header},Sales,Is_Top_20,Status"
    actual = (
        record["Sales.Rep"],
        record["unreadable"],
        record["InvoiceNo"],
        record["Sales"],
    )
    assert actual == (" a\r\nb\\", "kept", "007", "3.0000")


def test_reads_directory_with_mixed_line_endings_and_compression(
    spark, awkward_rows, tmp_path
):
    header = ["Line.No", *HEADER]
    records = [list(r.values()) for r in awkward_rows["csv_lines"]]
    records += [[], [-1, "short"]]
    (tmp_path / "plain.csv").write_bytes(to_csv_bytes([header, *records]))
    mixed_dir = tmp_path / "mixed"
    mixed_dir.mkdir()
    (mixed_dir / "a b.csv").write_bytes(to_csv_bytes([header, *records[:100]]))
    (mixed_dir / "c.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes([header, *records[100:200]], "\r\n"))
    )
    (mixed_dir / "d%.csv").write_bytes(to_csv_bytes([header, *records[200:]], "\r\n"))
    rows = read_raw_csv(spark, str(mixed_dir)).collect()
    assert len(rows) == 401
    assert_same_rows(rows, read_raw_csv(spark, str(tmp_path / "plain.csv")).collect())


@pytest.mark.parametrize("multi_line", [True, False])
def test_unescaped_quote_in_large_file_drops_no_records(spark, tmp_path, multi_line):
    (tmp_path / "large.csv").write_bytes(make_large_csv_with_stray_quote(230_000))
    lines = read_raw_csv(spark, str(tmp_path), multi_line).filter("customer_id = 7")
    assert dict(lines.groupBy("description").count().collect()) == {
        "MUG": 229_999,
        'FRAME 7" TALL': 1,
    }


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_rejects_files_with_mismatched_headers(spark, tmp_path, ending):
    (tmp_path / "a").write_bytes(to_csv_bytes([HEADER, ["1"] * 8]))
    (tmp_path / "b").write_bytes(to_csv_bytes([HEADER[::-1], ["1"] * 8], ending))
    with pytest.raises(Exception, match="header"):
        read_raw_csv(spark, str(tmp_path)).collect()


def test_iso_date_format_produces_same_exports(unusual_spark, export, tmp_path):
    def to_iso_timestamp(match):
        return str(datetime.strptime(match[0], "%m/%d/%Y %H:%M"))

    # The added line's timestamp falls in a DST gap in the session time zone.
    original_csv = SAMPLE_CSV + "1015,A1,MUG,1,3/13/2011 2:30,5.00,6,Norway\n"
    iso_csv = re.sub(r"\d+/\d+/\d+ [\d:]+", to_iso_timestamp, original_csv)
    options = {"strict": True}
    scored.run_scored(
        unusual_spark, export(original_csv), f"{tmp_path}/original", **options
    )
    with pytest.raises(DataQualityError, match="'invoice_date': 17"):
        scored.run_scored(unusual_spark, export(iso_csv), f"{tmp_path}/iso", **options)

    options["date_format"] = "yyyy-MM-dd HH:mm:ss"
    dates = dashboard.run_date_check(
        unusual_spark, export(iso_csv), f"{tmp_path}/iso", **options
    )
    first_purchase = datetime(2024, 4, 13, 2, 30)
    last_purchase = datetime(2024, 10, 15, 18)
    assert dates.filter("customer_id = 6").collect() == [
        (6, 2, 0, first_purchase, last_purchase, 86, "Active")
    ]
    for name in (scored.CUSTOMER_EXPORT, scored.LINE_EXPORT):
        outputs = (
            read_exported_records(tmp_path / run / name) for run in ("iso", "original")
        )
        assert_same_rows(
            *([record.values() for record in records] for records in outputs)
        )


def test_schema_error_names_missing_column(spark, export, tmp_path):
    with pytest.raises(SchemaError, match="CustomerID"):
        scored.run_scored(
            spark, export(SAMPLE_CSV.replace("CustomerID", "Buyer")), str(tmp_path)
        )


@pytest.mark.parametrize(
    ("text", "problem", "report"),
    [
        (
            SAMPLE_CSV + "1015,A1,MUG,12 pcs,2/30/2011 9:00,NA,guest,Spain\n",
            "unreadable values",
            scored.ScoredReport(
                17, 11, {"quantity": 1, "invoice_date": 1, "customer_id": 1}, []
            ),
        ),
        (
            "\n".join(SAMPLE_CSV.splitlines()[:3]),
            "coinciding score edges",
            scored.ScoredReport(2, 2, {}, ["recency", "frequency", "monetary"]),
        ),
    ],
    ids=["unreadable", "coinciding"],
)
def test_data_quality_issues_are_reported_and_fail_strict_mode(
    spark, export, tmp_path, text, problem, report
):
    output_dir = tmp_path / "out"
    with pytest.raises(DataQualityError, match=problem):
        scored.run_scored(spark, export(text), str(output_dir), strict=True)
    assert not output_dir.exists()
    assert (
        scored.run_scored(
            spark, export(text), str(output_dir), export_lines=False
        ).report
        == report
    )


def test_rerun_overwrites_partial_export(spark, export, tmp_path):
    # Simulate the partial output of an interrupted run.
    export_dir = tmp_path / scored.CUSTOMER_EXPORT
    committed_task_dir = export_dir / "_temporary" / "0" / "task_1_m_000000"
    committed_task_dir.mkdir(parents=True)
    for stale_file in (export_dir / "part-7.csv", committed_task_dir / "part-8.csv"):
        stale_file.write_text("CustomerID\n99\n")
    with pytest.raises(FileNotFoundError):
        read_export(spark, str(tmp_path), scored.CUSTOMER_EXPORT, spark.range(0).schema)

    scored.run_scored(spark, export(), str(tmp_path), export_lines=False)
    assert sorted(
        record["CustomerID"] for record in read_exported_records(export_dir)
    ) == list("1234567")


def test_export_round_trips_edge_case_values(unusual_spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        '"',
        '""',
        "a\\",
        '\\"',
        "a\r\nb",
        "\r",
        "\n",
        "#",
        "\0",
        "NA",
        "🎁",
    ]
    timestamps = [datetime(2024, 3, 10, 2, 30, 0, 1), datetime(1, 1, 1), None]
    rows = [
        make_line(
            invoice_no=text,
            description="x" * 9_000,
            country=text,
            invoice_date=timestamp,
        )
        for text in texts
        for timestamp in timestamps
    ]
    lines = raw_lines(unusual_spark, rows)
    write_export(lines, str(tmp_path), "lines", single_file=True)
    assert len(list((tmp_path / "lines").glob("*.csv"))) == 1
    reloaded = read_export(unusual_spark, str(tmp_path), "lines", lines.schema)
    assert_same_rows(reloaded.collect(), lines.collect())


def test_basic_job(spark, awkward_shop, awkward_rows, tmp_path):
    result = basic.run_basic(
        spark, tables.table_path(awkward_shop, "frame_lines"), str(tmp_path)
    )
    assert (result.raw_lines, result.clean_lines) == (
        len(awkward_rows["frame_lines"]),
        result.lines.count(),
    )
    headers = {
        basic.CUSTOMER_EXPORT: "CustomerID,Recency,Frequency,Monetary,Customer_LTV,"
        "Average_Order_Value,Is_Churned,Segment",
        basic.LINE_EXPORT: "InvoiceNo,StockCode,Quantity,InvoiceDate,UnitPrice,CustomerID,"
        "Sales,Segment,Is_Churned",
    }
    for (name, header), df in zip(headers.items(), (result.customers, result.lines)):
        assert ",".join(read_exported_records(tmp_path / name)[0]) == header
        reloaded = read_export(spark, str(tmp_path), name, df.schema)
        assert_same_rows(reloaded.collect(), df.collect())


def test_cast_frame_dump_validates_schema(spark, awkward_shop):
    dump = tables.frame_lines(spark, awkward_shop)
    with pytest.raises(SchemaError, match="stock_code"):
        cast_frame_dump(dump.drop("stock_code"))
    with pytest.raises(SchemaError, match="quantity"):
        cast_frame_dump(dump.withColumn("quantity", lit("two")))


def test_dashboard_kpi_cards(spark, export, tmp_path):
    cards = dashboard.run_cards(spark, export(), str(tmp_path)).collect()
    assert_same_rows(
        cards, [(360, 9, 40.0, 200 / 7, date(2025, 1, 1), -1300 / 15, "down")]
    )


@pytest.mark.parametrize(
    ("listed", "problem"),
    [
        ([(1, 5)], "exactly once"),
        ([(1, 5), (2, 7), (2, 0)], "exactly once"),
        ([(1, 7), (2, 5)], "differs"),
    ],
)
def test_reconcile_rejects_inconsistent_exports(spark, listed, problem):
    lines = create_cleaned_lines_df(
        spark, [make_line(1, price=5), make_line(2, price=7)]
    )
    rows = [(customer_id, Decimal(spend)) for customer_id, spend in listed]
    customers = spark.createDataFrame(rows, "customer_id long, monetary decimal(38,4)")
    with pytest.raises(DataQualityError, match=problem):
        dashboard.reconcile(lines, customers)


def test_profile_job(spark, export):
    profile = run_profile(spark, export())
    assert profile.columns[:2] == ["invoice_no", "stock_code"]
    assert [
        row["invoice_no"] for row in profile.first_rows
    ] == "1001 1001 1002 1003 1004".split()
    report = {row[:3]: row.value for row in profile.report.collect()}
    statistics = ("count", "mean", "std", "min", "p25", "p50", "p75", "max")
    assert [
        report["summary", "quantity", name] for name in statistics
    ] == pytest.approx([16, 1.6875, 1.447699, -1, 1, 1.5, 2, 5])
    assert report["missing", "customer_id", "percent"] == 6.25
    assert [report["box", "quantity", n] for n in ("low_whisker", "high_whisker")] == [
        0,
        3,
    ]
    assert report["top_customers", "4", "sales"] == 120


def test_win_back_audience_lists_churned_high_value_customers(spark, tmp_path):
    rows = [make_line(n, 400) for n in range(10, 17)]
    rows += [
        make_line(1, 0, 50),
        make_line(2, 0, 40, stock_code="RUG"),
        make_line(2, 1, 40, country=None),
    ]
    dashboard.export_win_back_audience(
        create_cleaned_lines_df(spark, rows), str(tmp_path)
    )
    records = read_exported_records(tmp_path / dashboard.AUDIENCE_EXPORT)
    actual = sorted(
        (r["priority"], r["CustomerID"], r["Country"], r["StockCode"]) for r in records
    )
    assert actual == [("1", "2", "Norway", "MUG"), ("2", "1", "Norway", "MUG")]
