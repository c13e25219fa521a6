import pyarrow.parquet as pq
import pytest

from tests.shops import (
    HEADER,
    to_arrow_table,
    to_csv_bytes,
    make_line,
    make_message,
    write_shop_tables,
)
from tillbook import schema
from tillbook.cli import main

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    return main([str(arg) for arg in args])


def test_basic_job_runs_on_synthetic_data(spark, tmp_path):
    assert run("synthesize", tmp_path / "dump", "--rows", 2_000) == 0
    assert run("basic", tmp_path / "dump", tmp_path) == 0
    assert spark.read.csv(f"{tmp_path}/basic_customers", header=True).count() == 9


def test_profile_dump_runs_on_synthetic_data(tmp_path, capsys):
    assert run("synthesize", tmp_path / "dump", "--rows", 2_000) == 0
    assert run("profile-dump", tmp_path / "dump") == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|shape|table|rows|2000.0|" in stdout
        and "|summary|quantity|min|-5.0|" in stdout
    )


def test_profile_accepts_date_format(tmp_path, capsys):
    csv_path = tmp_path / "export.csv"
    csv_path.write_bytes(
        to_csv_bytes([HEADER, ["1", "A", "", "2", " 31.01.2011 ", "1", "7", ""]])
    )
    assert run("profile", csv_path, "--date-format", "dd.MM.yyyy") == 0
    assert "|missing|invoice_date|count|0.0|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_strict_mode_fails_with_error_message(tmp_path, capsys):
    csv_path = tmp_path / "export.csv"
    csv_path.write_bytes(
        to_csv_bytes([HEADER, ["1", "A", "", "two", "", "1", "7", ""]])
    )
    assert run("scored", csv_path, tmp_path, "--strict", "--no-multi-line") == 1
    assert "unreadable values: {'quantity': 1}" in capsys.readouterr().err


def test_options_override_default_rules(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    records = [[n, "A", "", 1, f"1/{10 * n}/2011 9:00", n, n, ""] for n in (1, 2, 3)]
    csv_path.write_bytes(to_csv_bytes([HEADER, *records]))
    options = "--shift-months", 0, "--churn-days", 15, "--percentile", 50
    assert run("scored", csv_path, tmp_path, *options) == 0
    lines = spark.read.csv(f"{tmp_path}/scored_lines", header=True)
    assert sorted(
        lines.selectExpr("left(InvoiceDate, 10)", "Is_Top_20", "Status").collect()
    ) == [
        ("2011-01-10", "Standard", "Churned"),
        ("2011-01-20", "High-Value", "Active"),
        ("2011-01-30", "High-Value", "Active"),
    ]
    with pytest.raises(SystemExit):
        run("scored", csv_path, tmp_path, "--percentile", 120)


def test_saved_models_score_unseen_customers(data_root, tmp_path):
    assert (
        run(
            "train", data_root / "sf0.01" / "invoice_lines.parquet", tmp_path / "models"
        )
        == 0
    )
    rows = [
        *[make_line(1, day, 50) for day in range(0, 401, 10)],
        make_line(2, 250, 50),
        make_line(3, 0, 50),
    ]
    input_path = f"{write_shop_tables(tmp_path / 'shop', invoice_lines=rows)}/invoice_lines.parquet"
    assert run("predict", input_path, tmp_path / "models", tmp_path) == 0
    scored = pq.read_table(tmp_path / "customer_outlook").sort_by("customer_id")
    active, at_risk, churned = scored.to_pylist()
    assert active["churn_probability"] < 0.2 and at_risk["churn_probability"] > 0.5
    assert active["predicted_sales"] > at_risk["predicted_sales"]
    assert active["cluster"] > churned["cluster"]
    assert at_risk["sales_at_risk"] == pytest.approx(50 * at_risk["churn_probability"])
    assert churned["churn_probability"] is None


def test_report_is_listed_printed_and_written(tmp_path, capsys):
    data_dir = write_shop_tables(
        tmp_path / "shop", invoice_lines=[make_line(1), make_line(2, 200)]
    )
    assert run("list-reports") == 0
    assert "customer_status_history: Every customer's" in capsys.readouterr().out
    assert run("report", "customer_status_history", data_dir, "--output", tmp_path) == 0
    assert "Churned" in capsys.readouterr().out
    assert pq.read_table(tmp_path / "status_history").num_rows == 3


def test_follow_feed_bootstraps_from_history(tmp_path, capsys):
    history_path = f"{write_shop_tables(tmp_path / 'shop', invoice_lines=[make_line(1)])}/invoice_lines.parquet"
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    pq.write_table(
        to_arrow_table([make_message(1, 200, 2, 200)], schema.LINE_FEED_SCHEMA),
        input_dir / "0.parquet",
    )
    assert (
        run(
            "follow-feed",
            input_dir,
            tmp_path,
            "--job",
            "customers",
            "--history",
            history_path,
        )
        == 0
    )
    assert "Churned" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run(
            "follow-feed",
            input_dir,
            tmp_path,
            "--job",
            "daily-kpis",
            "--history",
            history_path,
        )
