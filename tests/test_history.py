from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

from tests.compare import assert_same_rows
from tests.shops import MICROSECOND, timestamp_at, make_line, create_cleaned_lines_df
from tillbook.jobs.history import SNAPSHOT_TABLE, backfill_monthly_scores
from tillbook.operators import retention
from tillbook.operators.snapshots import LABEL_PAIRS, project_label_mix


def test_purchase_exactly_at_churn_threshold_extends_active_period(spark):
    rows = [
        make_line(1, 0),
        make_line(1, 180),
        make_line(2, 0),
        make_line(2, invoice_date=timestamp_at(180) + MICROSECOND),
    ]
    history_df = retention.status_history(
        create_cleaned_lines_df(spark, [*rows, make_line(3, 360), make_line(4, None)])
    )
    assert sorted(history_df.collect()) == [
        (1, timestamp_at(0), timestamp_at(360), "Active"),
        (1, timestamp_at(360), None, "Churned"),
        (2, timestamp_at(0), timestamp_at(180), "Active"),
        (2, timestamp_at(180), timestamp_at(180) + MICROSECOND, "Churned"),
        (2, timestamp_at(180) + MICROSECOND, None, "Active"),
        (3, timestamp_at(360), None, "Active"),
    ]


def test_backfill_rerun_writes_only_missing_incomplete_and_open_months(spark, tmp_path):
    initial_rows = [
        make_line(customer, day, customer)
        for customer in (1, 2, 3)
        for day in (0, 10, 40, 70)
    ]
    backfill_monthly_scores(create_cleaned_lines_df(spark, initial_rows), str(tmp_path))
    table_path = tmp_path / SNAPSHOT_TABLE
    january_files = sorted(table_path.glob("month=2023-01-01/*.parquet"))
    # Simulate a run that failed while committing the February partition.
    for path in list((table_path / "month=2023-02-01").iterdir()):
        path.unlink()

    lines_df = create_cleaned_lines_df(
        spark, [*initial_rows, make_line(4, 75, 9), make_line(1, 200)]
    )
    resumed_df = backfill_monthly_scores(lines_df, str(tmp_path))
    assert_same_rows(
        resumed_df.collect(),
        backfill_monthly_scores(lines_df, f"{tmp_path}/new").collect(),
    )
    assert sorted(table_path.glob("month=2023-01-01/*.parquet")) == january_files
    assert {row.month for row in resumed_df.collect()} == {
        date(2023, m, 1) for m in (1, 2, 3, 4, 8)
    }


def reference_labels(rows):
    spend, last_purchase = Counter(), {}
    for row in sorted(rows, key=lambda row: row.invoice_date):
        spend[row.customer_id] += Fraction(row.sales)
        last_purchase[row.customer_id] = row.invoice_date
    sorted_spend = sorted(spend.values())
    index, remainder = divmod(4 * (len(sorted_spend) - 1), 5)
    spend_p80 = (
        sorted_spend[index]
        + (sorted_spend[index + (remainder > 0)] - sorted_spend[index]) * remainder / 5
    )
    churn_cutoff = max(last_purchase.values()) - timedelta(days=180)
    return {
        customer: (
            "High-Value" if spend[customer] >= spend_p80 else "Standard",
            "Churned" if last_purchase[customer] <= churn_cutoff else "Active",
        )
        for customer in spend
    }


def test_label_projection_matches_reference_markov_chain(spark, awkward_rows):
    lines_df = create_cleaned_lines_df(spark, awkward_rows["invoice_lines"])
    rows_with_month = [
        (12 * row.invoice_date.year + row.invoice_date.month, row)
        for row in lines_df.filter("invoice_date IS NOT NULL").collect()
    ]
    months = range(
        min(m for m, _ in rows_with_month), max(m for m, _ in rows_with_month) + 1
    )
    states = [
        reference_labels([row for m, row in rows_with_month if m <= month])
        for month in months
    ]
    transitions = Counter(
        (old[c], new[c]) for old, new in zip(states, states[1:]) for c in old
    )
    origin_totals = Counter(origin for origin, _ in transitions.elements())

    def transition_probability(origin, target):
        return (
            transitions[origin, target] / origin_totals[origin]
            if origin_totals[origin]
            else origin == target
        )

    label_mix, expected = Counter(states[-1].values()), []
    for months_ahead in range(13):
        expected += [
            (months_ahead, *pair, float(label_mix[pair])) for pair in LABEL_PAIRS
        ]
        label_mix = {
            t: sum(label_mix[o] * transition_probability(o, t) for o in LABEL_PAIRS)
            for t in LABEL_PAIRS
        }
    assert_same_rows(project_label_mix(lines_df).collect(), expected)


def test_label_projection_is_constant_without_observed_transitions(spark):
    projection_df = project_label_mix(
        create_cleaned_lines_df(spark, [make_line(1), make_line(2, price=5)])
    )
    final_month_rows = projection_df.filter(
        "months_ahead = 12 AND customers > 0"
    ).collect()
    assert sorted(final_month_rows) == [
        (12, "High-Value", "Active", 1),
        (12, "Standard", "Active", 1),
    ]
