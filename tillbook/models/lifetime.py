"""Estimate each customer's probability of being active and their remaining lifetime value.

A fixed churn threshold treats weekly and yearly buyers the same. The BG/NBD model (Fader, Hardie
and Lee, "Counting Your Customers the Easy Way", 2005) compares inactivity with the customer's own
purchase rate: each customer visits at a constant rate and may churn permanently after any visit.
The gamma-gamma model (same authors, "RFM and CLV", 2005) shrinks a customer's spend per visit
towards the population mean, with stronger shrinkage for customers with fewer visits.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from tillbook.models.likelihood import log_gamma, maximise_likelihood
from tillbook.models.outlook import aggregate_visits
from tillbook.sources.scratch import materialize

# Daily visit rates are Gamma(r, alpha) and churn probabilities are Beta(a, b). Following Batislam,
# Denizel and Filiztekin (2007), customers may also churn immediately after their first visit.
_LOG_ODDS_CHURNED = "(ln(a / (b + repeats)) + (r + repeats) * ln((alpha + tenure_days) / (alpha + active_days)))"
_BG_NBD_LOG_LIKELIHOOD = f"""count * (
    {log_gamma("r + repeats")} - {log_gamma("r")}
    + r * ln(alpha) - (r + repeats) * ln(alpha + tenure_days)
    + {log_gamma("a + b")} - {log_gamma("b")}
    + {log_gamma("b + repeats + 1")} - {log_gamma("a + b + repeats + 1")}
    + greatest({_LOG_ODDS_CHURNED}, 0) + log1p(exp(-abs({_LOG_ODDS_CHURNED}))))"""

# Spend per visit is Gamma(p, v), and v is Gamma(1 + q, g) across customers, so the mean is finite.
_GAMMA_GAMMA_LOG_LIKELIHOOD = f"""
    {log_gamma("p * visits + q + 1")} - {log_gamma("p * visits")} - {log_gamma("q + 1")}
    - (q + 1) * log1p(sales / g) - p * visits * log1p(g / sales)"""

# Number of terms of the power series in z needed for a truncation error of about 1e-9.
_SERIES_TERMS = "int(30 - 21 / ln(z))"


def build_purchase_histories(lines: DataFrame) -> DataFrame:
    """Materialize each customer's ``visits``, ``sales``, and days since first and last visit."""
    histories = aggregate_visits(lines).groupBy("customer_id")
    histories = histories.agg(
        count("*").alias("visits"),
        F.sum("sales").cast("double").alias("sales"),
        F.max("days_ago").alias("tenure_days"),
        F.min("days_ago").alias("silent_days"),
    )
    return materialize(histories)


def _with_repeat_purchase_features(histories: DataFrame) -> DataFrame:
    return histories.selectExpr(
        "*", "visits - 1 AS repeats", "tenure_days - silent_days AS active_days"
    )


@dataclass(frozen=True)
class LifetimeModel:
    """Fitted BG/NBD and gamma-gamma parameters, keyed by their conventional symbols."""

    parameters: dict[str, float]

    @classmethod
    def fit(cls, histories: DataFrame) -> "LifetimeModel":
        """Fit both models to all customers, grouping identical histories for the BG/NBD fit."""
        history_counts = (
            _with_repeat_purchase_features(histories)
            .groupBy("repeats", "active_days", "tenure_days")
            .count()
        )
        bg_nbd_params = maximise_likelihood(
            materialize(history_counts),
            _BG_NBD_LOG_LIKELIHOOD,
            dict(r=1, alpha=60, a=1, b=3),
        )
        (geomean_spend,) = histories.agg(expr("exp(avg(ln(sales / visits)))")).first()
        gamma_gamma_params = maximise_likelihood(
            histories, _GAMMA_GAMMA_LOG_LIKELIHOOD, dict(p=2, q=2, g=geomean_spend or 1)
        )
        return cls(bg_nbd_params | gamma_gamma_params)

    def predict(self, histories: DataFrame, horizon_days: int = 365) -> DataFrame:
        """Add each customer's ``alive_probability``, ``expected_visits`` within the horizon,
        expected ``visit_value``, and ``remaining_value`` (the product of the last two).
        """
        # Evaluate the hypergeometric series for expected visits using Euler's transformation, so
        # it converges quickly and cannot overflow for frequent buyers.
        term_ratio = (
            "(a + b - r + j) * (a - 1 + j) / ((a + b + repeats + j) * (j + 1)) * z"
        )
        series = f"aggregate(sequence({_SERIES_TERMS}, 0), 1D, (rest, j) -> 1 + {term_ratio} * rest)"
        visits_if_alive = (
            f"(a + b + repeats) / (a - 1) * (1 - pow(1 - z, a - 1) * {series})"
        )
        # Avoid the formula's removable singularity at a = 1.
        a = self.parameters["a"]
        parameters = self.parameters | {"a": 1.0001 if abs(a - 1) < 1e-4 else a}
        return (
            _with_repeat_purchase_features(histories)
            .withColumns({name: lit(value) for name, value in parameters.items()})
            .withColumn(
                "z",
                expr(f"{horizon_days:d} / (alpha + tenure_days + {horizon_days:d})"),
            )
            .withColumn(
                "alive_probability", expr(f"1 / (1 + exp({_LOG_ODDS_CHURNED}))")
            )
            .selectExpr(
                *histories.columns,
                "alive_probability",
                f"alive_probability * {visits_if_alive} AS expected_visits",
                "p * (g + sales) / (p * visits + q) AS visit_value",
            )
            .withColumn("remaining_value", expr("expected_visits * visit_value"))
        )
