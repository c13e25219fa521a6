"""Periodic training of customer models, and batch scoring of current data with the saved models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillbook.models import clusters, outlook
from tillbook.operators import rfm
from tillbook.operators.cleaning import drop_nulls
from tillbook.sources.tables import write_table

OUTLOOK_TABLE = "customer_outlook"


def train_models(lines_df: DataFrame, model_dir: str) -> dict[str, float | None]:
    """Fit and save the churn, spend and cluster models; return the evaluation metrics."""
    churn_result = outlook.predict_churn(lines_df, model_dir)
    spend_result = outlook.predict_spend(lines_df, model_dir)
    customers_df = rfm.compute_customer_rfm(drop_nulls(lines_df, "invoice_date"))
    clusters.fit_clusters(customers_df).save(lines_df.sparkSession, model_dir)
    return churn_result.quality | spend_result.quality


def score_customers(lines_df: DataFrame, model_dir: str, output_dir: str) -> DataFrame:
    """Overwrite and return the clusters and predictions for customers with dated purchases.

    ``sales_at_risk`` is the last half year's spend times the churn probability, used to rank
    customers for retention campaigns. Both it and the probability are null for churned customers.
    """
    customers_df = rfm.compute_customer_rfm(drop_nulls(lines_df, "invoice_date"))
    clustered_df = clusters.Clusters.load(lines_df.sparkSession, model_dir).label(
        customers_df
    )
    scored_df = clustered_df.join(
        outlook.score_with_saved_models(lines_df, model_dir), "customer_id"
    ).select(
        "customer_id",
        "cluster",
        *outlook.SALES_PREDICTION_COLUMNS,
        "churn_probability",
        expr("churn_probability * recent_sales AS sales_at_risk"),
    )
    return write_table(scored_df, output_dir, OUTLOOK_TABLE)
