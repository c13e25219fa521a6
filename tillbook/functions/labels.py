"""Column expressions for customer labels."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from tillbook import rules
from tillbook.functions.columns import as_column
from tillbook.functions.dates import elapsed_days


def recency(last_purchase: Column | str, max_timestamp: Column | str) -> Column:
    """Count full days from the last purchase to the snapshot, one day after ``max_timestamp``."""
    return elapsed_days(last_purchase, max_timestamp) + 1


def has_churned(
    recency_days: Column | str = "recency", churn_days: int = rules.CHURN_DAYS
) -> Column:
    """Check whether recency exceeds the churn threshold. Null recency counts as not churned."""
    return coalesce(as_column(recency_days) > churn_days, lit(False))


def churn_status_label(is_churned: Column | str) -> Column:
    """Map the churn flag to 'Churned' or 'Active'."""
    return when(as_column(is_churned), rules.CHURNED).otherwise(rules.ACTIVE)


def segment_label(is_high_value: Column | str) -> Column:
    """Map the high-value flag to 'High-Value' or 'Standard'."""
    return when(as_column(is_high_value), rules.HIGH_VALUE).otherwise(rules.STANDARD)


def segment(is_high_value: Column | str) -> Column:
    """Map the high-value flag to the segment label used in the basic export."""
    return when(as_column(is_high_value), rules.TOP_SEGMENT).otherwise(
        rules.STANDARD_SEGMENT
    )
