"""Business rules shared by all jobs."""

from dataclasses import dataclass

# A customer has churned after this many full days without a purchase.
CHURN_DAYS = 180
# A customer is high-value when their spend reaches this percentile of all customers' spend.
HIGH_VALUE_PERCENTILE = 80
# Recency, frequency and monetary value are each scored from 1 to this number.
SCORE_BINS = 5
# The sample size is considered sufficient for analysis above this many clean lines.
MIN_LINE_COUNT = 10_000
# A feed message is on time when it is sent at most this long after its invoice timestamp.
ALLOWED_LATENESS_HOURS = 24

# Customer labels expected by the dashboard.
HIGH_VALUE, STANDARD = "High-Value", "Standard"
CHURNED, ACTIVE = "Churned", "Active"
TOP_SEGMENT = "Top 20% High-Value"
STANDARD_SEGMENT = "Standard Client"
NEW = "New"

# Standard RFM marketing segments, mapped to the recency and frequency scores they cover.
NAMED_SEGMENTS = {
    "Champions": ([5], [4, 5]),
    "Loyal": ([3, 4], [4, 5]),
    "Potential loyalists": ([4, 5], [2, 3]),
    "Newcomers": ([5], [1]),
    "Promising": ([4], [1]),
    "Need attention": ([3], [3]),
    "About to sleep": ([3], [1, 2]),
    "Cannot lose": ([1, 2], [5]),
    "At risk": ([1, 2], [3, 4]),
    "Hibernating": ([1, 2], [1, 2]),
}


@dataclass(frozen=True)
class Preset:
    """Settings for filtering raw lines, shifting their dates and assigning customer labels."""

    name: str
    require_positive_price: bool
    shift_months: int = 0
    churn_days: int = CHURN_DAYS
    percentile: int = HIGH_VALUE_PERCENTILE


# Lines with a customer ID and a positive quantity, regardless of price.
BASIC = Preset("basic", require_positive_price=False)
# Paid sales only: free items and ledger corrections are dropped as well.
PAID = Preset("paid", require_positive_price=True)
# Paid sales from the legacy system, shifted 13 years and 1 month into the reporting period.
SCORED = Preset("scored", require_positive_price=True, shift_months=157)
