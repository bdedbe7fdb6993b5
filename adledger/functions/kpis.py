"""Ad delivery totals and the KPI ratios derived from them.

Cost is stored in cents, and unit costs are reported in dollars. Every ratio is a ratio of sums,
and is null when an operand is null or the denominator is zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_PER_DOLLAR = 100

# Maps each total column to the metric column it sums.
TOTAL_COLUMNS = {
    "total_impressions": "impressions",
    "total_clicks": "clicks",
    "total_cost_cents": "cost",
}


def cents_to_dollars(cents: Column) -> Column:
    """Convert cents to dollars."""
    return cents / CENTS_PER_DOLLAR


def cost_per_unit(cost_cents: Column | str, units: Column | str) -> Column:
    """Return the cost per click, conversion or view, in dollars."""
    return cents_to_dollars(F.try_divide(cost_cents, units))


def cost_per_mille(cost_cents: Column | str, impressions: Column | str) -> Column:
    """Return the cost per thousand impressions (CPM), in dollars."""
    return F.try_divide(cost_cents, impressions) * (1000 // CENTS_PER_DOLLAR)


def delivery_totals() -> list[Column]:
    """Return sum aggregates for `TOTAL_COLUMNS`; each is null if it has no non-null inputs."""
    return [
        F.sum(metric_col).alias(total_col)
        for total_col, metric_col in TOTAL_COLUMNS.items()
    ]


def delivery_ratios() -> list[Column]:
    """Derive `ctr` (as a fraction), `cpc_dollars` and `cpm_dollars` from `TOTAL_COLUMNS`."""
    return [
        F.try_divide("total_clicks", "total_impressions").alias("ctr"),
        cost_per_unit("total_cost_cents", "total_clicks").alias("cpc_dollars"),
        cost_per_mille("total_cost_cents", "total_impressions").alias("cpm_dollars"),
    ]
