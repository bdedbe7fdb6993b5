"""Predicates on the pagination status of landed response pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from adledger.sources.graphql import FINISHED, UNBROKEN


def is_pagination_truncated() -> Column:
    """Return whether a page is the last one of a request whose pagination stopped early."""
    return F.coalesce(~F.col("walk").isin(*UNBROKEN), F.lit(False))


def is_pagination_complete() -> Column:
    """Return whether pagination finished on this page. Unpaginated responses count as complete."""
    return F.coalesce(F.col("walk") == FINISHED, F.lit(True))
