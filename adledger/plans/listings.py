"""Read advertiser listings and log warnings for skipped or truncated data."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.operators.listings import LISTING_LIMIT, cap_advertisers, explode_listings
from adledger.sources.scratch import stash_measured, create_scratch_dir

log = logging.getLogger(__name__)


def scan_with_warning(listings: DataFrame) -> DataFrame:
    """Every entry of every usable listing, after logging how many listings are not usable."""
    entries, stats = stash_measured(
        explode_listings(listings),
        create_scratch_dir(listings.sparkSession, "advertisers"),
        unusable=F.count_if(~F.col("usable")),
    )
    if stats["unusable"]:
        log.warning("%d advertiser listings are not usable", stats["unusable"])
    return entries.filter(F.isnotnull("position")).drop("usable")


def cap_with_warning(listings: DataFrame, limit: int = LISTING_LIMIT) -> DataFrame:
    """Apply `cap_advertisers`, logging a warning if the limit drops any entries."""
    dropped_count = F.when(
        (F.col("entry_no") == 1) & (F.col("left_out") > 0), F.col("left_out")
    )
    capped, drop_stats = stash_measured(
        cap_advertisers(listings, limit),
        create_scratch_dir(listings.sparkSession, "advertisers"),
        runs=F.count(dropped_count),
        entries=F.sum(dropped_count),
    )
    if drop_stats["runs"]:
        log.warning(
            "the limit of %d cuts off %d entries in %d runs",
            limit,
            drop_stats["entries"],
            drop_stats["runs"],
        )
    return capped
