"""Resolve sync run defaults and date windows, and match records to their runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger.functions.dates import DEFAULT_DAYS_BACK, lookback_bounds, to_utc_date
from adledger.operators.keyed import lookup_join
from adledger.schemas import DEFAULT_DATASET

RUN_ORDER = ("requested_at", "run_id")

# Number of salt buckets per (run, advertiser) join key, to mitigate skew.
_NUM_SALT_BUCKETS = 16


def fill_request_defaults(requests: DataFrame) -> DataFrame:
    """Fill null sync request options with defaults and derive `date_from` and `date_to`."""
    filled = requests.withColumns(
        {
            "days_back": F.coalesce("days_back", F.lit(DEFAULT_DAYS_BACK)),
            "use_bulk": F.coalesce("use_bulk", F.lit(True)),
            "dataset_id": F.coalesce("dataset_id", F.lit(DEFAULT_DATASET)),
        }
    )
    start_date, end_date = lookback_bounds(
        F.coalesce("last_day", to_utc_date("requested_at")), F.col("days_back")
    )
    return filled.withColumns(
        {"date_from": F.coalesce("first_day", start_date), "date_to": end_date}
    )


def with_run(rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Inner join rows to their sync request on `run_id`, after applying `fill_request_defaults`."""
    return lookup_join(rows, fill_request_defaults(requests), ["run_id"], "inner")


def is_in_sync_window() -> Column:
    """Return whether a record's `date` is between its run's `date_from` and `date_to`."""
    return F.col("date").between(F.col("date_from"), F.col("date_to"))


def flag_listed(rows: DataFrame, listed: DataFrame) -> DataFrame:
    """Add a `listed` flag for whether the row's run lists its advertiser.

    The `listed` DataFrame must hold distinct (run, advertiser) pairs. The join is salted by
    `response_id`, when present, because a single advertiser may account for a large share of rows.
    The pairs are never broadcast: Spark estimates their size from the source files, but exploding
    and salting make them hundreds of times larger.
    """
    join_keys = ["run_id", "advertiser_id"]
    listed_pairs = listed.filter(F.col("advertiser_id").isNotNull()).select(
        *join_keys, F.lit(True).alias("listed")
    )
    if "response_id" in rows.columns:
        rows = rows.withColumn(
            "salt", F.pmod(F.hash("response_id"), F.lit(_NUM_SALT_BUCKETS))
        )
        listed_pairs = listed_pairs.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALT_BUCKETS - 1)))
        )
        join_keys.append("salt")
    flagged = lookup_join(rows, listed_pairs.hint("merge"), join_keys).drop("salt")
    return flagged.withColumn("listed", F.col("listed").isNotNull())
