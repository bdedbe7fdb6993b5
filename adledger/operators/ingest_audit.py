"""Audit reports for landed sync data: counts, scope, changes, API errors and schema drift."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, VariantType

from adledger import schemas
from adledger.functions.dates import truncate_to_utc_hour
from adledger.functions.numbers import zero_if_null, to_amount
from adledger.operators.documents import prune_schema
from adledger.operators.keyed import get_latest_per_key, lookup_join
from adledger.operators.listings import get_listed_advertisers
from adledger.operators.metrics import classify_metric_casts
from adledger.operators.records import (
    FETCH_ORDER,
    is_valid_record,
    is_first_response_row,
    sound_records,
    explode_records,
)
from adledger.operators.responses import (
    OK,
    classify,
    decode_responses,
    status_count_aggregates,
)
from adledger.operators.runs import RUN_ORDER, flag_listed, is_in_sync_window, with_run


def summarize_runs(
    requests: DataFrame, listings: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count each run's advertisers, responses by status, records and distinct keys."""
    advertiser_counts = (
        get_listed_advertisers(listings)
        .groupBy("run_id")
        .agg(F.count("*").alias("advertisers"))
    )
    response_counts = (
        explode_records(responses, schemas.KEY_COLUMNS, with_content=False)
        .groupBy("run_id")
        .agg(
            *status_count_aggregates(is_first_response_row()),
            F.count("position").alias("records"),
            F.count_if(is_valid_record()).alias("sound_records"),
            F.count_distinct(F.when(is_valid_record(), F.col("ad_id")), "date").alias(
                "distinct_keys"
            ),
            (F.max("position") + 1).cast("bigint").alias("largest_response"),
        )
    )
    runs = requests.select("run_id")
    return (
        runs.join(advertiser_counts, "run_id", "left")
        .join(response_counts, "run_id", "left")
        .fillna(0)
    )


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return each response's record count, distinct ad count and cost, including invalid records.

    Each response is a single row, so array functions compute the totals without a shuffle.
    """
    node_schema = prune_schema(schemas.INSIGHT, ["attributes.ad.id", "metrics.cost"])
    ad_ids = F.array_distinct(F.array_compact("edges.node.attributes.ad.id"))
    total_cost = F.aggregate(
        F.transform("edges.node.metrics.cost", to_amount),
        F.lit(None).cast("double"),
        lambda total, cost: F.coalesce(total + cost, total, cost),
    )
    return decode_responses(responses, node_schema).select(
        "response_id",
        "run_id",
        "record_count",
        zero_if_null(F.array_size(ad_ids)).cast("bigint").alias("num_ads"),
        total_cost.alias("total_cost_cents"),
    )


def audit_scope(
    requests: DataFrame, listings: DataFrame, responses: DataFrame
) -> DataFrame:
    """Report valid records kept or dropped by the listing and sync window, per run and advertiser."""
    record_counts = (
        sound_records(responses, ["date", "cost", "advertiser_id"])
        .transform(with_run, requests)
        .groupBy("run_id", "advertiser_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(~is_in_sync_window()).alias("outside_window"),
            F.sum("cost").alias("cost"),
            F.sum(F.when(~is_in_sync_window(), F.col("cost"))).alias("cost_outside"),
        )
    )
    is_listed = F.col("listed")
    dropped_cost = F.when(is_listed, F.col("cost_outside")).otherwise(F.col("cost"))
    return flag_listed(record_counts, get_listed_advertisers(listings)).select(
        "run_id",
        "advertiser_id",
        "listed",
        "records",
        "outside_window",
        F.when(is_listed, F.col("records") - F.col("outside_window"))
        .otherwise(0)
        .alias("kept"),
        zero_if_null(dropped_cost).alias("dropped_cost_cents"),
    )


def count_run_changes(
    requests: DataFrame, listings: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count new, restated and unchanged keys for each run that staged records.

    Each key is compared with its previous sync to the same project and dataset. A key's window
    partition holds one row per run.
    """
    target_columns = ["project_id", "dataset_id"]
    staged = (
        sound_records(responses, [*schemas.DATA_COLUMNS, "advertiser_id"])
        .transform(with_run, requests)
        .transform(flag_listed, get_listed_advertisers(listings))
        .filter(F.col("listed") & is_in_sync_window())
        .select(*target_columns, *RUN_ORDER, *FETCH_ORDER, *schemas.DATA_COLUMNS)
    )
    values = F.struct(*schemas.AD_ATTRIBUTES, *schemas.METRICS)
    previous_values = F.lag(values).over(
        Window.partitionBy(*target_columns, *schemas.KEY_COLUMNS).orderBy(*RUN_ORDER)
    )
    is_new = F.isnull("earlier")
    cost_change = zero_if_null("cost") - zero_if_null("earlier.cost")
    return (
        get_latest_per_key(
            staged, [*target_columns, *RUN_ORDER, *schemas.KEY_COLUMNS], FETCH_ORDER
        )
        .withColumn("earlier", previous_values)
        .groupBy("run_id")
        .agg(
            F.count_if(is_new).alias("new_keys"),
            F.count_if(values != F.col("earlier")).alias("restated_keys"),
            F.count_if(values == F.col("earlier")).alias("unchanged_keys"),
            zero_if_null(F.sum(F.when(is_new, cost_change))).alias("new_cost_cents"),
            zero_if_null(F.sum(F.when(~is_new, cost_change))).alias(
                "restated_cost_cents"
            ),
        )
    )


def find_listing_changes(requests: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the advertisers that each run `added` or `dropped` relative to the previous run.

    A dropped advertiser silently stops being synced. Runs with no listed advertisers are skipped.
    The unpartitioned window holds one row per run, and each advertiser partition at most that many.
    """
    listed_advertisers = get_listed_advertisers(listings)
    run_window = Window.orderBy(*RUN_ORDER)
    runs = requests.join(
        listed_advertisers.select("run_id").distinct(), "run_id"
    ).select(
        *RUN_ORDER,
        F.lag("run_id").over(run_window).alias("run_before"),
        F.lead("run_id").over(run_window).alias("run_after"),
    )
    advertiser_window = Window.partitionBy("advertiser_id").orderBy(*RUN_ORDER)
    return (
        lookup_join(listed_advertisers, runs, ["run_id"], "inner")
        .withColumn("listed_before", F.lag("run_id").over(advertiser_window))
        .withColumn("listed_after", F.lead("run_id").over(advertiser_window))
        .selectExpr(
            "advertiser_id",
            """stack(2, run_id, run_before, 'added', listed_before <=> run_before,
                        run_after, run_id, 'dropped', listed_after <=> run_after)
               AS (run_id, previous_run_id, change, unchanged)""",
        )
        .filter(~F.col("unchanged"))
        .select("run_id", "previous_run_id", "advertiser_id", "change")
    )


def summarize_errors(responses: DataFrame) -> DataFrame:
    """Count API errors per run and message, including errors returned alongside accepted data."""
    # The key must appear literally or with Unicode escapes, so most bodies can skip parsing.
    may_have_errors = F.col("body").contains('"errors"') | F.col("body").rlike(
        r"\\u00[67]"
    )
    return (
        decode_responses(responses.filter(may_have_errors))
        .withColumn("message", F.explode("errors.message"))
        .groupBy("run_id", "message", "response_id", "status", "fetched_at")
        .count()
        .groupBy("run_id", "message")
        .agg(
            F.sum("count").alias("num_errors"),
            F.count("*").alias("num_responses"),
            F.count_if(F.col("status") == OK).alias("ok_responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def _to_json_type(spark_type: Column) -> Column:
    return (
        F.when(spark_type.isNull() | (spark_type == "VOID"), "null")
        .when(spark_type == "STRING", "string")
        .when(spark_type == "BOOLEAN", "boolean")
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def count_metric_types(responses: DataFrame) -> DataFrame:
    """Count records per run, raw metric name and JSON type."""
    node_schema = schemas.struct(metrics=MapType(StringType(), VariantType()))
    return (
        decode_responses(responses, node_schema)
        .select("run_id", F.explode("edges.node.metrics").alias("metrics"))
        .select("run_id", F.explode("metrics").alias("metric", "value"))
        .withColumn("spark_type", F.schema_of_variant("value"))
        .groupBy(
            "run_id", "metric", _to_json_type(F.col("spark_type")).alias("json_type")
        )
        .agg(F.count("*").alias("records"))
        .withColumn("known_metric", F.col("metric").isin(*schemas.METRICS))
    )


def count_unparsable_values(responses: DataFrame) -> DataFrame:
    """Count values that a sync casts to null, per run, metric and `shape`.

    Invalid records are included. `shape` is the raw text with each digit sequence replaced by
    `9`, so `1,204` and `87,330` both become `9,9`.
    """
    raw_metrics = decode_responses(
        responses, prune_schema(schemas.INSIGHT, ["metrics"])
    ).select("run_id", F.inline("edges.node.metrics"))
    return (
        classify_metric_casts(raw_metrics, by=["run_id"])
        .filter(F.col("fate") == "rejected")
        .groupBy(
            "run_id", "metric", F.regexp_replace("text", "[0-9]+", "9").alias("shape")
        )
        .agg(F.sum("count").alias("records"), F.min("text").alias("example"))
    )


def check_goal_consistency(responses: DataFrame) -> DataFrame:
    """Report the advertiser and whether the two goal types match in each campaign's latest record."""
    output_columns = [
        "campaign_id",
        "advertiser_id",
        "advertiser_name",
        "goalType",
        "first_goal_type",
    ]
    records = (
        sound_records(responses, output_columns)
        .dropna(subset="campaign_id")
        .drop("run_id")
    )
    goals_match = F.col("goalType") == F.col("first_goal_type")
    verdict = (
        F.when(goals_match, "same").when(~goals_match, "differs").otherwise("unset")
    )
    latest = get_latest_per_key(records, ["campaign_id"], FETCH_ORDER)
    return latest.select(*output_columns, verdict.alias("verdict"))


def count_responses_by_hour(responses: DataFrame) -> DataFrame:
    """Count responses by status, and their records, per UTC hour of `fetched_at`."""
    return (
        classify(responses)
        .groupBy(truncate_to_utc_hour("fetched_at").alias("hour_start"))
        .agg(*status_count_aggregates(), F.sum("record_count").alias("records"))
    )
