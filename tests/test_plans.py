"""Test the physical plan properties that determine whether the operators scale."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from adledger.operators.keyed import (
    get_latest_per_key,
    lookup_join,
    salted_lookup_join,
    collect_salt_mask,
    bloom_filter_join,
)
from adledger.operators.merge import get_retained_target_rows, upsert
from adledger.operators.runs import with_run
from adledger.plans.merge import merge_batch
from adledger.queries import analytics, estimates, ingest, reports, tables
from adledger.schemas import REQUESTS
from adledger.sources.inputs import DataFolder, create_local_df
from tests.builders import at, collect_multiset, fact, frame


def get_physical_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.fixture
def planned(spark, sample_data, configure):
    """Return a function that plans a query as if its tables were too large to broadcast."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    configure({"spark.sql.maxMetadataStringLength": 1000})
    return lambda query: get_physical_plan(query(spark, str(sample_data / "sf0.001")))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (ingest.classify_responses, 0),
        (ingest.flatten_responses, 0),
        (ingest.campaign_goal_check, 1),
        (ingest.metric_type_drift, 1),
        (reports.history_lookback, 0),
        (reports.load_totals, 1),
        (reports.campaign_daily_summary, 2),
        (reports.ad_day_rollup, 3),
        (analytics.current_ad_dimension, 1),
        (analytics.ad_delivery_gaps, 1),
        (analytics.restatement_deltas, 2),
        (analytics.campaign_name_periods, 2),
        (analytics.spend_anomalies, 2),
        (analytics.rolling_campaign_kpis, 3),
        (analytics.hierarchy_kpi_rollup, 3),
        (estimates.approx_cpm_quantiles, 1),
        (estimates.approx_coverage_profile, 2),
    ],
)
def test_queries_run_in_jvm_with_minimal_shuffles(planned, query, shuffles):
    plan = planned(query)
    assert plan.count("Exchange ") == shuffles
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [ingest.flatten_responses, ingest.api_error_digest, ingest.campaign_goal_check],
)
def test_response_bodies_are_parsed_once(planned, query):
    assert planned(query).count("from_json(") == 1


def test_filters_and_projections_are_pushed_down(planned):
    assert "GreaterThanOrEqual(date,2024-05-01)" in planned(reports.history_lookback)
    assert "ReadSchema: struct<ad_id:string,date:date>" in planned(
        analytics.ad_delivery_gaps
    )
    assert "campaign:struct<id:string>>" in planned(estimates.approx_campaign_reach)
    assert re.search(
        r"DataFilters: .*date#\d+ >= Subquery", planned(tables.merge_change_preview)
    )


def test_top_n_queries_apply_limit_before_shuffle(planned):
    assert "TakeOrderedAndProject(limit=20" in planned(reports.top_campaign_days)
    assert re.search(
        r"WindowGroupLimit .* 3, Partial", planned(analytics.top_ads_per_campaign)
    )


@pytest.fixture
def hot_rows(spark, configure):
    """Return data where a third of the rows share one key, with skew thresholds lowered to suit."""
    configure(
        {
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        }
    )
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS ad_id",
        "date_add(DATE '2024-01-01', int(id % 3)) AS date",
        "xxhash64(id) AS clicks",
    )


def get_executed_plan(df) -> str:
    df.toArrow()
    return get_physical_plan(df)


@pytest.mark.parametrize("restated", ["hot", "other"])
def test_merge_spreads_duplicate_rows_across_partitions(
    spark, hot_rows, dataset, restated
):
    duplicates_df = spark.range(195_000, numPartitions=1).selectExpr(
        "'hot' AS ad_id", "DATE '2024-01-01' AS date", "1L AS clicks"
    )
    partitions = dataset.history.create(duplicates_df).parts
    batch_df = duplicates_df.limit(1).withColumns(
        {"ad_id": F.lit(restated), "clicks": F.col("clicks") + 1}
    )
    retained_df = get_retained_target_rows(dataset.history.read(), batch_df)
    repartitioned_df = dataset.history.definition().arrange(retained_df)
    partition_sizes = Counter(
        repartitioned_df.select("*", F.spark_partition_id()).toArrow()[-1].to_pylist()
    )
    assert max(partition_sizes.values()) <= 60_000

    merge_batch(dataset.history, batch_df, partitions)
    expected = {(2, 195_000): 1} if restated == "hot" else {(1, 195_000): 1, (2, 1): 1}
    assert (
        collect_multiset(dataset.history.read().groupBy("clicks").count()) == expected
    )


def test_upsert_excludes_null_join_keys_and_bounds_broadcast_size(planned):
    def upsert_query(spark, data_dir):
        history = DataFolder(spark, data_dir).history()
        return upsert(history, create_local_df(spark, [fact()], history.schema))

    plan = planned(upsert_query)
    null_key_filter, *join_filters = re.findall(r"PushedFilters: \[(.*?)\]", plan)
    assert null_key_filter == "Or(IsNull(ad_id),IsNull(date))"
    assert set(join_filters) == {"IsNotNull(ad_id), IsNotNull(date)"}
    bounded_pattern = (
        r"TakeOrderedAndProject\(limit=100000|HashAggregate.*functions=\[bit_or"
    )
    assert (
        plan.count("BroadcastExchange") == len(re.findall(bounded_pattern, plan)) == 3
    )


@pytest.mark.parametrize("words", [2, 2**20])
def test_bloom_filter_join_splits_rows_without_false_negatives(
    spark, monkeypatch, words
):
    monkeypatch.setattr("adledger.operators.keyed._SIEVE_WORDS", words)
    df = spark.range(2000).selectExpr("id", "'extra' AS word", "'extra' AS bits")
    candidate_ids, unmatched_ids = (
        {
            row.id
            for row in bloom_filter_join(
                df, df.where("id % 50 = 0"), "id", how=how
            ).collect()
        }
        for how in ("left_semi", "left_anti")
    )
    assert set(range(0, 2000, 50)) <= candidate_ids and len(candidate_ids) < 1000
    assert sorted([*candidate_ids, *unmatched_ids]) == list(range(2000))


def test_bloom_filter_join_avoids_key_column_name_collisions(spark):
    df = spark.range(100).selectExpr("string(id) AS word", "id AS bits")
    assert bloom_filter_join(df, df.where("bits = 7"), "word", "bits").collect() == [
        ("7", 7)
    ]


def test_lookup_join_splits_skewed_key_when_joining_to_aggregate(hot_rows):
    counts_df = hot_rows.groupBy("ad_id").agg(F.count("*").alias("size"))
    assert "skew=true" not in get_executed_plan(
        hot_rows.join(counts_df, "ad_id", "left")
    )
    assert "skew=true" in get_executed_plan(lookup_join(hot_rows, counts_df, ["ad_id"]))


def test_salted_lookup_join_spreads_skewed_key_without_aqe(hot_rows, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    counts_df = hot_rows.groupBy("ad_id").agg(
        F.count("*").alias("size"), collect_salt_mask("clicks")
    )
    joined_df = salted_lookup_join(hot_rows, counts_df, ["ad_id"], "clicks")
    result = joined_df.select("size", F.spark_partition_id()).toArrow()
    assert Counter(result[0].to_pylist()) == {20_000: 20_000, 1: 40_000}
    assert max(Counter(result[1].to_pylist()).values()) < 3000


def test_with_run_splits_skewed_run_when_followed_by_aggregate(spark, hot_rows):
    records = hot_rows.selectExpr(
        "if(ad_id = 'hot', 0, pmod(clicks, 200)) AS run_id", "clicks"
    )
    requests = frame(
        spark, [{"run_id": n, "requested_at": at(1)} for n in range(200)], REQUESTS
    )
    per_run_df = with_run(records, requests).groupBy("run_id").agg(F.max("clicks"))
    assert "skew=true" in get_executed_plan(per_run_df)


def test_latest_per_key_uses_partial_aggregation_before_shuffle(hot_rows):
    plan = get_physical_plan(get_latest_per_key(hot_rows, ["ad_id"], ["clicks"]))
    assert plan.index("Exchange") < plan.index("partial_max") and "Window" not in plan
