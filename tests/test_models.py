"""Test models and sketches against brute-force results and check accuracy on held-out data."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from adledger.models import click_rates, forecast, lineage, smoothing
from adledger.operators import sketches
from adledger.operators.components import _large_star, find_connected_components
from adledger.sources.files import Location
from tests.builders import collect_multiset, day, collect_dicts, fact, frame


def test_campaign_families_match_brute_force_components(spark):
    rng = np.random.default_rng(1)
    ad_campaigns = [
        (f"a{ad}", f"c{campaign}") for ad, campaign in rng.integers(150, size=(200, 2))
    ]
    ad_campaigns += [("wanderer", f"c{n}") for n in range(140, 170)] + [
        (None, "x"),
        (None, "y"),
    ]
    roots = {campaign: campaign for _, campaign in ad_campaigns}
    edges = [
        (c, d)
        for (a, c), (b, d) in product(ad_campaigns, ad_campaigns)
        if a == b and a is not None
    ]
    while any(roots[c] != roots[d] for c, d in edges):
        for c, d in edges:
            roots[c] = min(roots[c], roots[d])

    history = frame(
        spark, [fact(ad, campaign_id=campaign, cost=1) for ad, campaign in ad_campaigns]
    )
    sizes = Counter(roots.values())
    spend = Counter(roots[campaign] for _, campaign in ad_campaigns)
    assert collect_multiset(lineage.find_campaign_families(history)) == {
        (campaign, root, sizes[root], spend[root]): 1
        for campaign, root in roots.items()
    }


def test_long_chain_converges_in_few_iterations(spark, tmp_path):
    chain_edges = spark.range(1000).selectExpr("id + 1 AS child", "id AS parent")
    checkpoint_dir = Location(spark, tmp_path)
    assert collect_multiset(
        find_connected_components(chain_edges, checkpoint_dir), "parent"
    ) == {(0,): 1000}
    assert len(checkpoint_dir.entries()) <= 13


@pytest.mark.parametrize("hub", [0, 15_000, 30_000])
def test_high_degree_node_is_spread_across_partitions_without_aqe(
    spark, tmp_path, configure, hub
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    neighbors = spark.range(30_001).filter(f"id != {hub}")
    star_edges = neighbors.selectExpr(
        f"greatest(id, {hub}) AS child", f"least(id, {hub}) AS parent"
    )
    partition_ids = (
        _large_star(star_edges).select("*", F.spark_partition_id()).toArrow()[-1]
    )
    assert max(Counter(partition_ids.to_pylist()).values()) < 10_000
    assert collect_multiset(
        find_connected_components(star_edges, Location(spark, tmp_path)), "parent"
    ) == {(0,): 30_000}


def ad_totals(kind):
    rng = np.random.default_rng(2)
    impressions = np.exp(rng.uniform(0, 20 if kind == "huge" else 10, 150)).astype(int)
    if kind == "crowded":
        impressions = rng.integers(10**7, 10**7 + 10**4, 150)
    binary_rates = rng.integers(2, size=150)
    rates = {"alike": 0.3, "crowded": 0.3, "no clicks": 0, "all or none": binary_rates}
    clicks = rng.binomial(impressions, rates.get(kind, rng.beta(2, 150, 150)))
    return list(zip(clicks.tolist(), impressions.tolist(), strict=True))


@pytest.mark.parametrize(
    "kind", ["varied", "huge", "alike", "crowded", "no clicks", "all or none"]
)
def test_fitted_prior_is_at_least_as_likely_as_grid_search_optimum(spark, kind):
    totals = ad_totals(kind)

    def mean_log_likelihood(alpha, beta):
        def log_beta(a, b):
            return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

        terms = (
            log_beta(alpha + k, beta + n - k) - log_beta(k + 1, n - k + 1)
            for k, n in totals
        )
        return sum(terms) / len(totals) - log_beta(alpha, beta)

    rows = [fact(f"a{ad}", clicks=k, impressions=n) for ad, (k, n) in enumerate(totals)]
    [fitted_prior] = collect_multiset(
        smoothing.compute_smoothed_rates(frame(spark, rows)),
        "prior_alpha",
        "prior_beta",
    )
    assert all(1e-3 <= parameter <= 1e6 for parameter in fitted_prior)
    nearby_values = (
        np.clip(value * np.geomspace(0.7, 1 / 0.7, 15), 1e-3, 1e6)
        for value in fitted_prior
    )
    grid = [*product(np.geomspace(1e-3, 1e6, 28), repeat=2), *product(*nearby_values)]
    assert (
        mean_log_likelihood(*fitted_prior)
        >= max(mean_log_likelihood(*prior) for prior in grid) - 1e-4
    )


@pytest.fixture(scope="module")
def simulated(spark):
    """Simulate five weeks of history for 120 campaigns, with lower weekend spend and rare spikes.

    Ads that start in the last week have zero cost, as it could not be forecast from earlier data.
    """
    rng = np.random.default_rng(3)
    rows = []
    for campaign in range(120):
        goal, base_rate = [("CPC", 0.02), ("CPM", 0.004), (None, 0.01)][campaign % 3]
        campaign_rate = base_rate * rng.lognormal(0, 0.5)
        base_cost = rng.lognormal(6, 0.5)
        for ad, first_day in enumerate([1, 1, 29] if campaign < 110 else [29]):
            rate = campaign_rate * rng.lognormal(0, 0.2)
            for n in range(first_day, 36):
                cost_factor = (0.6 if day(n).weekday() > 4 else 1) * (
                    6 if rng.random() < 0.01 else 1
                )
                metrics = {
                    "impressions": 5000,
                    "clicks": rng.binomial(5000, rate),
                    "cost": round(base_cost * cost_factor * rng.lognormal(0, 0.15))
                    * (first_day == 1),
                }
                dimensions = {"campaign_id": f"c{campaign}", "goalType": goal}
                rows.append(
                    fact(
                        f"{first_day}-{campaign}-{ad}", day(n), **dimensions, **metrics
                    )
                )
    null_key_rows = [
        fact(None, clicks=9, impressions=9),
        fact("a", None, cost=1),
        fact(campaign_id=None),
    ]
    return frame(spark, rows + null_key_rows).repartition(4)


@pytest.fixture(scope="module")
def other_future(simulated):
    multiplier = F.when(F.col("date") > day(28), 3).otherwise(1)
    return simulated.withColumns(
        {name: F.col(name) * multiplier for name in ("clicks", "cost")}
    )


def test_ctr_predictions_beat_overall_rate_without_data_leakage(
    simulated, other_future
):
    [overall_ctr] = (
        simulated.filter(F.col("date") < day(29)).select(F.avg("clicks") / 5000).first()
    )
    rows = collect_dicts(
        click_rates.train_and_predict(simulated, day(29)).orderBy("ad_id", "date")
    )
    for ad_id_prefix, max_error_ratio in (("1-", 0.3), ("29-", 0.6)):
        held_out = [row for row in rows if row["ad_id"].startswith(ad_id_prefix)]
        error = sum(
            abs(row["predicted_ctr"] * 5000 - row["clicks"]) for row in held_out
        )
        assert error < max_error_ratio * sum(
            abs(overall_ctr * 5000 - row["clicks"]) for row in held_out
        )

    perturbed_rows = collect_dicts(
        click_rates.train_and_predict(other_future, day(29)).orderBy("ad_id", "date")
    )
    assert [r["predicted_ctr"] for r in perturbed_rows] == pytest.approx(
        [r["predicted_ctr"] for r in rows]
    )


def test_ctr_model_predicts_zero_without_training_data(spark):
    history = frame(spark, [fact(clicks=1, impressions=9)])
    assert collect_multiset(
        click_rates.train_and_predict(history, day(1)), "predicted_ctr"
    ) == {(0.0,): 1}


def test_forecasts_beat_recent_mean_without_data_leakage(simulated, other_future):
    recent_df = simulated.filter(F.col("date").between(day(15), day(28)))
    mean_by_campaign = dict(
        recent_df.groupBy("campaign_id").agg(F.sum("cost") / 14).collect()
    )
    forecast_df = forecast.forecast_spend(simulated, day(28))
    rows = collect_dicts(forecast_df)
    error = sum(abs(row["forecast_cents"] - row["actual_cents"]) for row in rows)
    assert len(rows) == 110 * 7
    assert error < 0.7 * sum(
        abs(mean_by_campaign[row["campaign_id"]] - row["actual_cents"]) for row in rows
    )

    columns = ("campaign_id", "date", "forecast_cents")
    assert collect_multiset(
        forecast.forecast_spend(other_future, day(28)), *columns
    ) == collect_multiset(forecast_df, *columns)


def test_negative_costs_do_not_produce_negative_forecast(spark):
    history = frame(spark, [fact(on=day(n), cost=-5) for n in range(1, 8)])
    assert collect_multiset(
        forecast.forecast_spend(history, day(7)), "forecast_cents"
    ) == {(0.0,): 7}


def test_sketches_stay_accurate_at_high_cardinality(spark):
    ids_df = spark.range(300_000)
    history = ids_df.selectExpr(
        "string(id) AS ad_id",
        "string(id DIV 10) AS campaign_id",
        "'' AS campaign_group_id",
        "DATE '2024-01-01' AS date",
        "'CPC' AS goalType",
        "double(id) AS cost",
        "10L AS impressions",
    )
    count_columns = ("num_ads", "num_campaigns", "num_campaign_groups")
    counts = collect_multiset(sketches.approx_coverage(history), *count_columns)
    assert all(
        estimates == pytest.approx((300_000, 30_000, 1), rel=0.05)
        for estimates in counts
    )

    duplicated_df = history.union(history.filter("ad_id LIKE '%7'")).repartition(3)
    for repartitioned_df in (history.coalesce(1), duplicated_df):
        assert (
            collect_multiset(sketches.approx_coverage(repartitioned_df), *count_columns)
            == counts
        )

    [quantiles] = collect_multiset(
        sketches.approx_cpm_quantiles(history), "cpm_p50", "cpm_p90", "cpm_p99"
    )
    assert quantiles == pytest.approx((150_000, 270_000, 297_000), abs=1500)

    events = ids_df.selectExpr(
        "id AS event_id",
        "string(id & 3) AS ad_id",
        "'impression' AS event_type",
        "id DIV 3 AS viewer_id",
    )
    catalog = spark.range(4).selectExpr(
        "string(id) AS ad_id", "struct('c1' AS id) AS campaign"
    )
    [reach] = collect_multiset(
        sketches.approx_reach(events, catalog), "impressions", "reach"
    )
    assert reach == (300_000, pytest.approx(100_000, rel=0.05))
