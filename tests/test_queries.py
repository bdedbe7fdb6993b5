"""Test every registered query against its reference SQL on sample, edge-case and empty tables."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

from adledger.queries import get_query_registry
from adledger.queries.shared import get_reference_sql
from tests.builders import write_data_folder
from tests.odd_data import EdgeCaseGenerator
from tests.plain_fetch import reference_fetch

QUERIES = get_query_registry()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def folder(request, spark, tmp_path_factory):
    if request.param == "sample":
        return request.getfixturevalue("sample_data") / "sf0.001"
    path = tmp_path_factory.mktemp(request.param)
    write_data_folder(
        spark, path, **(EdgeCaseGenerator(1).tables() if request.param == "odd" else {})
    )
    return path


@pytest.fixture(scope="module")
def results(spark, folder):
    """Run the queries concurrently, since each barely uses one core on tables this small."""
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(lambda query=query: query(spark, str(folder)).toArrow())
            for name, query in QUERIES.items()
        }


@pytest.fixture(scope="module")
def database(folder):
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for path in folder.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        yield connection


def normalize_rows(table: pa.Table) -> Counter:
    """Return the rows as a multiset, with doubles rounded to 12 significant digits.

    Rounding is needed because floating-point summation order is nondeterministic.
    """
    return Counter(
        tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row.values())
        for row in table.to_pylist()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, results, database):
    expected = database.sql(get_reference_sql(QUERIES[name])).to_arrow_table()
    actual = results[name].result()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert normalize_rows(actual) == normalize_rows(expected)


def test_table_statistics_match_stored_tables(results, database):
    stats_by_table = {
        row["table_id"]: row for row in results["table_statistics"].result().to_pylist()
    }
    assert {name: row["num_rows"] for name, row in stats_by_table.items()} == {
        "local.raw_ads.ads": len(database.view("ad_history")),
        "local.raw_ads.ads_temp": len(database.view("ad_staging")),
        "local.raw_ads.ads_empty": 0,
    }
    for row in stats_by_table.values():
        assert row["num_bytes"] > 0 or row["num_rows"] == 0
        assert row["created"] <= row["modified"]
        assert (
            row["created"].microsecond % 1000 == row["modified"].microsecond % 1000 == 0
        )


def test_paginated_fetch_matches_reference_implementation(results, database):
    table_names = ("sync_requests", "listing_pages", "insight_pages")
    expected = reference_fetch(
        *(database.view(name).to_arrow_table().to_pylist() for name in table_names)
    )
    actual = results["fetch_live_insights"].result()
    assert normalize_rows(actual) == Counter(
        (*row, "RecordedPages") for row in expected
    )


def test_approx_coverage_is_within_tolerance(results, database):
    aggregates_sql = """min(date), max(date), count(DISTINCT date), count(*),
        count(DISTINCT campaign_group_id), count(DISTINCT campaign_id), count(DISTINCT ad_id)"""
    exact = database.sql(
        f"""
        SELECT strftime(date, '%Y-%m'), {aggregates_sql} FROM ad_history WHERE date IS NOT NULL GROUP BY 1
        UNION ALL SELECT 'all', {aggregates_sql} FROM ad_history ORDER BY 1"""
    ).fetchall()
    estimated = sorted(
        normalize_rows(results["approx_coverage_profile"].result()).elements()
    )
    for estimated_row, exact_row in zip(estimated, exact, strict=True):
        assert estimated_row[:5] == exact_row[:5]
        assert estimated_row[5:] == pytest.approx(exact_row[5:], rel=0.05)


def test_approx_reach_is_within_tolerance(results, database):
    exact = database.sql(
        """
        SELECT campaign.id, count(DISTINCT event_id), count(DISTINCT viewer_id)
        FROM delivery_events LEFT JOIN ad_catalog USING (ad_id)
        WHERE event_type = 'impression' AND viewer_id IS NOT NULL GROUP BY 1"""
    ).fetchall()
    estimated = results["approx_campaign_reach"].result().to_pylist()
    rows_by_campaign = {row["campaign_id"]: row for row in estimated}
    assert len(rows_by_campaign) == len(exact)
    for campaign, impressions, viewers in exact:
        assert rows_by_campaign[campaign]["impressions"] == impressions
        assert rows_by_campaign[campaign]["reach"] == pytest.approx(viewers, rel=0.05)
        assert (
            rows_by_campaign[campaign]["frequency"]
            == impressions / rows_by_campaign[campaign]["reach"]
        )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(results, database):
    groups = database.sql("""
        SELECT (date_trunc('month', date)::DATE, goalType), list_sort(list(cost / impressions * 10))
        FROM ad_history WHERE date IS NOT NULL AND cost IS NOT NULL AND impressions > 0
        GROUP BY 1""").fetchall()
    cpms_by_group = dict(groups)
    for row in results["approx_cpm_quantiles"].result().to_pylist():
        cpms = cpms_by_group.pop((row["month_start"], row["goalType"]))
        assert row["num_rows"] == len(cpms)
        for column, quantile in (("cpm_p50", 0.5), ("cpm_p90", 0.9), ("cpm_p99", 0.99)):
            ranks = [rank for rank, cpm in enumerate(cpms, 1) if cpm == row[column]]
            assert (
                min(abs(rank - quantile * len(cpms)) for rank in ranks)
                <= 0.005 * len(cpms) + 1
            )
    assert not cpms_by_group


VALID_ROW_CONDITION = (
    "ad_id IS NOT NULL AND impressions > 0 AND clicks BETWEEN 0 AND impressions"
)


def test_smoothed_ctr_covers_every_valid_ad(results, database):
    totals = database.sql(
        f"""
        SELECT ad_id, sum(impressions), sum(clicks) FROM ad_history WHERE {VALID_ROW_CONDITION} GROUP BY 1"""
    )
    rates = results["smoothed_ad_ctr"].result()
    assert normalize_rows(rates.select([0, 1, 2])) == Counter(totals.fetchall())
    for _, impressions, clicks, alpha, beta, rate in normalize_rows(rates):
        assert rate == pytest.approx((clicks + alpha) / (impressions + alpha + beta))


def test_predicted_ctr_covers_every_held_out_ad_day(results, database):
    totals = database.sql(f"""
        SELECT ad_id, date, sum(impressions), sum(clicks) FROM ad_history
        WHERE {VALID_ROW_CONDITION} AND date >= '2024-05-18' GROUP BY 1, 2""")
    predictions = results["predict_ad_ctr"].result()
    assert normalize_rows(predictions.drop_columns("predicted_ctr")) == Counter(
        totals.fetchall()
    )
    assert all(0 <= rate <= 1 for rate in predictions["predicted_ctr"].to_pylist())


def test_forecast_covers_every_active_campaign_and_day(results, database):
    expected = database.sql(
        """
        WITH daily AS (
            SELECT campaign_id, date, sum(cost) AS cost FROM ad_history
            WHERE campaign_id IS NOT NULL AND cost IS NOT NULL GROUP BY 1, 2
        ), running AS (
            SELECT campaign_id, DATE '2024-05-24' + unnest(range(1, 8))::INT AS day FROM daily
            WHERE date BETWEEN '2024-05-11' AND '2024-05-24' GROUP BY 1 HAVING count(*) >= 7
        )
        SELECT r.campaign_id, day, cost
        FROM running r LEFT JOIN daily d ON d.campaign_id = r.campaign_id AND date = day"""
    )
    forecast = results["forecast_campaign_spend"].result()
    assert normalize_rows(forecast.drop_columns("forecast_cents")) == Counter(
        expected.fetchall()
    )
    assert all(
        0 <= cents < float("inf") for cents in forecast["forecast_cents"].to_pylist()
    )
