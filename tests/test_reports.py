"""Test reports and analytics against hand-computed expected results."""

import pytest

from adledger import schemas
from adledger.operators import events, quality, reports, restatements, trends
from tests.builders import at, collect_multiset, day, event, fact, frame


def make_delivery_fact(
    ad_id, day_number, campaign_id, campaign_name, *metric_values, **overrides
):
    metrics = dict(
        zip(("impressions", "clicks", "clickConversions", "cost"), metric_values)
    )
    return fact(
        ad_id,
        day(day_number),
        campaign_id=campaign_id,
        campaign_name=campaign_name,
        **metrics,
        **overrides,
    )


@pytest.fixture(scope="module")
def facts(spark):
    rows = [
        make_delivery_fact("a1", 2, "c1", "Spring", 1000, 10, 1, 500),
        make_delivery_fact("a2", 2, "c2", "Spring", 3000, 10, 2, 1500),
        make_delivery_fact("a3", 2, "c3", "Video", 500, 0, 0, 250),
        make_delivery_fact(
            "a4", 2, "c4", "Blank", campaign_group_id="g2", campaign_group_name="Promo"
        ),
        make_delivery_fact("a1", 1, "c1", "Spring", 0, 0, 0, 9000),
    ]
    return frame(spark, rows)


def test_summary_groups_by_name_and_avoids_division_by_zero(facts):
    assert reports.top_campaign_days(facts).collect() == [
        (day(2), "Brand", "Spring", 2, 4000, 20, 2000.0, 20.0, 0.005, 1.0, 5.0),
        (day(2), "Brand", "Video", 1, 500, 0, 250.0, 2.5, 0.0, None, 5.0),
        (day(2), "Promo", "Blank", 1, None, None, None, None, None, None, None),
        (day(1), "Brand", "Spring", 1, 0, 0, 9000.0, 90.0, None, None, None),
    ]


@pytest.mark.parametrize("limit", [1, 3, 20, 100, 250])
def test_top_campaign_days_sorts_by_date_cost_and_name_with_null_dates_last(
    spark, limit
):
    group_counts = {day(4): 2, day(3): 15, day(2): 90, day(1): 90, None: 90}
    rows = [
        fact(on=date, campaign_name=f"n{group:02}", cost=group // 2)
        for date, num_groups in group_counts.items()
        for group in range(num_groups)
    ]
    rows.sort(
        key=lambda r: (
            list(group_counts).index(r["date"]),
            -r["cost"],
            r["campaign_name"],
        )
    )
    top_rows = reports.top_campaign_days(frame(spark, rows[::-1]), limit).collect()
    assert [(r.date, r.campaign_name) for r in top_rows] == [
        (r["date"], r["campaign_name"]) for r in rows[:limit]
    ]


def test_coverage_counts_distinct_ids_not_names(facts):
    assert reports.coverage(facts).collect() == [(day(1), day(2), 2, 5, 2, 4, 4)]


def test_load_totals_treat_null_metrics_as_zero(facts):
    assert reports.load_totals(facts).collect() == [
        (11250.0, 112.5, 4500.0, 20.0, 3.0, "11,250", "112.50", "4,500", "20", "3")
    ]
    assert reports.load_totals(facts.filter("ad_id = 'a4'")).first()[:5] == (0.0,) * 5


def test_load_totals_preserve_fractions_that_summary_rounds(spark):
    staged_df = frame(
        spark, [fact(clicks=c) for c in ("0.5", "0.75", "NaN")], schemas.TEXT_FACTS
    )
    assert reports.load_totals(staged_df).first().total_clicks == 1.25
    assert reports.campaign_summary(staged_df).first().total_clicks == 2


def test_lookback_window_bounds_are_inclusive(spark):
    history = frame(spark, [fact(on=date) for date in (*map(day, range(1, 7)), None)])
    expected = {(day(n), "2024-01-03", "2024-01-05"): 1 for n in (3, 4, 5)}
    columns = ("date", "date_from", "date_to")
    assert (
        collect_multiset(
            reports.filter_lookback_window(history, day(5), days_back=2), *columns
        )
        == expected
    )
    assert (
        collect_multiset(reports.filter_date_range(history, day(3), day(5)), *columns)
        == expected
    )
    assert reports.filter_lookback_window(history, day(5), days_back=-1).isEmpty()


def test_frequency_deduplicates_impressions_and_ignores_null_viewers(spark):
    rows = [
        event(n, viewer_id=viewer, cost=0.5) for n, viewer in enumerate([1, 1, 2, None])
    ]
    rows += [
        rows[0],
        event(5, "click", viewer_id=3),
        event(6, "Click", event_ts=at(1, 24)),
    ]
    daily_df = events.aggregate_daily_metrics(frame(spark, rows, schemas.EVENTS))
    assert set(
        collect_multiset(daily_df, "date", "impressions", "clicks", "frequency", "cost")
    ) == {
        (day(1), 4, 1, 1.5, 2.0),
        (day(2), 0, 0, None, 0.0),
    }


@pytest.mark.parametrize("days_back", [0, 1, 2, 3])
def test_rolling_ad_count_handles_activity_gaps(spark, days_back):
    active_days = {"a1": (1, 4, 5, 9), "a2": (2, 2, 4), None: range(1, 13)}
    history = frame(
        spark, [fact(ad, day(n)) for ad, days in active_days.items() for n in days]
    )
    assert collect_multiset(
        trends.compute_rolling_kpis(history, days_back), "date", "num_ads"
    ) == {
        (
            day(n),
            sum(
                any(n - days_back <= d <= n for d in active_days[ad])
                for ad in ("a1", "a2")
            ),
        ): 1
        for n in range(1, 13)
    }


def test_spend_anomaly_requires_baseline_and_must_exceed_threshold(spark):
    daily_costs = [30] * 13 + [500, 90, 91, 10, 9]
    history = frame(
        spark, [fact(on=day(n), cost=cost) for n, cost in enumerate(daily_costs, 1)]
    )
    assert set(collect_multiset(trends.detect_spend_anomalies(history))) == {
        ("c1", day(16), 91.0, 15, 30.0, "spike"),
        ("c1", day(18), 9.0, 17, 30.0, "drop"),
    }


def test_incomplete_load_counts_missing_keys_only_within_its_date_range(spark):
    keys_by_load_day = {
        5: [("a1", 1), ("a1", 2), ("a2", 2)],
        6: [("a1", 2), ("a1", 3)],
        7: [("a2", 2)],
    }
    rows = [
        fact(
            ad,
            day(n),
            cost=10,
            _loaded_at=at(load_day),
            archive_id=10 * load_day + position,
        )
        for load_day, keys in keys_by_load_day.items()
        for position, (ad, n) in enumerate(keys)
    ]
    assert set(
        collect_multiset(
            restatements.detect_incomplete_loads(frame(spark, rows, schemas.ARCHIVE))
        )
    ) == {
        (at(6), at(5), 2, 1, 10.0, 0.5),
        (at(7), at(6), 2, 2, 20.0, 1.0),
    }


def test_load_missing_trailing_days_is_incomplete(spark):
    keys = [(ad, n) for ad in ("a1", "a2", "a3") for n in range(1, 11)]
    rows = [fact(ad, day(n), cost=2, _loaded_at=at(10), archive_id=1) for ad, n in keys]
    rows += [
        fact(ad, day(n), _loaded_at=at(11), archive_id=2) for ad, n in keys if n <= 5
    ]
    incomplete_df = restatements.detect_incomplete_loads(
        frame(spark, rows, schemas.ARCHIVE)
    )
    assert collect_multiset(incomplete_df) == {(at(11), at(10), 30, 15, 30.0, 0.5): 1}


def test_reconciliation_flags_days_missing_from_history_or_events(spark):
    history = frame(
        spark, [fact(on=day(n), impressions=4, clicks=1, cost=9) for n in (1, 2)]
    )
    events_df = frame(
        spark, [event(n, event_ts=at(n), cost=3) for n in (2, 3)], schemas.EVENTS
    )
    assert set(collect_multiset(quality.reconcile_with_events(history, events_df))) == {
        (day(1), 1, 0, 0, 4, 0, 1, 0, 9.0, 0.0, -1.0, "events"),
        (day(2), 1, 1, 1, 4, 1, 1, 0, 9.0, 3.0, -0.75, None),
        (day(3), 0, 1, 0, 0, 1, 0, 0, 0.0, 3.0, None, "history"),
    }


def test_freshness_distinguishes_early_rows_from_stale_rows(spark):
    load_day_by_ad = {"early": 14, "settled": 15, "latest": 20}
    rows = [
        fact(ad, day(1), cost=n, _loaded_at=at(n)) for ad, n in load_day_by_ad.items()
    ]
    assert collect_multiset(quality.compute_freshness(frame(spark, rows))) == {
        (day(1), at(20), 19, 3, 1, 14, 2, 29): 1
    }
