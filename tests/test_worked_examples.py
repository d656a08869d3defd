"""Boundary-condition tests for analytics queries, with hand-calculated expected results."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from newstone.analytics import (
    gauge_insight,
    quality,
    ranking_insight,
    robustness,
    trends,
)
from newstone.streaming import monitors
from tests.support import article, at, rows


def make_article_pairs(time: str, **tones: float) -> list[dict]:
    """Build two articles per name, the minimum required for ranking."""
    return [article(name, tone, time) for name, tone in tones.items() for _ in range(2)]


def test_campaign_allows_gap_of_exactly_three_hours(spark, inputs):
    times = ["01:00:00", "04:00:00", "07:00:01", "10:00:02", "11:00:00"]
    news = [article(tone=n, time=f"2024-01-02 {time}") for n, time in enumerate(times)]
    assert rows(monitors.outlet_campaign_stream(spark, inputs(news=news))) == [
        (
            "a.example.tr",
            "Alpar",
            at("2024-01-02 01:00"),
            at("2024-01-02 04:00"),
            2,
            0.5,
        ),
        (
            "a.example.tr",
            "Alpar",
            at("2024-01-02 10:00:02"),
            at("2024-01-02 11:00"),
            2,
            3.5,
        ),
    ]


def test_six_hour_pickup_window_is_inclusive(spark, inputs):
    foreign_times = {
        "early": "08:59:59",
        "z": "09:00",
        "y": "09:00",
        "last": "15:00",
        "late": "15:00:01",
    }
    news = [article(title="Story"), article(title="Ignored")] + [
        article(time=f"2024-01-02 {time}", outlet=f"{site}.example", title="Story")
        for site, time in foreign_times.items()
    ]
    published_at = at("2024-01-02 09:00")
    assert rows(monitors.foreign_pickup_stream(spark, inputs(news=news))) == [
        ("Ignored", published_at, 0, None, None),
        ("Story", published_at, 3, published_at, "y.example"),
    ]


def test_sixty_percent_domain_share_is_not_concentrated(spark, inputs):
    sites = {"Alpar": "aaabc", "Cevra": "bba", "BERX": "cc", "Eges": "a"}
    news = [
        article(name, outlet=f"{site}.example.tr")
        for name in sites
        for site in sites[name]
    ]
    actual = rows(ranking_insight.source_concentration(spark, inputs(news=news)))
    assert [row[2:] for row in actual] == [
        ("Alpar", 5, 3, "a.example.tr", 0.6, False, False),
        ("Berkan Çelik", 2, 1, "c.example.tr", 1, True, True),
        ("Cevra", 3, 2, "b.example.tr", 2 / 3, True, False),
    ]


def test_detects_burst_across_midnight_at_exactly_three_times_baseline_share(
    spark, inputs
):
    news = [article("Alpar", 1, "2024-01-01 23:30")] * 3 + [
        article("Alpar", 8, "2024-01-02")
    ] * 4
    assert rows(
        trends.news_bursts(spark, inputs(news=news + [article("Cevra")] * 14))
    ) == [
        (
            "Alpar",
            at("2024-01-01 23:00"),
            at("2024-01-02 01:00"),
            at("2024-01-02 00:00"),
            7,
            5,
        )
    ]
    assert (
        rows(trends.news_bursts(spark, inputs(news=news + [article("Cevra")] * 13)))
        == []
    )


def test_edit_at_exact_run_time_applies_to_entire_window(spark, inputs):
    edits = [
        (1, at("2024-01-02 10:00:00"), "put", "YENX", "Yenix", "yenix", False),
        (2, at("2024-01-02 10:00:01"), "drop", "ALPX", None, None, None),
    ]
    input_dir = inputs(
        news=make_article_pairs("2024-01-02 09:00", Alpar=1, Cevra=0, Yenix=3),
        entity_edits=edits,
    )
    ranks_df = ranking_insight.point_in_time_ranking(spark, input_dir)
    assert rows(ranks_df, "rank", "label") == [(1, "Yenix"), (2, "Alpar"), (3, "Cevra")]


def test_rank_movement_between_consecutive_days(spark, inputs):
    news = make_article_pairs("2024-01-01 09:00", Alpar=3, Cevra=2, BERX=1)
    news += make_article_pairs("2024-01-02 09:00", Cevra=3, Alpar=2, Eges=1)
    movement_df = ranking_insight.rank_movement(spark, inputs(news=news))
    movement_df = movement_df.filter(F.col("as_of") > "2024-01-02")
    assert [row[3:] for row in rows(movement_df)] == [
        ("Alpar", 2, 1, "down", 2),
        ("Berkan Çelik", None, 3, "out", 0),
        ("Cevra", 1, 2, "up", 2),
        ("Egeş", 3, None, "new", 1),
    ]


def test_feed_gap_affects_runs_from_gap_start_inclusive(spark, inputs):
    times = ["2024-01-01 21:59:59", "2024-01-02 07:00", "2024-01-02 07:29:59"]
    gaps_df = quality.feed_gaps(
        spark, inputs(news=[article(time=time) for time in times])
    )
    assert rows(gaps_df) == [
        ("TR", at("2024-01-01 22:00"), at("2024-01-02 07:00"), 36, 5)
    ]


def test_excluding_outlet_can_drop_keyword_below_minimum_support(spark, inputs):
    news = [article("Alpar", 2)] * 3 + [article("Cevra", -3)] * 2
    news += [article(name, 6, outlet="b.example.tr") for name in ("Alpar", "Cevra")]
    assert [
        row[2:]
        for row in rows(gauge_insight.outlet_influence(spark, inputs(news=news)))
    ] == [
        ("a.example.tr", 5, 1.5, None, 0),
        ("b.example.tr", 2, 1.5, 2, 1),
    ]


def test_cube_distinct_counts_and_medians_are_non_additive(spark, inputs):
    news = [article("Alpar;Cevra", -1)] * 2 + [
        article("Alpar", 8, outlet="d.example")
    ] * 2
    cube_df = trends.tone_cube(spark, inputs(news=news)).filter(F.col("grain") >= 6)
    assert [row[3:] for row in rows(cube_df)] == [
        ("Alpar", 4, 2, 2, 2, 3.5, 3.5),
        ("Cevra", 2, 2, 1, 1, -1, -1),
        ("ALL", 6, 4, 2, 2, 2, -1),
    ]


def test_decayed_tone_includes_all_historical_hits(spark, inputs):
    tone_by_day = {"2023-01-01": 8, "2023-01-02": 2, "2023-07-21": 0}
    news = [
        article(tone=tone, time=f"{day} 09:00") for day, tone in tone_by_day.items()
    ]
    trend_df = trends.company_daily_trend(spark, inputs(news=news)).dropna(
        subset="tone_decayed"
    )
    decayed_tones = dict(rows(trend_df, "record_day", "tone_decayed"))
    assert (
        decayed_tones[date(2023, 1, 2)]
        == decayed_tones[date(2023, 7, 20)]
        == (0.5 * 8 + 2) / 1.5
    )
    assert decayed_tones[date(2023, 7, 21)] == 6 * 0.5**200


def test_includes_late_article_when_wait_equals_arrival_delay(spark, inputs):
    news = [article(tone=1)] * 3 + [article(tone=5, loaded_at=at("2024-01-02 22:15"))]
    profile_df = robustness.arrival_delay_profile(
        spark, inputs(news=news), wait_minutes=[14, 15]
    )
    domestic_df = profile_df.filter(F.col("scope") == "TR")
    assert rows(domestic_df) == [("TR", 14, 0.75, 1, 1), ("TR", 15, 1, 0, 0)]


def test_deduplicating_pages_can_remove_company_from_ranking(spark, inputs):
    articles = make_article_pairs("2024-01-02 09:00", Cevra=3, BERX=2, Eges=1)
    news = [row | {"documentidentifier": None} for row in articles] + [
        article("Alpar", 9)
    ] * 2
    ranks_df = robustness.redelivery_effect(spark, inputs(news=news))
    assert rows(ranks_df, "rank", "label", "page_rank") == [
        (1, "Alpar", None),
        (2, "Cevra", 1),
        (3, "Berkan Çelik", 2),
        (4, "Egeş", 3),
    ]


def test_smoothed_ranking_favors_high_volume_over_two_high_tone_articles(spark, inputs):
    news = (
        [article("Alpar", 6)] * 2
        + [article("Cevra", 5)] * 20
        + [article("BERX", 0)] * 34
    )
    support_df = robustness.ranking_support(spark, inputs(news=news))
    assert rows(support_df, "rank", "steady_tone", "steady_rank") == [
        (1, pytest.approx(22 / 7), 2),
        (2, 4.4, 1),
        (3, pytest.approx(10 / 39), 3),
    ]
