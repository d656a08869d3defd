"""Tests for audit trails, peer tone and exponentially weighted means, with hand-computed results."""

from datetime import timedelta

import pytest

from newstone.analytics.trends import (
    DAILY_DECAY,
    company_daily_trend,
    company_peer_tone,
)
from newstone.plans.audit import run_audit_trail
from tests.support import article, at, rows


def test_audit_trail_reports_first_failed_filter_per_article(spark, inputs):
    news = [
        article("Alpar", "n/a", title="a", v2themes=None),
        article("Alpar", 15.5, title="b", v2themes=None),
        article("Alpar", 1, title="c", v2themes="SPORT", outlet=None),
        article("Alpar", 1, title="d", outlet=None),
        article("Doruk", 1, title="e"),
        article("Doruk;Cevra;VARX 100", -15, "2024-01-01 22:00", title="f"),
        article("Alpar", 1, "2024-01-01 21:59:59", title="too early"),
        article(
            "Alpar", 1, title="filed too late", partition_date=at("2024-01-03").date()
        ),
    ]
    audit_df = run_audit_trail(spark, inputs(news=[*news, news[4]]))
    assert rows(
        audit_df, "title", "status", "keywords", "companies", "unconfirmed"
    ) == [
        ("a", "no_tone", ("Alpar",), ("ALPX",), ()),
        ("b", "extreme_tone", ("Alpar",), ("ALPX",), ()),
        ("c", "not_financial", ("Alpar",), ("ALPX",), ()),
        ("d", "no_scope", ("Alpar",), ("ALPX",), ()),
        ("e", "no_hit", (), (), ("DORX",)),
        ("e", "no_hit", (), (), ("DORX",)),
        ("f", "counted", ("Cevra", "exchange", "index"), ("CEVX", "DORX"), ()),
    ]


def test_peer_tone_matches_peers_by_theme_and_skips_days_without_news(spark, inputs):
    # Article counts for themes A, B, C: Alpar (3, 1, 0), Cevra (1, 0, 0), Berkan (0, 1, 0), Egeş (0, 0, 1).
    news = [
        article("Alpar", 1, v2themes="ECON_A,1;ECON_A,9"),
        article("Alpar", 3, v2themes="ECON_A;ECON_B"),
        article("Alpar", 5, "2024-01-03 09:00", v2themes="ECON_A"),
        article("Cevra", -4, v2themes="ECON_A"),
        article("BERX", 10, v2themes="ECON_B"),
        article("Eges", 7, v2themes="ECON_C"),
    ]
    first_day = at("2024-01-02").date()
    second_day = at("2024-01-03").date()
    assert rows(company_peer_tone(spark, inputs(news=news))) == [
        ("Alpar", first_day, ("Cevra", "Berkan Çelik"), 2, 2, 2, 3),
        ("Alpar", second_day, ("Cevra", "Berkan Çelik"), 1, 5, 0, None),
        ("Berkan Çelik", first_day, ("Alpar",), 1, 10, 1, 2),
        ("Cevra", first_day, ("Alpar",), 1, -4, 1, 2),
        ("Egeş", first_day, (), 1, 7, 0, None),
    ]


def test_decayed_mean_carries_forward_across_multi_year_gap(spark, inputs):
    days = [at("2010-01-01") + timedelta(days=offset) for offset in (0, 2, 5000)]
    news = [article(tone=tone, time=day) for tone, day in zip((8, 2, -3), days)]
    trend_df = company_daily_trend(spark, inputs(news=news)).dropna(
        subset="tone_decayed"
    )
    weighted_mean = (8 * DAILY_DECAY**2 + 2) / (DAILY_DECAY**2 + 1)
    means = [mean for _, mean in rows(trend_df, "record_day", "tone_decayed")]
    assert means == pytest.approx([8, 8, *[weighted_mean] * 4998, -3])
