"""Tests for gauges, rankings, posts and their persisted outputs, with hand-computed results."""

import json
from dataclasses import replace
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from newstone.operators.dictionaries import DictionaryError
from newstone.operators.posts import build_ranking_posts
from newstone.operators.ranking import rankings
from newstone.operators.runs import Days
from newstone.plans import diagnostics
from newstone.plans.gauges import gauge_backfill, gauge_run
from newstone.plans.outbox import read_publishable_posts, scheduled_posts
from newstone.plans.rankings import RANKING_HISTORY, ranking_backfill, ranking_run
from newstone.settings import TURKISH_TEMPLATES, Settings
from newstone.sources.catalog import OUTBOX, OUTLET_LOOKUP, RANKING_REPORTS
from newstone.sources.inputs import Locations
from tests.support import DEFAULT_TABLES, article, at, list_data_files, rows

SECOND_OF_JANUARY = Days(date(2024, 1, 2), date(2024, 1, 2))

AS_OF = at("2024-01-02 22:00")


def make_ranking_news(time: str = "2024-01-02 09:00") -> list[dict]:
    """Build news for five companies: three positive, one negative and one with a single article."""
    coverage = {
        "Alpar": [(3, "a"), (5, "a")],
        "Berkan Celik": [(1, "a"), (2, "a"), (3, "z")],
        "Cevra": [(-1, "a"), (1, "b")],
        "DORX": [(-2, "a"), (-4, "b")],
        "Eges": [(9, "a")],
    }
    return [
        article(name, tone, time, f"{site}.example.tr")
        for name, articles in coverage.items()
        for tone, site in articles
    ]


def test_gauge_run_averages_keyword_means_and_writes_outputs(
    spark, inputs, output_dir, caplog
):
    tones = {"Alpar": [1, 2, 3], "Cevra": [-1] * 6, "BERX": [10, 10]}
    news = [article(name, tone) for name, values in tones.items() for tone in values]
    gauge_run(spark, inputs(news=news[:3]), as_of=AS_OF, output_dir=output_dir)
    input_dir = inputs(news=news, outlets=[("a", "TR", 1)])
    result_df = gauge_run(spark, input_dir, as_of=AS_OF, output_dir=output_dir)

    assert rows(result_df) == [
        ("G20", None, "Veri Yok", 0, 0, 0),
        ("TR", 0.5, "Nötr", 11, 2, 3),
    ]
    assert "companies: found 5, expected 100" in caplog.text
    assert rows(OUTLET_LOOKUP.at(spark, output_dir).read()) == [("a", "TR", 1)]
    [report_file] = Path(output_dir).glob("gauge_reports/run_tag=20240102_2200/*.json")
    report = json.loads(report_file.read_text())
    assert report["g20"]["gauge"] is None and len(report["per_keyword"]) == 3
    assert rows(OUTBOX.at(spark, output_dir).read(), "post_text") == [
        (
            "VARX100 Haber Duygu Göstergesi\n02.01.2024 22:00 UTC\n\n"
            "TÜRKİYE: +0.50 (Nötr)\n  11 haber analiz edildi\n\n"
            "ULUSLARARASI: N/A (Veri Yok)\n  0 haber analiz edildi\n\n"
            + TURKISH_TEMPLATES.footer,
        )
    ]


def test_window_is_inclusive_and_prunes_other_partitions(spark, inputs, tmp_path):
    included = [
        article("Alpar", 15, "2024-01-01 09:30:10"),
        article("Alpar", -15, "2024-01-02 09:30:10"),
        article("Alpar", 3.012),
    ]
    excluded = [
        article(time="2024-01-01 09:30:09"),
        article(time="2024-01-02 09:30:11"),
        article(tone=15.01),
        article(partition_date=date(2024, 1, 3)),
    ]
    input_dir = inputs(news=included + excluded)
    partitioned_dir = tmp_path / "by_day"
    news_df = spark.read.parquet(f"{input_dir}/news.parquet")
    news_df.write.parquet(str(partitioned_dir), partitionBy="partition_date")
    (partitioned_dir / "partition_date=2024-01-03" / "broken.parquet").write_text(
        "unreadable on purpose"
    )
    as_of = datetime(2024, 1, 2, 12, 30, 10, tzinfo=timezone(timedelta(hours=3)))
    result_df = gauge_run(
        spark, Locations(input_dir, {"news": str(partitioned_dir)}), as_of=as_of
    )
    assert rows(result_df)[1] == ("TR", 1.0, "Nötr", 3, 1, 1)


@pytest.mark.parametrize("job", [gauge_run, ranking_run])
def test_duplicate_ticker_fails_run_before_any_write(spark, inputs, output_dir, job):
    input_dir = inputs(entities=DEFAULT_TABLES["entities"] * 2)
    with pytest.raises(DictionaryError):
        job(spark, input_dir, as_of=AS_OF, output_dir=output_dir)
    assert not Path(output_dir).exists()


@pytest.mark.parametrize("options", [{"scopes": ["EU"]}, {"directions": ["sideways"]}])
def test_unknown_scopes_and_directions_are_rejected(spark, options):
    with pytest.raises(ValueError, match="must be one of"):
        ranking_run(spark, "never read", **options)


def test_ranking_run_warns_on_single_source_and_skips_short_lists(
    spark, inputs, output_dir, caplog
):
    options = {"as_of": AS_OF, "scopes": ["TR"], "output_dir": output_dir}
    result_df = ranking_run(spark, inputs(news=make_ranking_news()), **options)
    assert [row[1:] for row in rows(result_df)] == [
        ("negative", 0, *[None] * 6, "Only 1 companies with negative tone"),
        ("positive", 1, "Alpar", 2, 4.0, "a.example.tr", 1, True, None),
        ("positive", 2, "Berkan Çelik", 3, 2.0, "z.example.tr", 2, False, None),
        ("positive", 3, "Cevra", 2, 0.0, "b.example.tr", 2, False, None),
    ]
    assert [message for message in caplog.messages if "single source" in message] == [
        "Alpar (TR): its 2 articles have a single source, a.example.tr"
    ]
    reports_table = RANKING_REPORTS.at(spark, output_dir)
    assert rows(
        reports_table.read(), "report", "total_companies_qualified", "total_articles"
    ) == [("ranking_tr_positive_20240102_2200", 3, 10)]

    reduced_input_dir = inputs(news=make_ranking_news()[:5])
    ranking_run(spark, reduced_input_dir, directions=["positive"], **options)
    assert rows(reports_table.read()) == []
    assert rows(
        OUTBOX.at(spark, output_dir).read(), "job_type", "reason", "post_text"
    ) == [
        ("ranking_tr_negative", "Only 1 companies with negative tone", None),
        ("ranking_tr_positive", "Only 2 companies qualified", None),
    ]


def test_ranking_post_truncates_at_first_line_over_length_limit(spark):
    stats_df = spark.createDataFrame(
        [
            (at("2024-01-02 10:00+00:00"), "TR", "positive", label, 2, tone)
            for label, tone in (("A", 3.0), ("B" * 150, 2.0), ("C", 1.0))
        ],
        ["as_of", "scope", "direction", "label", "n_articles", "avg_tone"],
    )
    body = (
        "VARX100 En Pozitif Haberler (TÜRKİYE)\n02.01.2024 10:00 UTC (24sa)\n\n"
        "1. A: +3.00 (2 haber)\n\n"
    )
    assert rows(build_ranking_posts(rankings(stats_df)), "post_text") == [
        (body + TURKISH_TEMPLATES.footer,)
    ]
    templates = replace(TURKISH_TEMPLATES, footer="x" * 300)
    long_footer_df = build_ranking_posts(
        rankings(stats_df), Settings(wording=templates)
    )
    assert rows(long_footer_df, "post_text") == [(body.ljust(277, "x") + "...",)]


def test_backfill_rerun_overwrites_only_requested_day(spark, inputs, output_dir):
    full_input_dir = inputs(
        news=make_ranking_news("2024-01-01 09:00") + make_ranking_news()
    )
    for job in (gauge_backfill, ranking_backfill):
        before = rows(
            job(spark, full_input_dir, output_dir=output_dir), "as_of", "n_articles"
        )
        rerun_df = job(spark, inputs(), days=SECOND_OF_JANUARY, output_dir=output_dir)
        after = rows(rerun_df.filter(F.col("n_articles") > 0), "as_of", "n_articles")
        assert {as_of.day for as_of, n_articles in before if n_articles} == {1, 2}
        assert after == [(as_of, n) for as_of, n in before if n and as_of.day == 1]
    is_domestic_skip = (F.col("scope") == "TR") & (F.col("rank") == 0)
    skipped_df = RANKING_HISTORY.at(spark, output_dir).read().filter(is_domestic_skip)
    assert rows(skipped_df, "as_of", "reason") == [
        (at("2024-01-02 10:00"), "Only 0 companies qualified")
    ]


def test_schedule_resumes_missing_runs_and_reruns_on_request(spark, inputs, output_dir):
    input_dir = inputs(news=make_ranking_news("2024-01-01 09:00") + make_ranking_news())
    gauge_run(spark, input_dir, as_of=AS_OF, output_dir=output_dir)
    initial_files = list_data_files(output_dir, "outbox")

    resumed_rows = rows(scheduled_posts(spark, input_dir, output_dir=output_dir))
    all_files = list_data_files(output_dir, "outbox")
    assert resumed_rows == rows(scheduled_posts(spark, input_dir))
    assert len(all_files) == 8 and initial_files < all_files
    assert len(rows(read_publishable_posts(spark, output_dir))) == 6

    scheduled_posts(spark, input_dir, output_dir=output_dir)
    assert list_data_files(output_dir, "outbox") == all_files
    rerun_df = scheduled_posts(
        spark, input_dir, days=SECOND_OF_JANUARY, rerun=True, output_dir=output_dir
    )
    assert rows(rerun_df) == resumed_rows
    assert list_data_files(output_dir, "outbox") & all_files == {
        path for path in all_files if "run_tag=20240101" in path
    }


def test_invalid_keyword_regex_is_logged_and_skipped(spark, inputs, caplog):
    input_dir = inputs(
        news=[article("Lira")], market_terms=[("broken", "li(ra"), ("fine", "li(ra)")]
    )
    report_df = diagnostics.coverage_diagnostic(spark, input_dir).filter(
        F.col("section") == "terms_tr"
    )
    assert rows(report_df, "label", "with_filter") == [("fine", 1)]
    assert "Skipping keyword 'broken'" in caplog.text


def test_exploration_writes_side_outputs_for_requested_tickers(
    spark, inputs, output_dir
):
    input_dir = inputs(
        news=[
            article(";Eges,4;Alpar,9", v2persons=""),
            article("Eges", v2themes="SPORT"),
            article("AB;Later"),
            article("Eges", time="2024-01-03 09:00"),
        ]
    )
    result_df = diagnostics.exploration_diagnostic(
        spark,
        input_dir,
        days=SECOND_OF_JANUARY,
        tickers=["EGEX"],
        output_dir=output_dir,
    )

    def read_rows(spec, *columns):
        return rows(spec.at(spark, output_dir).read(), *columns)

    assert rows(result_df) == [(date(2024, 1, 2), 1, "Eges,4", 1)]
    assert read_rows(diagnostics.COMPANY_SAMPLES, "ticker", "pick") == [
        ("EGEX", 1),
        ("EGEX", 2),
    ]
    assert read_rows(diagnostics.FINANCIAL_SAMPLES, "pick", "n_candidates") == [
        (1, 2),
        (2, 2),
    ]
    assert read_rows(diagnostics.FIELD_COMBINATIONS, "flags", "cnt") == [
        ("FTNFNF", 1),
        ("FTNNNF", 1),
    ]


@pytest.mark.parametrize("job", [gauge_run, ranking_run])
def test_writing_output_requires_as_of(spark, output_dir, job):
    with pytest.raises(ValueError, match="needs as_of"):
        job(spark, "never read", output_dir=output_dir)


def test_custom_settings_apply_to_results_reports_and_posts(spark, inputs, output_dir):
    settings = Settings.from_json(
        json.dumps(
            {
                "home_suffix": ".de",
                "theme_terms": ["sport"],
                "window_hours": 48,
                "tone_limit": 30,
                "min_keyword_articles": 1,
                "min_company_articles": 1,
                "min_ranked_companies": 2,
                "ranking_length": 1,
                "wording": {
                    "home": "INLAND",
                    "gauge_title": "Stimmung %s\n",
                    "footer": "#DAX",
                },
            }
        )
    )
    news = [
        article(name, tone, time, "a.example.de", v2themes="SPORT")
        for name, tone, time in (
            ("Alpar", 20, "2023-12-31 22:00"),
            ("Cevra", 4, "2024-01-02 09:00"),
            ("Cevra", 9, "2023-12-31 21:59"),
        )
    ]
    locations = Locations(inputs(news=[*news, article()]), settings=settings)
    options = {"as_of": AS_OF, "output_dir": output_dir}
    gauges_df = gauge_run(spark, locations, **options)
    ranks_df = ranking_run(
        spark, locations, scopes=["TR"], directions=["positive"], **options
    )
    assert rows(gauges_df, "scope", "gauge") == [("G20", None), ("TR", 12)]
    assert rows(ranks_df, "label", "avg_tone") == [("Alpar", 20)]

    reports = [
        json.loads(f.read_text()) for f in Path(output_dir).glob("*_reports/*/*.json")
    ]
    keys = "home_suffix", "theme_terms", "window_hours", "tone_winsorize"
    assert [list(map(report.get, keys)) for report in reports] == [
        [".de", ["sport"], 48, 30]
    ] * 2
    posts = dict(rows(OUTBOX.at(spark, output_dir).read(), "job_type", "post_text"))
    assert posts["gauge"].startswith("Stimmung 02.01.2024 22:00\nINLAND: +12.00")
    assert all(text.endswith("#DAX") for text in posts.values())
