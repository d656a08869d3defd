"""Tests for editions, corrections, pattern probes and ranking stability on small synthetic inputs."""

import json
from pathlib import Path
from unittest import mock

import pytest

from newstone.analytics.ranking_insight import ranking_stability
from newstone.plans import audit, corrections, editions
from tests.support import (
    SimulatedCrash,
    article,
    at,
    list_data_files,
    make_feed_line,
    rows,
)


def test_each_example_edition_uses_its_own_settings(spark, inputs, output_dir):
    issuers = [("ZETX", "Zetra", "zetra", False), ("OMGX", "Omega", "omega", False)]
    window_start = "2023-12-31 09:30"
    tones = {"Zetra;Alpar": 10, "Omega;Alpar": 2}
    news = [
        article(names, tone, window_start, "a.example") for names, tone in tones.items()
    ]
    news = news * 3 + [article("Zetra", 11, outlet="a.example")]
    news += [article("Alpar", -2, "2024-01-03 09:30", v2themes="TAX_X")] * 3
    input_dir = inputs(news=news, other_issuers=issuers)
    with pytest.raises(ValueError, match="needs as_of"):
        editions.edition_publishing(spark, input_dir, output_dir=output_dir)
    result_df = editions.edition_publishing(
        spark, input_dir, as_of=editions.EXAMPLE_AS_OF, output_dir=output_dir
    )
    assert rows(result_df.drop("post_text")) == [
        ("index", "abroad", "gauge", 0, None, 0, None),
        ("index", "home", "gauge", 0, None, 3, -2),
        ("wider", "abroad", "gauge", 0, None, 0, None),
        ("wider", "home", "gauge", 0, None, 6, 6),
        ("wider", "home", "positive", 1, "Zetra", 3, 10),
        ("wider", "home", "positive", 2, "Omega", 3, 2),
    ]
    hashtags = {"index": "#VARX100", "wider": "#Wider"}
    assert all(
        hashtags[name] in text for name, text in rows(result_df, "edition", "post_text")
    )
    assert editions.EDITION_POSTS.at(spark, output_dir).read().count() == 10


def test_edition_from_file_overwrites_only_its_own_report(spark, inputs, output_dir):
    input_dir = inputs(news=[article()])
    config_path = Path(input_dir, "editions.json")
    for name, hours in (("daily", 24), ("long", 48), ("long", 96)):
        config_path.write_text(
            json.dumps([{"name": name, "settings": {"window_hours": hours}}])
        )
        editions.edition_publishing(
            spark,
            input_dir,
            editions_file=str(config_path),
            as_of=at("2024-01-05"),
            output_dir=output_dir,
        )
    reports = rows(
        editions.EDITION_REPORTS.at(spark, output_dir).read(), "edition", "settings"
    )
    hours = {
        name: json.loads(config)["settings"]["window_hours"] for name, config in reports
    }
    assert len(reports) == 2 and hours == {"daily": 24, "long": 96}


def test_incremental_corrections_match_full_run_and_skip_unaffected_days(
    spark, inputs, output_dir
):
    unaffected_news = [article(tone=5, time="2023-12-29 09:00")] * 3
    first, second, third = (article(tone=1) for _ in range(3))
    redelivery = {"loaded_at": at("2024-01-03")}
    lines = [
        make_feed_line(1, first | redelivery | {"v2tone": "7"}),
        (2, at("2024-01-03"), "cut"),
    ]
    lines += [make_feed_line(3, second | redelivery | {"v2tone": "n/a"})]
    news = [*unaffected_news, first, first, second, third]
    job = corrections.correction_propagation
    job(spark, inputs(news=news, feed_lines=lines[1:]), output_dir=output_dir)
    unaffected_files = {
        path
        for path in list_data_files(output_dir, "corrected_results")
        if "2023" in path
    }

    # This row is loaded after the feed line that retracted its ID, so it supersedes the retraction.
    updated_dir = inputs(
        news=[*news, second | {"loaded_at": at("2024-01-04")}], feed_lines=lines
    )
    result = rows(job(spark, updated_dir, output_dir=output_dir))
    assert (at("2024-01-02 22:00"), "gauge", "TR", None, None, 5, 4, 1, 2.5) in result
    assert (
        result
        == rows(job(spark, updated_dir))
        == rows(job(spark, updated_dir, output_dir=output_dir))
    )
    assert unaffected_files and unaffected_files < list_data_files(
        output_dir, "corrected_results"
    )
    assert rows(
        corrections.REJECTED_LINES.at(spark, output_dir).read(), "raw_line"
    ) == [("cut",)]


def test_each_correction_step_stays_queryable_and_recomputes_only_affected_runs(
    spark, inputs, output_dir
):
    news = [article(tone=1) for _ in range(3)] + [
        article("Nobody", time="2024-01-03 23:00")
    ]
    first, second, third, _ = news
    lines = [
        make_feed_line(1, first | {"loaded_at": at("2024-01-04"), "v2tone": "7"}),
        make_feed_line(2, second | {"loaded_at": at("2024-01-05"), "v2tone": "7"}),
        # Both are no-ops: line 3 is older than its news row, and line 4 duplicates an earlier update.
        make_feed_line(3, third | {"loaded_at": at("2024-01-01"), "v2tone": "9"}),
        make_feed_line(4, first | {"loaded_at": at("2024-01-06"), "v2tone": "7"}),
    ]
    for n_lines in (0, 1, 2, 4):
        input_dir = inputs(news=news, feed_lines=lines[:n_lines])
        corrections.correction_propagation(spark, input_dir, output_dir=output_dir)

    results_table = corrections.CORRECTED_RESULTS.at(spark, output_dir)
    evening_run = at("2024-01-02 22:00")
    for step, tone in enumerate([1, 3, 5, 5], 1):
        assert (evening_run, tone) in rows(
            corrections.get_results_at_step(results_table, step), "as_of", "tone"
        )
    recomputed = set(rows(results_table.read().filter("step > 1"), "step", "as_of"))
    affected_runs = at("2024-01-02 10:00"), evening_run, at("2024-01-03 07:00")
    assert recomputed == {(step, as_of) for step in (2, 3) for as_of in affected_runs}


def test_crash_between_hit_and_result_writes_loses_no_corrections(
    spark, inputs, output_dir, monkeypatch
):
    news = [article(name) for name in ("Alpar", "Cevra", "BERX") * 2]
    job = corrections.correction_propagation
    job(spark, inputs(news=news), output_dir=output_dir)
    retraction = make_feed_line(
        1, news[0] | {"loaded_at": at("2024-01-03"), "v2tone": "n/a"}
    )
    input_dir = inputs(news=news, feed_lines=[retraction])
    monkeypatch.setattr(
        corrections, "_recompute", mock.Mock(side_effect=SimulatedCrash)
    )
    with pytest.raises(SimulatedCrash):
        job(spark, input_dir, output_dir=output_dir)
    monkeypatch.undo()
    ranks_df = job(spark, input_dir, output_dir=output_dir).dropna(subset="old_rank")
    assert rows(ranks_df, "old_rank", "new_rank") == [(1, None), (2, None), (3, None)]


def test_pattern_probe_skips_invalid_patterns_and_unknown_tickers(
    spark, inputs, output_dir
):
    input_dir = inputs(
        news=[article("Zetra A,1;Zetra B,2;Alpar"), article("Zetra B", v2themes=None)]
    )
    result_df = audit.pattern_probe(
        spark,
        input_dir,
        patterns=["zetra", "(open"],
        tickers=["CEVX", "NONE"],
        scopes=["TR"],
        output_dir=output_dir,
    )
    assert rows(result_df) == [
        (r"\bcevra\b", "TR", 0, 0, 0, (0, 0, 0, 0, 0, 0), 0, None),
        ("zetra", "TR", 2, 1, 1, (0, 0, 2, 0, 0, 0), 2, "Zetra B"),
    ]
    assert rows(audit.PROBE_SAMPLES.at(spark, output_dir).read(), "pick") == [
        (1,),
        (2,),
    ]


def test_bootstrap_stability_is_low_with_two_articles_per_company(spark, inputs):
    news = [
        article(name, tone) for tone, name in enumerate(["Alpar", "Cevra", "BERX"])
    ] * 2
    # Each company needs exactly two of the six bootstrap draws: 6! / (2! 2! 2!) of 3^6 outcomes.
    expected_prob = pytest.approx(90 / 729, abs=0.04)
    assert [row[3:] for row in rows(ranking_stability(spark, inputs(news=news)))] == [
        (1, "Berkan Çelik", 2, 2, expected_prob, expected_prob),
        (2, "Cevra", 2, 1, expected_prob, expected_prob),
        (3, "Alpar", 2, 0, expected_prob, expected_prob),
    ]
