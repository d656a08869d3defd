"""Tests that sampling queries return valid samples and approximations stay within error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from newstone.analytics.context import review_sample
from newstone.analytics.gauge_insight import gauge_confidence_interval
from newstone.analytics.sketches import (
    approx_company_reach,
    approx_frequent_names,
    approx_tone_quantiles,
)
from newstone.operators.bootstrap import generate_block_draws, bootstrap_gauge_intervals
from newstone.plans.diagnostics import (
    company_article_sample,
    field_provenance,
    financial_article_sample,
)
from tests.awkward import generate_edge_case_tables
from tests.support import article, at, rows


def group_by_key(records: list[tuple], key_length: int) -> dict[tuple, list[tuple]]:
    groups = defaultdict(list)
    for record in records:
        groups[record[:key_length]].append(record[key_length:])
    return groups


def assert_valid_sample(
    sample: list[tuple], candidates: list[tuple], key_length: int, size: int
):
    """Validate sample rows of the form ``(*group_key, pick_number, *candidate_values)``."""
    sample_groups = group_by_key(sample, key_length)
    candidate_groups = group_by_key(candidates, key_length)
    assert sample_groups and sample_groups.keys() == candidate_groups.keys()
    for key, sampled_rows in sample_groups.items():
        assert [row[0] for row in sampled_rows] == list(
            range(1, min(size, len(candidate_groups[key])) + 1)
        )
        assert Counter(row[1:] for row in sampled_rows) <= Counter(
            candidate_groups[key]
        )


@pytest.mark.parametrize("query", [review_sample, financial_article_sample])
def test_samples_ignore_row_order(spark, inputs, awkward_dir, query):
    reversed_dir = inputs(
        **{name: records[::-1] for name, records in generate_edge_case_tables().items()}
    )
    assert rows(query(spark, reversed_dir)) == rows(query(spark, awkward_dir))


def test_weekly_reach_is_within_tolerance_when_sketch_is_full(spark, inputs):
    news = [
        article(
            time=f"2024-01-0{day} 09:00",
            documentidentifier=f"https://a.example.tr/{page}",
        )
        for day in (1, 2)
        for page in range(15_000 * day)
    ]
    reach = rows(
        approx_company_reach(spark, inputs(news=news)), "approx_urls", "approx_domains"
    )
    assert reach == [
        (pytest.approx(15_000, rel=0.03), 1),
        (pytest.approx(30_000, rel=0.03), 1),
    ]


@pytest.mark.parametrize("options", [{}, {"tracked": 8}], ids=["at once", "enlarged"])
def test_finds_frequent_names_in_long_tailed_distribution(spark, inputs, options):
    period_by_name = {"Hub": 3, "Edge": 100, "Rare": 250}

    def make_allnames(index: int) -> str:
        common_names = [
            f"{name},1;{name},9"
            for name, period in period_by_name.items()
            if index % period == 0
        ]
        return ";".join(
            common_names + [f"Tail {index} {tail_index},5" for tail_index in range(12)]
        )

    news = [article(allnames=make_allnames(index)) for index in range(30_000)]
    news += [article(outlet="d.example"), article(allnames="Hub", outlet=None)]
    assert rows(approx_frequent_names(spark, inputs(news=news), **options)) == [
        ("TR", "Edge", pytest.approx(300, abs=75), 30_000),
        ("TR", "Hub", pytest.approx(10_000, abs=75), 30_000),
    ]


def bootstrap_gauge(
    articles: list[tuple], draws: int = 4_000
) -> tuple[float, np.ndarray]:
    """Return the gauge and its bootstrap distribution for ``(tone, labels)`` articles."""
    labels = sorted(
        {label for _, article_labels in articles for label in article_labels}
    )
    hits = np.array(
        [
            [article_labels.count(label) for label in labels]
            for _, article_labels in articles
        ],
        float,
    )
    tones = hits * np.array([[tone] for tone, _ in articles])
    n_articles = len(articles)
    resample_counts = np.random.default_rng(1).multinomial(
        n_articles, np.full(n_articles, 1 / n_articles), draws
    )
    weights = np.vstack([np.ones(n_articles), resample_counts])
    gauges = (
        np.ma.array(weights @ tones, mask=weights @ hits < 3) / (weights @ hits)
    ).mean(axis=1)
    return gauges[0], gauges[1:].compressed()


def assert_bounds_near_tail_quantiles(
    low: float, high: float, distribution: np.ndarray
):
    limits = np.percentile(distribution, [0.5, 6, 94, 99.5])
    assert limits[0] - 1e-9 <= low <= limits[1] + 1e-9
    assert limits[2] - 1e-9 <= high <= limits[3] + 1e-9


def test_multi_block_gauge_intervals_are_accurate_and_deterministic(spark):
    rng = np.random.default_rng(0)
    articles = [
        (
            float(rng.normal()),
            sorted(rng.choice(list("aabcd"), size=1 + n % 2).tolist()),
        )
        for n in range(400)
    ]
    articles_df = spark.createDataFrame(
        articles, "tone double, labels array<string>"
    ).withColumns({"as_of": F.lit(at("2024-01-02")), "scope": F.lit("TR")})
    first, second = (
        rows(bootstrap_gauge_intervals(articles_df.repartition(n), cells_per_block=50))[
            0
        ][2:]
        for n in (1, 5)
    )
    gauge, distribution = bootstrap_gauge(articles)
    assert first == pytest.approx(second)
    assert first[:2] == (400, pytest.approx(gauge))
    assert_bounds_near_tail_quantiles(*first[2:], distribution)


def test_multi_block_draws_preserve_total_sample_size():
    blocks = [np.array(weights) for weights in ([1, 2, 3], [40], [5, 9])]
    block_sizes = np.array([block.sum() for block in blocks])
    resample_counts = np.hstack(
        [
            np.vstack(
                list(
                    generate_block_draws(
                        block, block_sizes, index, run_seed=7, draws=950
                    )
                )
            )
            for index, block in enumerate(blocks)
        ]
    )
    assert resample_counts.sum(axis=1).tolist() == [60] * 950
    assert resample_counts.mean(axis=0) == pytest.approx(
        np.concatenate(blocks), abs=0.4
    )


def test_rejects_unachievable_sketch_error_bound(spark, inputs):
    with pytest.raises(ValueError, match="needs a sketch"):
        approx_frequent_names(
            spark, inputs(news=[article(allnames="A;B")]), max_error=1e-6
        )


def test_diagnostics_accept_ad_hoc_patterns_in_either_scope(spark, inputs):
    input_dir = inputs(
        news=[article("Zetra", outlet="d.example"), article("Zetra;Alpar", 2)]
    )
    foreign_df = field_provenance(spark, input_dir, patterns=["zet.?a"], scope="G20")
    assert rows(foreign_df, "ticker", "found_in", "cnt") == [("zet.?a", "V2Orgs", 1)]
    domestic_df = company_article_sample(
        spark, input_dir, tickers=["ALPX"], patterns=["zetra"]
    )
    assert rows(domestic_df, "ticker", "v2tone") == [
        ("ALPX", "2,2,3"),
        ("zetra", "2,2,3"),
    ]
    with pytest.raises(ValueError, match="Unknown tickers: ZETX"):
        field_provenance(spark, input_dir, tickers=["ALPX", "ZETX"])
