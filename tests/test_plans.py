"""Tests for the physical plan properties that jobs need to scale to large news datasets."""

import re

import pytest

from newstone.analytics import filters, gauge_variants, ranking_insight, trends
from newstone.plans import diagnostics, gauges, rankings, stages
from newstone.sources.inputs import Locations
from tests.support import article, at, rows


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    """Return a function that splits a query's formatted plan into one section per operator."""

    def get_plan_sections(query) -> list[str]:
        query(spark, awkward_dir).explain("formatted")
        return re.split(r"^\(\d+\) ", capsys.readouterr().out, flags=re.MULTILINE)[1:]

    return get_plan_sections


def find_plan_operators(plan: list[str], operator: str) -> list[str]:
    return [section for section in plan if section.startswith(operator)]


@pytest.mark.parametrize(
    "query",
    [
        gauges.gauge_post_text,
        rankings.ranking_post_text,
        diagnostics.keyword_coverage,
        filters.filter_funnel,
        gauge_variants.gauge_parameter_sweep,
        ranking_insight.point_in_time_ranking,
        ranking_insight.rank_movement,
        trends.whole_market_tone,
    ],
)
def test_texts_are_scanned_once_matched_once_and_never_shuffled(plan_of, query):
    plan = plan_of(query)
    assert (
        sum("news.parquet" in scan for scan in find_plan_operators(plan, "Scan")) == 1
    )
    assert len(find_plan_operators(plan, "ArrowEvalPython")) == 1
    assert sum(section.count("concat_ws( , coalesce(v2themes") for section in plan) == 1
    assert not any(
        re.search("search_text|extras", shuffle)
        for shuffle in find_plan_operators(plan, "Exchange")
    )
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert not find_plan_operators(plan, slow_operator)


def test_hits_per_run_does_not_shuffle(plan_of):
    assert not find_plan_operators(plan_of(stages.hits_per_run), "Exchange")


def test_scan_prunes_unused_columns(plan_of):
    [scan] = find_plan_operators(plan_of(stages.article_tones), "Scan")
    assert "ReadSchema: struct<gkgrecordid:string,v2tone:string>" in scan


def test_sample_limit_is_applied_before_shuffle(plan_of):
    plan = plan_of(diagnostics.company_article_sample)
    [shuffle] = find_plan_operators(plan, "Exchange")
    assert plan[plan.index(shuffle) - 1].startswith("WindowGroupLimit")


def test_scan_prunes_partitions_outside_time_window(spark, inputs, output_dir):
    input_dir = inputs(
        news=[article(tone=day, time=f"2024-01-0{day} 01:00") for day in range(1, 5)]
    )
    spark.read.parquet(f"{input_dir}/news.parquet").write.parquet(
        output_dir, partitionBy="partition_date"
    )
    locations = Locations(input_dir, {"news": output_dir})
    scan_df = stages.news_scan(spark, locations, as_of=at("2024-01-03 07:00"))
    assert rows(scan_df, "v2tone") == [("2,2,3",), ("3,2,3",)]
    plan = scan_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*partition_date#\d+ >= 2024-01-02", plan)
