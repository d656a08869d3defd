"""Nested run reports that combine the results of a run with the settings that produced them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstone.functions.display import round_for_display, run_tag
from newstone.functions.numbers import mean_tone
from newstone.operators.gauge import GAUGE_KEY, gauge_aggregates
from newstone.operators.groups import add_empty_groups
from newstone.operators.posts import ranking_job_type
from newstone.settings import FOREIGN_SCOPE, DOMESTIC_SCOPE, Settings


def gauge_reports(
    tones: DataFrame, due_runs: DataFrame, settings: Settings
) -> DataFrame:
    """Build one report per run in ``due_runs`` with settings, both gauges and per-keyword stats."""
    keyword = F.struct("label", "scope", mean_tone().alias("tone_avg"), "n_articles")
    per_scope = (
        add_empty_groups(tones, due_runs, GAUGE_KEY)
        .groupBy(*GAUGE_KEY)
        .agg(
            *gauge_aggregates(settings.min_keyword_articles),
            F.array_sort(
                F.collect_list(F.when(F.col("label").isNotNull(), keyword))
            ).alias("keywords"),
        )
    )
    summary = F.struct(
        "scope",
        round_for_display("gauge").alias("gauge"),
        "n_articles",
        "n_keywords",
        "n_keywords_total",
    )
    keywords_by_scope = F.array_sort(F.collect_list(F.struct("scope", "keywords")))
    return per_scope.groupBy("as_of").agg(
        run_tag(),
        *_common_settings_columns(settings),
        F.lit(settings.min_gauge_articles).alias("min_articles_total"),
        F.lit(settings.min_keyword_articles).alias("min_articles_per_keyword"),
        F.max(F.when(F.col("scope") == DOMESTIC_SCOPE, summary)).alias("turkey"),
        F.max(F.when(F.col("scope") == FOREIGN_SCOPE, summary)).alias("g20"),
        F.flatten(keywords_by_scope["keywords"]).alias("per_keyword"),
    )


def ranking_reports(run_rankings: DataFrame, settings: Settings) -> DataFrame:
    """Build one report per non-skipped ranking with settings, totals, top N and all companies."""
    company_lists = [
        F.transform(name, lambda company: company.dropFields("single_source")).alias(
            name
        )
        for name in ("top_n", "all_companies")
    ]
    return run_rankings.filter(~F.col("skipped")).select(
        "as_of",
        "scope",
        "direction",
        ranking_report_name(),
        *_common_settings_columns(settings),
        F.lit(settings.min_company_articles).alias("min_articles"),
        "total_companies_qualified",
        "total_articles",
        *company_lists,
    )


def ranking_report_name() -> Column:
    """Build a ranking report's name from its scope, direction and run time."""
    return F.concat_ws("_", ranking_job_type(), run_tag()).alias("report")


def _common_settings_columns(settings: Settings) -> list[Column]:
    return [
        F.lit(settings.window_hours).alias("window_hours"),
        F.lit(settings.tone_limit).alias("tone_winsorize"),
        F.lit(settings.home_suffix).alias("home_suffix"),
        F.lit(list(settings.searched_fields)).alias("fields_searched"),
        F.lit(list(settings.theme_terms)).alias("theme_terms"),
    ]
