"""Daily coverage checks for the dictionary and the theme filter.

These checks read two full daily partitions per ``run_day`` without time or tone filters, so they
report all available data rather than what a run would use. Each field is matched separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstone.functions.literals import single_row
from newstone.functions.numbers import total
from newstone.functions.text import first_item
from newstone.operators.articles import filter_financial, filter_by_scope
from newstone.operators.groups import (
    top_n_per_group,
    sample_per_group,
    add_empty_groups,
)
from newstone.operators.matching import find_field_mentions
from newstone.operators.runs import Days
from newstone.settings import FOREIGN_SCOPE, SCOPES

# The searched fields and their display names, in report order.
FIELD_NAMES = {
    "v2themes": "V2Themes",
    "v2organizations": "V2Orgs",
    "allnames": "AllNames",
    "v2persons": "V2Persons",
    "extras": "Extras",
    "documentidentifier": "URL",
}
THEMES_SAMPLE_LENGTH = 300
TONE_SAMPLE_LENGTH = 20
MIN_ORGANISATION_LENGTH = 3


def keyword_coverage(articles: DataFrame, keywords: DataFrame, days: Days) -> DataFrame:
    """Count matches per keyword, day and scope, with and without the theme filter. Keeps zeros."""
    by = ["run_day", "scope", "kind", "label"]
    matches = days.assign(
        find_field_mentions(filter_by_scope(articles), keywords)
    ).select(*by, "financial")
    all_groups = keywords.withColumn("run_day", days.each()).withColumn(
        "scope", F.explode(F.lit(list(SCOPES)))
    )
    n_unfiltered = F.count("financial")
    n_filtered = F.count_if("financial")
    return (
        add_empty_groups(matches, all_groups, by)
        .groupBy(*by)
        .agg(
            n_unfiltered.alias("no_filter"),
            n_filtered.alias("with_filter"),
            F.try_divide(100 * n_filtered, n_unfiltered).alias("pct"),
            ((n_unfiltered > 0) & (n_filtered == 0)).alias("all_dropped"),
        )
    )


def coverage_totals(coverage: DataFrame) -> DataFrame:
    """Sum filtered matches per day, scope and keyword kind. An article counts once per keyword."""
    return coverage.groupBy("run_day", "scope", "kind").agg(
        F.sum("with_filter").alias("with_filter")
    )


def is_covered_abroad() -> Column:
    """Return whether a ``keyword_coverage`` row is a company with foreign financial coverage."""
    return (
        (F.col("scope") == FOREIGN_SCOPE)
        & (F.col("kind") == "company")
        & (F.col("with_filter") > 0)
    )


def financial_counts(
    articles: DataFrame, days: Days, scopes: Sequence[str] = SCOPES
) -> DataFrame:
    """Count financial articles per day and scope, regardless of keyword matches."""
    by = ["run_day", "scope"]
    daily = (
        filter_financial(filter_by_scope(articles, scopes))
        .groupBy("partition_date", "scope")
        .count()
    )
    all_groups = single_row(articles.sparkSession).select(days.each().alias("run_day"))
    all_groups = all_groups.withColumn("scope", F.explode(F.lit(list(scopes))))
    return (
        add_empty_groups(days.assign(daily), all_groups, by)
        .groupBy(*by)
        .agg(total("count").alias("n_articles"))
    )


def leading_organisations(
    articles: DataFrame, days: Days, top_n: int = 30
) -> DataFrame:
    """Return the organisations most often listed first in financial articles, per day."""
    with_org = filter_financial(articles).withColumn(
        "org", first_item("v2organizations")
    )
    counts = (
        days.assign(with_org.filter(F.length("org") >= MIN_ORGANISATION_LENGTH))
        .groupBy("run_day", "org")
        .agg(F.count("*").alias("cnt"))
    )
    top_orgs = top_n_per_group(counts, ["run_day"], [F.desc("cnt"), "org"], top_n)
    return top_orgs.select("run_day", "rank", "org", "cnt")


def field_combinations(mentions: DataFrame, days: Days) -> DataFrame:
    """Count ``find_field_mentions`` rows per day, ticker and combination of matched fields.

    ``flags`` has one letter per field: T if it matched, F if not, and N if it is null.
    """
    matched = {name: F.col("in_field")[field] for field, name in FIELD_NAMES.items()}
    flags = F.concat(
        *[F.when(hit, "T").when(~hit, "F").otherwise("N") for hit in matched.values()]
    )
    found_in = F.concat_ws(", ", *[F.when(hit, name) for name, hit in matched.items()])
    return (
        days.assign(mentions)
        .groupBy("run_day", "ticker", flags.alias("flags"), found_in.alias("found_in"))
        .agg(F.count("*").alias("cnt"))
    )


def company_samples(mentions: DataFrame, days: Days, sample_size: int = 5) -> DataFrame:
    """Sample mentions per company and day, with their themes and raw tone, for manual review."""
    candidates = days.assign(mentions).select(
        "run_day",
        "ticker",
        "url",
        F.substring("v2themes", 1, THEMES_SAMPLE_LENGTH).alias("themes_sample"),
        "v2tone",
    )
    sample = sample_per_group(candidates, ["run_day", "ticker"], sample_size)
    return sample.select("run_day", "ticker", "pick", "url", "themes_sample", "v2tone")


def financial_samples(
    articles: DataFrame, days: Days, sample_size: int = 10
) -> DataFrame:
    """Sample financial articles per day, including each day's total number of candidates."""
    candidates = days.assign(filter_financial(articles)).select(
        "run_day",
        "url",
        F.substring("v2tone", 1, TONE_SAMPLE_LENGTH).alias("tone_sample"),
    )
    daily_counts = candidates.groupBy("run_day").agg(F.count("*").alias("n_candidates"))
    sample = sample_per_group(candidates, ["run_day"], sample_size).join(
        daily_counts, "run_day"
    )
    return sample.select("run_day", "pick", "url", "tone_sample", "n_candidates")
