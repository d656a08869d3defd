"""Data quality checks for feed defects that silently shrink or inflate results."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.numbers import mean_tone, tone_sums
from newstone.functions.records import is_late
from newstone.functions.text import null_if_empty
from newstone.operators.articles import filter_by_scope, tone_within
from newstone.operators.domains import with_country
from newstone.operators.groups import lookup_value
from newstone.operators.runs import HOUR
from newstone.session import materialize
from newstone.settings import DOMESTIC_SCOPE, DOMESTIC_COUNTRY, WINDOW_HOURS
from newstone.sources.inputs import DataDir


def news_quality_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count invalid IDs, late arrivals, duplicate IDs and missing fields per partition date."""
    corpus = Corpus(spark, data_dir)
    raw_tone = F.col("v2tone")
    counts = {
        "n_rows": F.count("*"),
        "n_bad_id": F.count_if(F.col("record_time").isNull()),
        "n_misfiled": F.count_if(F.to_date("record_time") != F.col("partition_date")),
        "n_late": F.count_if(is_late()),
        "n_repeated_ids": F.count("gkgrecordid") - F.count_distinct("gkgrecordid"),
        "n_no_outlet": F.count_if(F.col("outlet").isNull()),
        "n_no_domain": F.count_if(F.col("domain").isNull()),
        "n_no_themes": F.count_if(null_if_empty(F.col("v2themes")).isNull()),
        "n_null_tone": F.count_if(raw_tone.isNull()),
        "n_bad_tone": F.count_if(raw_tone.isNotNull() & F.col("tone").isNull()),
        "n_extreme_tone": F.count_if(~tone_within()),
    }
    return (
        corpus.with_domain(corpus.articles)
        .groupBy("partition_date")
        .agg(*[count.alias(name) for name, count in counts.items()])
    )


def feed_gaps(
    spark: SparkSession, data_dir: DataDir, *, slot_minutes: int = 15
) -> DataFrame:
    """Find the intervals in which a scope had no articles, and count the runs affected by each."""
    corpus = Corpus(spark, data_dir)
    slot_seconds = slot_minutes * 60
    slot_start = F.floor(F.unix_seconds("record_time") / slot_seconds) * slot_seconds
    slots = filter_by_scope(corpus.articles).select("scope", slot_start.alias("end"))
    scope_window = Window.partitionBy("scope").orderBy("end")
    start, end = F.col("start"), F.col("end")
    return (
        slots.distinct()
        .dropna()
        .withColumn("start", F.lag(end).over(scope_window) + slot_seconds)
        .filter(start < end)
        .select(
            "scope",
            F.timestamp_seconds(start).alias("gap_start"),
            F.timestamp_seconds(end).alias("gap_end"),
            ((end - start) / slot_seconds).cast("bigint").alias("n_slots"),
            corpus.runs()
            .count_between(start, end + WINDOW_HOURS * HOUR)
            .alias("n_runs"),
        )
    )


def scope_country_mismatch(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the domains whose scope contradicts their main country, with their share of the scope.

    The typical case is a domestic outlet on a ``.com`` domain, which is classified as international.
    """
    corpus = Corpus(spark, data_dir)
    domain_stats = materialize(
        corpus.with_domain(corpus.usable_articles)
        .groupBy("domain", "scope")
        .agg(*tone_sums())
    )
    scope_totals = domain_stats.groupBy("scope").agg(
        F.sum("n_articles").alias("n_scope")
    )
    return (
        with_country(domain_stats, corpus.outlet_lookup)
        .filter(
            (F.col("scope") == DOMESTIC_SCOPE)
            != (F.col("countrycode") == DOMESTIC_COUNTRY)
        )
        .withColumn("n_scope", lookup_value(scope_totals, "scope"))
        .select(
            "domain",
            "scope",
            "countrycode",
            F.col("n_articles").alias("n_rows"),
            mean_tone().alias("avg_tone"),
            (F.col("n_articles") / F.col("n_scope")).alias("scope_share"),
        )
    )
