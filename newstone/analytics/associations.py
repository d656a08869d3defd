"""Co-occurrence analysis of companies and themes in company news."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.numbers import (
    fraction_sort_key,
    mean_tone,
    pooled_sums,
    tone_sums,
)
from newstone.functions.records import is_financial
from newstone.functions.text import list_names
from newstone.operators.groups import top_n_per_group
from newstone.operators.matching import Matcher, hit_values
from newstone.session import materialize
from newstone.sources.inputs import DataDir


def company_co_mentions(
    spark: SparkSession, data_dir: DataDir, *, min_shared: int = 2
) -> DataFrame:
    """Find pairs of companies mentioned in the same articles, with their mean tone and lift.

    Articles are pre-aggregated by company set. Pairs are then generated within each distinct set,
    whose size is bounded by the dictionary, and partially aggregated before the shuffle.
    """
    corpus = Corpus(spark, data_dir)
    company_sets = materialize(
        Matcher(corpus.companies)
        .rows_with_hits(corpus.usable_articles)
        .groupBy(F.array_sort(F.array_distinct(hit_values("label"))).alias("labels"))
        .agg(*tone_sums())
    )
    members = company_sets.select(
        "*", F.posexplode("labels").alias("position", "label_b")
    )
    totals = members.groupBy("label_b").agg(F.sum("n_articles").alias("n_b"))
    pairs = (
        members.withColumn(
            "label_a", F.explode(F.slice("labels", 1, F.col("position")))
        )
        .groupBy("label_a", "label_b")
        .agg(*pooled_sums())
        .filter(F.col("n_articles") >= min_shared)
    )
    n_total = company_sets.agg(F.sum("n_articles")).scalar()
    return (
        pairs.join(totals, "label_b")
        .join(totals.toDF("label_a", "n_a"), "label_a")
        .select(
            "label_a",
            "label_b",
            F.col("n_articles").alias("n_both"),
            "n_a",
            "n_b",
            mean_tone().alias("avg_tone"),
            (F.col("n_articles") / F.col("n_a") * n_total / F.col("n_b")).alias("lift"),
        )
    )


def company_theme_profile(
    spark: SparkSession, data_dir: DataDir, *, count: int = 5, min_rows: int = 5
) -> DataFrame:
    """Return each company's top themes by lift, with their mean tone."""
    corpus = Corpus(spark, data_dir)
    # A null label or theme means "any", so a single aggregation also yields the marginal totals.
    labels = F.array_append(F.array_distinct(hit_values("label")), None)
    cube = materialize(
        Matcher(corpus.companies)
        .annotate(corpus.usable_articles)
        .select("tone", labels.alias("labels"), "v2themes")
        .withColumn("theme", F.explode(F.array_append(list_names("v2themes"), None)))
        .withColumn("label", F.explode_outer("labels"))
        .groupBy("label", "theme")
        .agg(F.count("*").alias("n_rows"), F.avg("tone").alias("avg_tone"))
    )
    any_label = F.col("label").isNull()
    any_theme = F.col("theme").isNull()
    n_rows = F.col("n_rows")
    n_total = cube.filter(any_label & any_theme).select(n_rows).scalar()
    theme_totals = cube.filter(any_label).select("theme", n_rows.alias("n_theme"))
    label_totals = cube.filter(any_theme).select("label", n_rows.alias("n_label"))
    candidates = cube.filter(~any_label & (n_rows >= min_rows)).join(
        theme_totals, "theme"
    )
    # Within a label, lift is proportional to n_rows / n_theme, so rank by that ratio.
    order = [fraction_sort_key(n_rows, "n_theme").desc(), n_rows.desc(), "theme"]
    return (
        top_n_per_group(candidates, ["label"], order, count)
        .join(label_totals, "label")
        .select(
            "label",
            "rank",
            "theme",
            n_rows,
            (n_rows / F.col("n_theme") * n_total / F.col("n_label")).alias("lift"),
            "avg_tone",
        )
    )


def frequent_theme_sets(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    min_percent: float = 1,
    min_baskets: int = 5
) -> DataFrame:
    """Mine frequent theme itemsets from company news to help refine the theme filter.

    Uses parallel FP-growth. Each distinct theme list is one basket, so reprints count once.
    """
    corpus = Corpus(spark, data_dir)
    baskets = materialize(
        Matcher(corpus.companies)
        .rows_with_hits(corpus.articles.dropna(subset="v2themes"))
        .select("v2themes")
        .distinct()
        .select(list_names("v2themes").alias("items"))
    )
    n_baskets = baskets.count()
    min_count = max(min_baskets, math.ceil(n_baskets * min_percent / 100))
    if min_count > n_baskets:
        itemsets = baskets.withColumn("freq", F.lit(0).cast("bigint")).limit(0)
    else:
        # FP-growth converts minSupport back to a count; subtract 0.5 to allow for rounding error.
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / n_baskets).fit(baskets).freqItemsets
        )
    theme_set = F.array_join(F.array_sort("items"), ";")
    return itemsets.select(
        theme_set.alias("theme_set"),
        F.size("items").alias("n_themes"),
        F.col("freq").alias("n_baskets"),
        F.try_divide("freq", F.lit(n_baskets)).alias("support"),
        is_financial(theme_set).alias("financial"),
    )
