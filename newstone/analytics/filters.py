"""Diagnostics for the articles retained and dropped by the theme filter and other filter stages."""

from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.literals import single_row
from newstone.functions.text import list_names, lowered
from newstone.operators.articles import filter_by_scope, tone_within
from newstone.operators.groups import top_n_per_group, add_empty_groups
from newstone.operators.matching import Matcher, has_hit
from newstone.session import materialize
from newstone.settings import THEME_TERMS
from newstone.sources.inputs import DataDir

NO_SCOPE = "none"
NO_THEME = "(none)"


def filter_funnel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the articles remaining after each successive filter, per day and scope.

    Dictionary matching runs only on articles that pass all the cheaper filters.
    """
    corpus = Corpus(spark, data_dir)
    filters = {
        "n_timed": F.col("record_time").isNotNull(),
        "n_toned": F.col("tone").isNotNull(),
        "n_in_range": tone_within(),
        "n_financial": F.col("financial"),
    }
    flagged = corpus.articles.withColumns(
        dict(zip(filters, accumulate(filters.values(), and_)))
    )
    search_text = F.when(F.col("n_financial"), F.col("search_text"))
    matcher_input = flagged.withColumn("search_text", search_text)
    return (
        Matcher(corpus.companies)
        .annotate(matcher_input)
        .fillna({"scope": NO_SCOPE})
        .groupBy("partition_date", "scope")
        .agg(
            F.count("*").alias("n_rows"),
            *[F.count_if(col_name).alias(col_name) for col_name in filters],
            F.count_if(F.size("mentions") > 0).alias("n_named"),
            F.count_if(has_hit()).alias("n_confirmed"),
        )
    )


def theme_term_attribution(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Count the articles matched by each theme filter term and find its most frequent theme.

    ``n_sole`` counts articles matched by that term alone. ``n_inside_word`` counts articles where
    the term only matches inside another word, such as ``stock`` in ``livestock``.
    """
    terms = F.lit(list(THEME_TERMS))

    def find_terms(col_name: str) -> Column:
        return F.filter(terms, lambda term: F.col(col_name).contains(term))

    themes = (
        Corpus(spark, data_dir)
        .table("news")
        .select(lowered("v2themes").alias("themes"))
    )
    is_word_prefix = F.lit(None)
    for term in THEME_TERMS:
        prefix_match = F.col("themes").rlike(f"{term}(?<![a-z]{term})")
        is_word_prefix = F.when(F.col("term") == term, prefix_match).otherwise(
            is_word_prefix
        )
    term_matches = (
        themes.withColumn("terms", F.explode(F.array(find_terms("themes"))))
        .withColumn("term", F.explode("terms"))
        .select(
            "term",
            F.size("terms").alias("n_terms"),
            is_word_prefix.alias("starts_a_word"),
        )
    )
    all_terms = single_row(spark).select(F.explode(terms).alias("term"))
    counts = (
        add_empty_groups(term_matches, all_terms, ["term"])
        .groupBy("term")
        .agg(
            F.count("n_terms").alias("n_rows"),
            F.count_if(F.col("n_terms") == 1).alias("n_sole"),
            F.count_if(~F.col("starts_a_word")).alias("n_inside_word"),
        )
    )
    top_themes = (
        themes.select(F.explode(list_names("themes")).alias("theme"))
        .groupBy("theme")
        .count()
        .withColumn("term", F.explode(find_terms("theme")))
        .groupBy("term")
        .agg(F.min_by("theme", F.struct(-F.col("count"), "theme")).alias("top_theme"))
    )
    return counts.join(top_themes, "term", "left")


def dropped_article_themes(
    spark: SparkSession, data_dir: DataDir, *, count: int = 10
) -> DataFrame:
    """Return the most frequent themes in non-financial articles that mention a leading company.

    High-ranking business themes are candidates for inclusion in the theme filter.
    """
    corpus = Corpus(spark, data_dir)
    dropped = filter_by_scope(corpus.articles).filter(~F.col("financial"))
    themes = F.coalesce(
        F.nullif(list_names("v2themes"), F.array()), F.array(F.lit(NO_THEME))
    )
    group_cols = ["scope", "ticker"]
    counts = materialize(
        Matcher(corpus.leaders)
        .hits(dropped)
        .select(*group_cols, F.posexplode(themes).alias("position", "theme"))
        .groupBy(*group_cols, "theme")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("position") == 0).alias("n_leading"),
        )
    )
    totals = counts.groupBy(*group_cols).agg(F.sum("n_leading").alias("n_dropped"))
    return (
        top_n_per_group(counts, group_cols, [F.desc("n_rows"), "theme"], count)
        .join(totals, group_cols)
        .select(*group_cols, "rank", "theme", "n_rows", "n_dropped")
    )
