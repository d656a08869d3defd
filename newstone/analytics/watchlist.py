"""Selection of the gauge's watchlist companies by news coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.literals import array_literal, single_row
from newstone.functions.numbers import total
from newstone.operators.cover import greedy_set_cover
from newstone.operators.dictionaries import keyword_dictionary
from newstone.operators.matching import hit_values
from newstone.session import materialize
from newstone.sources.inputs import DataDir


def watchlist_selection(
    spark: SparkSession, data_dir: DataDir, *, size: int = 15
) -> DataFrame:
    """Propose the gauge's watchlist by ranking companies on marginal article coverage.

    Usable articles matching a market term start out covered. Greedy set cover then picks the
    company that adds the most, breaking ties by ticker, and the first ``size`` are ``proposed``.
    Ambiguous names are excluded because the gauge does not check context.
    """
    corpus = Corpus(spark, data_dir)
    candidates = corpus.table("entities").filter(~F.col("needs_context"))
    keywords = keyword_dictionary(corpus.table("market_terms"), candidates)
    # Pre-aggregate articles that mention the same companies so later passes read less data.
    article_groups = materialize(
        corpus.matcher(keywords)
        .rows_with_hits(corpus.usable_articles)
        .groupBy(
            F.array_sort(F.array_distinct(F.array_compact(hit_values("ticker")))).alias(
                "members"
            ),
            F.array_contains(hit_values("kind"), "term").alias("has_term"),
        )
        .agg(F.count("*").alias("weight"))
    )
    has_term = F.col("has_term")
    picks = [
        {"ticker": ticker, "gain": gain}
        for ticker, gain in greedy_set_cover(article_groups.filter(~has_term))
    ]
    gains = F.inline(array_literal(picks, "array<struct<ticker:string,gain:bigint>>"))
    article_counts = (
        article_groups.select(F.explode("members").alias("ticker"), "weight")
        .groupBy("ticker")
        .sum()
    )
    watchlist = (
        corpus.table("watchlist").distinct().withColumn("is_watched", F.lit(True))
    )

    # Gains are non-increasing and ties go to the smaller ticker, so this reproduces the pick order.
    marginal_gain = F.coalesce("gain", F.lit(0))
    pick_window = Window.orderBy(marginal_gain.desc(), "ticker")
    pick = F.row_number().over(pick_window)
    term_coverage = article_groups.filter(has_term).agg(total("weight"))
    return (
        candidates.join(single_row(spark).select(gains), "ticker", "left")
        .join(article_counts.toDF("ticker", "n_rows"), "ticker", "left")
        .join(watchlist, "ticker", "left")
        .select(
            pick.alias("pick"),
            "ticker",
            "label",
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            marginal_gain.alias("n_gained"),
            (term_coverage.scalar() + F.sum(marginal_gain).over(pick_window)).alias(
                "n_covered"
            ),
            (pick <= size).alias("proposed"),
            F.col("is_watched").isNotNull().alias("on_watchlist"),
        )
    )
