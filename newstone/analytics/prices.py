"""Analysis of whether news tone predicts stock returns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.numbers import varies
from newstone.operators.as_of import join_as_of
from newstone.operators.groups import salted_join
from newstone.operators.runs import add_hours
from newstone.session import materialize
from newstone.sources.inputs import DataDir

MIN_CORRELATION_SAMPLES = 3
_ARRIVAL_KEY = ["ticker", "loaded_at"]


def news_price_reaction(
    spark: SparkSession, data_dir: DataDir, *, horizons: Sequence[int] = (1, 6, 24)
) -> DataFrame:
    """Compute each company's forward returns after positive and negative news.

    Prices come from the ``trades`` table. Horizons are measured in hours from an article's arrival,
    the earliest time anyone could have acted on it. Returns one row per ticker, scope and horizon.
    """
    corpus = Corpus(spark, data_dir)
    return price_reactions(corpus.company_hits(), corpus.table("trades"), horizons)


def price_reactions(
    hits: DataFrame, trades: DataFrame, horizons: Sequence[int]
) -> DataFrame:
    """Compute mean returns after positive and negative hits, and the tone-return correlation.

    ``trades`` is any table of ``ticker, time, price``; rows without a positive finite price are
    ignored. A hit has a return if its ticker was traded both before it and within the horizon
    after it. The correlation requires three such hits and nonzero variance in tone and return.
    """
    if not horizons or min(horizons) < 1:
        raise ValueError(
            "There must be at least one horizon, and each must be an hour or more"
        )
    hits = materialize(
        hits.select(
            *_ARRIVAL_KEY, "scope", "tone", F.monotonically_increasing_id().alias("hit")
        )
    )
    returns = _forward_returns(
        hits.select(*_ARRIVAL_KEY).distinct(), trades, sorted(set(horizons))
    )
    gain = F.col("gain")
    tone = F.when(gain.isNotNull(), F.col("tone"))
    can_correlate = (
        (F.count(gain) >= MIN_CORRELATION_SAMPLES) & varies(tone) & varies(gain)
    )
    correlation = F.try_divide(
        F.covar_pop(tone, gain), F.stddev_pop(tone) * F.stddev_pop(gain)
    )
    return (
        salted_join(hits, returns, _ARRIVAL_KEY, spread_by="hit")
        .groupBy("ticker", "scope", "horizon_hours")
        .agg(
            F.count("*").alias("n_articles"),
            F.count(gain).alias("n_priced"),
            F.avg(F.when(tone >= 0, gain)).alias("return_positive"),
            F.avg(F.when(tone < 0, gain)).alias("return_negative"),
            F.when(can_correlate, correlation).alias("correlation"),
        )
    )


def _forward_returns(
    arrivals: DataFrame, trades: DataFrame, horizons: list[int]
) -> DataFrame:
    """Compute the return (``gain``) per arrival and horizon; null without two trades to compare."""
    hours = F.col("horizon_hours")
    start = F.col("start")
    end = F.col("latest")
    lookup_times = arrivals.withColumn(
        "horizon_hours", F.explode(F.lit([0, *horizons]))
    )
    lookup_times = lookup_times.withColumn("time", add_hours("loaded_at", hours))
    valid_trades = trades.filter((F.col("price") > 0) & (F.col("price") < math.inf))
    gain = F.when(end["time"] > start["time"], end["price"] / start["price"] - 1)
    return (
        join_as_of(lookup_times, valid_trades, "ticker", "price")
        .withColumn(
            "start", F.first(end).over(Window.partitionBy(*_ARRIVAL_KEY).orderBy(hours))
        )
        .filter(hours > 0)
        .select(*_ARRIVAL_KEY, hours, gain.alias("gain"))
    )
