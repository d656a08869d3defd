"""Forecast each company's tone relative to the market, with daily walk-forward refitting."""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.literals import array_literal, single_row
from newstone.functions.numbers import mean_tone, tone_sums
from newstone.functions.records import record_day
from newstone.operators.ranking import has_min_articles
from newstone.session import materialize
from newstone.settings import DEFAULT_FIRST_FORECAST
from newstone.sources.inputs import DataDir

# Window sizes for the moving averages of a company's relative tone, counted in days with news.
LOOKBACKS = (1, 3, 30)
# A day with this many hits gets half of the maximum weight.
SHRINKAGE_PRIOR_HITS = 5


def company_tone_forecast(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    first_day: date = DEFAULT_FIRST_FORECAST,
    penalty: float = 20,
) -> DataFrame:
    """Backtest a one-day-ahead forecast of each company's tone relative to the market.

    The forecast is a weighted sum of the company's moving averages, each shrunk towards zero when
    article volume is low. Each day's weights come from a ridge regression over all earlier days
    and companies. ``naive`` is a baseline that repeats the company's previous value.
    """
    hits = Corpus(spark, data_dir).company_hits()
    day_window = Window.partitionBy("record_day")
    company_window = Window.partitionBy("label").orderBy("record_day")
    market_tone = F.sum("tone_sum").over(day_window) / F.sum("n_articles").over(
        day_window
    )
    day_weight = F.col("n_articles") / (F.col("n_articles") + SHRINKAGE_PRIOR_HITS)

    def shrunk_moving_average(n_days: int) -> Column:
        frame = company_window.rowsBetween(-n_days, -1)
        return F.sum(day_weight * F.col("actual")).over(frame) / (
            F.sum(day_weight).over(frame) + 1
        )

    daily_features = materialize(
        hits.groupBy("label", record_day())
        .agg(*tone_sums())
        .withColumn("actual", mean_tone() - market_tone)
        .withColumn("naive", F.lag("actual").over(company_window))
        .withColumn("x", F.array(*map(shrunk_moving_average, LOOKBACKS)))
        .filter(has_min_articles() & F.col("naive").isNotNull())
    )
    x = [F.col("x")[index] for index in range(len(LOOKBACKS))]
    moments = daily_features.groupBy("record_day").agg(
        F.array(*[F.array(*[F.sum(x_i * x_j) for x_j in x]) for x_i in x]).alias("xx"),
        F.array(*[F.sum(x_i * F.col("actual")) for x_i in x]).alias("xy"),
    )
    weights = array_literal(
        _fit_walk_forward(sorted(moments.collect()), penalty),
        "array<struct<record_day:date,weights:array<double>>>",
    )
    forecast = sum(value * F.col("weights")[index] for index, value in enumerate(x))
    return (
        daily_features.filter(F.col("record_day") >= first_day)
        .join(single_row(spark).select(F.inline(weights)), "record_day")
        .select("label", "record_day", "actual", "naive", forecast.alias("forecast"))
    )


def _fit_walk_forward(daily_moments: Sequence[Row], penalty: float) -> list[dict]:
    """Fit daily weights from earlier days' sufficient statistics, with an equal-weights prior."""
    n_features = len(LOOKBACKS)
    xx = penalty * np.eye(n_features)
    xy = np.full(n_features, penalty / n_features)
    daily_weights = []
    for day in daily_moments:
        weights = np.linalg.solve(xx, xy)
        daily_weights.append(
            {"record_day": str(day.record_day), "weights": weights.tolist()}
        )
        xx, xy = xx + day.xx, xy + day.xy
    return daily_weights
