"""As-of join that matches each row to the latest entry for its key, with unbounded lookback."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newstone.operators.runs import HOUR
from newstone.session import materialize


def join_as_of(
    df: DataFrame,
    series: DataFrame,
    key: str,
    value_col: str,
    period_seconds: int = HOUR,
) -> DataFrame:
    """Add ``latest``: the ``time`` and value of the last entry at or before each row's ``time``.

    Ties on time resolve to the highest value. ``latest`` is null before the first entry, or if the
    key or time is null. Series entries with a null key, time or value are ignored.

    Each row matches at most one entry, and no task has to sort all rows of a key. Time is bucketed
    into periods, each sorted independently and seeded with the last entry before it. Only those
    carried-forward entries, one per period, are sorted across a whole key.
    """
    entries = (
        series.select(key, "time", value_col)
        .dropna()
        .groupBy(key, "time")
        .agg(F.struct("time", F.max(value_col).alias(value_col)).alias("latest"))
    )
    left_rows = df.select(key, "time", F.struct("*").alias("row"))
    period = F.floor(F.unix_seconds("time") / period_seconds)
    combined = materialize(
        left_rows.unionByName(entries, allowMissingColumns=True).withColumn(
            "period", period
        )
    )
    prior_window = (
        Window.partitionBy(key)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        combined.groupBy(key, "period")
        .agg(F.max("latest").alias("latest"))
        .withColumn("latest", F.max("latest").over(prior_window))
    )
    running_window = Window.partitionBy(key, "period").orderBy(
        F.col("time").asc_nulls_first()
    )
    return (
        combined.unionByName(carried_forward, allowMissingColumns=True)
        .withColumn("latest", F.max("latest").over(running_window))
        .filter(F.col("row").isNotNull())
        .select("row.*", "latest")
    )
