"""Analyst reviews of whether an ambiguous name refers to the company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MENTION_KEY = ["gkgrecordid", "ticker"]


def get_majority_verdicts(reviews: DataFrame) -> DataFrame:
    """Return the majority ``verdict`` per record and ticker, dropping ties and undecided pairs."""
    margin = F.count_if("about_company") - F.count_if(~F.col("about_company"))
    verdicts = reviews.groupBy(*MENTION_KEY).agg(
        F.when(margin != 0, margin > 0).alias("verdict")
    )
    return verdicts.dropna(subset="verdict")
