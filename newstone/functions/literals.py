"""Helpers for embedding small Python lists in a query plan as literals."""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Spark writes JSON timestamps with millisecond precision by default.
MICROSECOND_JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def array_literal(values: list, data_type: DataType | str) -> Column:
    """Build a constant-folded array, which is much cheaper than one literal per element."""
    return F.from_json(F.lit(json.dumps(values)), data_type, MICROSECOND_JSON_OPTIONS)


def single_row(spark: SparkSession) -> DataFrame:
    """Return a one-row, one-partition DataFrame for selecting literals without a Python worker."""
    return spark.range(1, numPartitions=1)
