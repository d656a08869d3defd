"""Parse the raw feed: unquoted, tab-separated lines with nine fields each."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstone.functions import records
from newstone.functions.text import null_if_empty
from newstone.sources.inputs import RECORD_FIELDS

LOADED = "loaded"
BAD_TONE = "bad_tone"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the nine record fields, ``partition_date``, ``load_day`` and ``status`` to raw lines.

    ``status`` is the first failed validation check (``blank``, ``field_count``, ``bad_id`` or
    ``bad_tone``), or ``loaded`` if the line is valid. Empty fields become null.
    """
    line = F.regexp_replace(F.coalesce("raw_line", F.lit("")), r"\r\z", "")
    fields = F.col("fields")
    record_time = records.record_time("gkgrecordid")
    status = (
        F.when(fields == F.array(F.lit("")), "blank")
        .when(F.size(fields) != len(RECORD_FIELDS), "field_count")
        .when(record_time.isNull(), "bad_id")
        .when(F.col("v2tone").isNotNull() & records.tone("v2tone").isNull(), BAD_TONE)
        .otherwise(LOADED)
    )
    return (
        lines_df.withColumn("fields", F.split(line, "\t"))
        .withColumns(
            {
                name: null_if_empty(F.get(fields, index))
                for index, name in enumerate(RECORD_FIELDS)
            }
        )
        .withColumns(
            {
                "status": status,
                "partition_date": F.to_date(record_time),
                "load_day": F.to_date("loaded_at"),
            }
        )
        .drop("fields")
    )


def is_record() -> Column:
    """Return whether a parsed line has nine fields and a valid record time, regardless of tone."""
    return F.col("status").isin(LOADED, BAD_TONE)
