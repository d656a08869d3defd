"""Track processed source rows for incremental loads, using a high-water mark per load."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstone.functions.literals import array_literal

# A load is one ingestion date. Maps each to [row count so far, max loaded_at in microseconds].
Loads = Mapping[str, list[int]]


class LoadModifiedError(ValueError):
    """Raised when rows were added to or removed from the already processed part of a load."""


def in_loads(loads: Loads) -> Column:
    """Return whether a row belongs to one of ``loads``, at or before its high-water mark."""
    high_water_marks = F.map_from_arrays(
        array_literal(list(loads), "array<date>"),
        array_literal([micros for _, micros in loads.values()], "array<bigint>"),
    )
    is_covered = F.unix_micros("loaded_at") <= F.try_element_at(
        high_water_marks, F.to_date("loaded_at")
    )
    return is_covered.eqNullSafe(True)


def in_load_increment(processed_loads: Loads, updated_loads: Loads) -> Column:
    """Return whether a row is in ``updated_loads`` but not in ``processed_loads``."""
    # This simple predicate can be pushed down, letting Parquet skip files from earlier loads.
    is_recent = F.col("loaded_at") >= F.lit(min(updated_loads, default=None)).cast(
        "timestamp"
    )
    return is_recent & in_loads(updated_loads) & ~in_loads(processed_loads)


def find_updated_loads(df: DataFrame, processed_loads: Loads) -> Loads:
    """Return the current row count and high-water mark of each load with new rows, oldest first.

    For each load, ``df`` must contain either all of the processed rows or none of them. Any other
    count raises ``LoadModifiedError``, because new rows cannot be distinguished from old ones.
    """
    load_stats_df = (
        df.filter(F.col("loaded_at").isNotNull())
        .groupBy(F.to_date("loaded_at").cast("string"))
        .agg(
            F.count_if(in_loads(processed_loads)),
            F.count("*"),
            F.unix_micros(F.max("loaded_at")),
        )
    )
    updated_loads = {}
    for load_date, n_old, n_rows, high_water_mark in sorted(load_stats_df.collect()):
        n_processed, _ = processed_loads.get(load_date, (0, None))
        if n_old not in (0, n_processed):
            raise LoadModifiedError(
                f"The load of {load_date} had {n_processed} rows when it was stored and has {n_old} up to "
                "the same instant now. Rebuild the table in a new folder."
            )
        if n_rows > n_old:
            updated_loads[load_date] = [n_processed + n_rows - n_old, high_water_mark]
    return updated_loads
