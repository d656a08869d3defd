"""Building blocks for column expressions over whole texts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def between(data: Column, start: Column, end: Column) -> Column:
    """Return the zero-based slice ``[start, end)`` of a string or binary value."""
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division; ``/`` would cast to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def gaps(spans: Column, length: Column) -> Column:
    """Return the ``start`` and ``end`` of the gap before each span and after the last one.

    ``spans`` must be sorted and non-overlapping.
    """
    return F.zip_with(
        F.concat(F.array(F.lit(0)), spans["end"]),
        F.concat(spans["start"], F.array(length)),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
