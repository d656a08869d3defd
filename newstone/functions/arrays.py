"""Helpers for building column expressions over large arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from newstone.functions.literals import array_literal


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once for ``body``; inside a lambda Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the array from 0 to ``count`` - 1, which is empty unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count.cast("int") - 1)).otherwise(
        F.array()
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` function.

    Each pass doubles the range covered by an element (Hillis-Steele). Appending results one at a
    time would copy the array once per element.
    """

    def apply_step(acc: Column, step: Column) -> Column:
        def combine_at(x: Column, i: Column) -> Column:
            return F.when(i < step, x).otherwise(combine(acc[i - step], x))

        return F.transform(acc, combine_at)

    def scan(array: Column) -> Column:
        steps = array_literal([1 << bit for bit in range(31)], "array<int>")
        return F.aggregate(
            F.filter(steps, lambda step: step < F.size(array)), array, apply_step
        )

    return let(values, scan)
