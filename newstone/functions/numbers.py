"""Mergeable aggregates and exact arithmetic for very large counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(count: Column | str) -> Column:
    """Sum a count column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(count), F.lit(0))


def tone_sums() -> list[Column]:
    """Aggregate hits into ``n_articles`` and ``tone_sum``, the partial aggregates of mean tone."""
    return [F.count("tone").alias("n_articles"), F.sum("tone").alias("tone_sum")]


def pooled_sums() -> list[Column]:
    """Merge the ``n_articles`` and ``tone_sum`` partial aggregates produced by ``tone_sums``."""
    return [
        total("n_articles").alias("n_articles"),
        F.sum("tone_sum").alias("tone_sum"),
    ]


def mean_tone() -> Column:
    """Compute the mean tone from the ``tone_sums`` columns, or null if there are no articles."""
    return F.try_divide("tone_sum", "n_articles")


def to_exact_decimal(count: Column | str) -> Column:
    """Cast a count to decimal so that multiplying two counts cannot overflow or lose precision."""
    return (F.col(count) if isinstance(count, str) else count).cast("decimal(19,0)")


def fraction_sort_key(numerator: Column | str, denominator: Column | str) -> Column:
    """Build an exact sort key for a fraction in [0, 1] from its first 36 decimal places."""
    scale = to_exact_decimal(F.lit(10**18))
    divisor = to_exact_decimal(denominator)
    high = to_exact_decimal(numerator) * scale
    low = to_exact_decimal(high % divisor) * scale
    return F.struct(
        F.call_function("div", high, divisor), F.call_function("div", low, divisor)
    )


def varies(value: Column | str) -> Column:
    """Return whether a group has multiple distinct values; safer than testing for zero variance."""
    return F.min(value) < F.max(value)
