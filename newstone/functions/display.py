"""Column expressions that format numbers and runs for display."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from newstone.settings import TURKISH_TEMPLATES, Wording


def round_for_display(value: Column | str) -> Column:
    """Round half to even at two decimal places, normalising negative zero."""
    return F.bround(value, 2) + 0.0


def clip_symmetric(value: Column, limit: float) -> Column:
    """Clip the value to ``±limit``, preserving nulls."""
    return (
        F.when(value > limit, float(limit))
        .when(value < -limit, float(-limit))
        .otherwise(value)
    )


def signed(value: Column) -> Column:
    """Format the rounded magnitude with the original sign (``+`` for zero), preserving nulls."""
    sign = F.when(value < 0, "-").otherwise("+")
    return F.concat(sign, F.format_number(round_for_display(F.abs(value)), 2))


def band(gauge: Column, wording: Wording = TURKISH_TEMPLATES) -> Column:
    """Return the band label for a rounded gauge value."""
    label = F.when(gauge.isNull(), wording.no_band)
    for upper_bound, band_name in wording.bands:
        label = label.when(gauge <= upper_bound, band_name)
    return label.otherwise(wording.top_band)


def run_tag() -> Column:
    """Format the run's ``as_of`` timestamp for use in output directory names."""
    return F.date_format("as_of", "yyyyMMdd_HHmm").alias("run_tag")
