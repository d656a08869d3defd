"""Derive an article's timestamp, tone, scope, host and topic from its raw fields."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from newstone.functions.text import contains_any, lowered, null_if_empty
from newstone.settings import (
    FOREIGN_SCOPE,
    DOMESTIC_SCOPE,
    DOMESTIC_SUFFIX,
    LATE_AFTER_MINUTES,
    THEME_TERMS,
)

_LEADING_NUMBER = (
    r"\A *([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?) *(?:,|\z)"
)
_URL_HOST = (
    r"\A(?:[a-z][a-z0-9+.-]*://)?+"  # scheme
    r"(?:[^/?#]*@)?+"  # user info
    r"([^/?#]*?)\.?(?::[0-9]*)?(?:[/?#]|\z)"  # host, trailing dot and port
)


def record_time(record_id: Column | str) -> Column:
    """Parse the timestamp in the first 14 characters of a record ID, or return null if invalid."""
    digits = F.regexp_extract(record_id, r"\A(?!0000)[0-9]{14}", 0)
    return F.try_to_timestamp(digits, F.lit("yyyyMMddHHmmss"))


def tone(scores: Column | str) -> Column:
    """Parse the first comma-separated score, or return null if it is not a finite decimal."""
    value = F.regexp_extract(scores, _LEADING_NUMBER, 1).try_cast("double")
    # Modulo infinity leaves finite values unchanged and turns overflowed ones into NaN.
    return F.nanvl(value % math.inf, F.lit(None).cast("double"))


def scope(outlet: Column, home_suffix: str = DOMESTIC_SUFFIX) -> Column:
    """Classify an outlet as domestic or international by exact suffix match, preserving nulls."""
    is_domestic = outlet.endswith(home_suffix)
    return F.when(is_domestic, DOMESTIC_SCOPE).when(~is_domestic, FOREIGN_SCOPE)


def host(url: Column | str) -> Column:
    """Extract a URL's lowercase host, or null if empty. Tolerates spaces and a missing scheme."""
    return null_if_empty(F.regexp_extract(lowered(F.trim(url)), _URL_HOST, 1))


def is_financial(themes: Column, terms: Sequence[str] = THEME_TERMS) -> Column:
    """Return whether the themes contain a financial term, even as a substring of another word."""
    return contains_any(themes, terms)


def is_late(minutes: int = LATE_AFTER_MINUTES) -> Column:
    """Return whether an article was loaded more than ``minutes`` after its record time."""
    return F.col("loaded_at") > F.timestamp_add("MINUTE", F.lit(minutes), "record_time")


def record_day() -> Column:
    """Return the UTC date of the record time."""
    return F.to_date("record_time").alias("record_day")


def record_hour() -> Column:
    """Truncate the record time to the hour."""
    return F.date_trunc("hour", "record_time").alias("record_hour")
