"""Normalise and filter raw news records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstone.functions import records
from newstone.functions.display import clip_symmetric
from newstone.functions.text import concat_lowercase, page_title
from newstone.settings import (
    DOMESTIC_SUFFIX,
    SCOPES,
    SEARCHED_FIELDS,
    THEME_TERMS,
    TONE_LIMIT,
)


def normalise(
    news: DataFrame,
    *,
    strict: bool = False,
    home_suffix: str = DOMESTIC_SUFFIX,
    theme_terms: Sequence[str] = THEME_TERMS,
    searched_fields: Sequence[str] = SEARCHED_FIELDS,
) -> DataFrame:
    """Add the derived article columns. No rows are dropped; undefined values are null.

    Spark prunes any columns that are unused downstream. With ``strict``, a tone that is present
    but malformed fails the job instead of becoming null.
    """
    tone = records.tone("v2tone")
    if strict:
        error_msg = F.format_string(
            "Malformed tone '%s' in record '%s'", "v2tone", "gkgrecordid"
        )
        tone = F.when(
            F.col("v2tone").isNotNull(), F.coalesce(tone, F.raise_error(error_msg))
        )
    return news.withColumns(
        {
            "outlet": F.col("sourcecommonname"),
            "url": F.col("documentidentifier"),
            "record_time": records.record_time("gkgrecordid"),
            "scope": records.scope(F.col("sourcecommonname"), home_suffix),
            "tone": tone,
            "financial": records.is_financial(F.col("v2themes"), theme_terms),
            "title": page_title("extras"),
            "search_text": concat_lowercase(searched_fields),
        }
    )


def tone_within(limit: float = TONE_LIMIT) -> Column:
    """Return whether the tone is within ``±limit`` (inclusive), or null if it is missing."""
    return F.abs("tone") <= limit


def is_usable(tone_limit: float = TONE_LIMIT) -> Column:
    """Return whether an article is financial and has a time, scope and in-range tone. Never null."""
    return (
        F.col("scope").isNotNull()
        & F.col("financial")
        & F.col("record_time").isNotNull()
        & F.coalesce(tone_within(tone_limit), F.lit(False))
    )


def filter_financial(articles: DataFrame) -> DataFrame:
    """Return the articles that pass the theme filter."""
    return articles.filter(F.col("financial"))


def filter_by_scope(articles: DataFrame, scopes: Sequence[str] = SCOPES) -> DataFrame:
    """Return the articles in the given scopes. Articles without an outlet have no scope."""
    return articles.filter(F.col("scope").isin(*scopes))


def trim_tone(articles: DataFrame, limit: float = TONE_LIMIT) -> DataFrame:
    """Drop articles whose tone is null or outside ``±limit``."""
    return articles.filter(tone_within(limit))


def clamp_tone(articles: DataFrame, limit: float = TONE_LIMIT) -> DataFrame:
    """Drop null tones, clamp the rest to ``±limit`` and flag clamped rows as ``capped``."""
    return articles.filter(F.col("tone").isNotNull()).withColumns(
        {"capped": ~tone_within(limit), "tone": clip_symmetric(F.col("tone"), limit)}
    )
