"""Text expressions for case folding, search text, name lists and page titles."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from newstone.settings import SEARCHED_FIELDS


def lowered(text: Column | str) -> Column:
    """Lowercase text, mapping both ``İ`` and ``I`` to ASCII ``i`` regardless of the JVM locale."""
    ascii_i = F.lit("i")
    without_dotted_i = F.replace(text, F.lit("İ"), ascii_i)
    # Spark constant-folds this check, so the second replace runs only on a Turkish-locale JVM.
    is_locale_safe = F.lower(F.lit("IŞ")) == "iş"
    without_capital_i = F.replace(without_dotted_i, F.lit("I"), ascii_i)
    return F.lower(
        F.when(is_locale_safe, without_dotted_i).otherwise(without_capital_i)
    )


def concat_lowercase(fields: Sequence[str] = SEARCHED_FIELDS) -> Column:
    """Join the fields with single spaces and lowercase them. A null field keeps its separator."""
    return lowered(
        F.concat_ws(" ", *[F.coalesce(field, F.lit("")) for field in fields])
    )


def contains_any(text: Column, terms: Sequence[str]) -> Column:
    """Return whether any term is a substring of the lowercased text, or false for null text.

    This runs on every article, so it skips lowercasing for ASCII text and uses a three-character
    lookahead to reject most positions before trying the individual terms.
    """
    prefix_regex = "".join(
        f"[{re.escape(''.join(sorted(set(chars))))}]" for chars in list(zip(*terms))[:3]
    )
    regex = f"(?i)(?={prefix_regex})(?:{'|'.join(map(re.escape, terms)) or '(?!)'})"
    search_text = F.when(F.octet_length(text) == F.length(text), text).otherwise(
        lowered(text)
    )
    return F.coalesce(search_text.rlike(regex), F.lit(False))


def list_names(items: Column | str) -> Column:
    """Extract the distinct trimmed names of a ``Name,offset;Name,offset`` list; empty for null."""
    without_offsets = F.regexp_replace(
        F.coalesce(items, F.lit("")), r",[0-9]+(?=;|\z)", ""
    )
    return F.array_distinct(
        F.regexp_extract_all(without_offsets, F.lit("[^; ](?:[^;]*[^; ])?"), 0)
    )


def first_item(items: Column | str) -> Column:
    """Return the first non-empty item of a ``;``-delimited list verbatim, or null if none."""
    return F.regexp_substr(items, F.lit("[^;]+"))


def page_title(extras: Column | str) -> Column:
    """Extract the trimmed text of the first page title tag, or null if it is empty or unclosed."""
    return null_if_empty(
        F.trim(F.regexp_extract(extras, "(?s)<PAGE_TITLE>(.*?)</PAGE_TITLE>", 1))
    )


def distinct_words(text: Column | str) -> Column:
    """Tokenise text into distinct lowercase words (letter sequences); empty for null."""
    word_regex = F.lit(r"[\p{L}\p{M}]+")
    return F.array_distinct(
        F.regexp_extract_all(lowered(F.coalesce(text, F.lit(""))), word_regex, 0)
    )


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))
