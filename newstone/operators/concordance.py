"""Locate pattern matches in article fields and extract their surrounding context."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstone.functions.arrays import indices, let, prefix_scan
from newstone.functions.patterns import span_regex
from newstone.functions.text import concat_lowercase, lowered
from newstone.operators.matching import find_field_mentions
from newstone.settings import SEARCHED_FIELDS

CONTEXT_LENGTH = 30
# An uppercase letter is a safe delimiter because it never appears in lowercased text.
_MARK = "X"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def find_field_occurrences(
    articles: DataFrame,
    dictionary: DataFrame,
    fields: Sequence[str] = SEARCHED_FIELDS,
    context_length: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Return one row per article, dictionary entry, ``field`` and match position.

    Only fields known to match are scanned. Each is lowercased and searched separately, left to
    right without overlap. The output has the columns of both inputs and those of ``occurrences``.
    """
    fields = list(dict.fromkeys(fields))
    mentions = find_field_mentions(
        articles.withColumn("search_text", concat_lowercase(fields)),
        dictionary.withColumn("_locator", span_regex(F.col("pattern"))),
        fields,
    )
    matched_fields = F.array_compact(
        F.array(
            *[
                F.when(F.col("in_field")[name], F.struct(F.lit(name), lowered(name)))
                for name in fields
            ]
        )
    )
    matches = occurrences(F.col("_text"), F.col("_locator"), context_length)
    return (
        mentions.select("*", F.inline(matched_fields).alias("field", "_text"))
        .select("*", F.inline(matches))
        .drop("in_field", "_text", "_locator")
    )


def occurrences(text: Column, regex: Column, context_length: int) -> Column:
    """Return all matches in lowercased text: ``match_start, match_text, text_before, text_after``.

    Positions are 1-based code point offsets, and empty matches are included. Spark has no function
    for all match positions, so they are derived by splitting the text at match boundaries and
    accumulating the part lengths. Substrings are sliced from UTF-32, whose fixed width avoids
    scanning from the start of the text.
    """
    parts = F.split(F.regexp_replace(text, regex, F.lit(f"{_MARK}$0{_MARK}")), _MARK)
    part_ends = prefix_scan(
        F.transform(parts, lambda part: F.length(part)), lambda a, b: a + b
    )

    def build_matches(ends: Column, utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            code_points = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), code_points), "UTF-32")

        def build_match(index: Column) -> Column:
            start, end = ends[2 * index], ends[2 * index + 1]
            return F.struct(
                (start + 1).alias("match_start"),
                slice_text(start, end).alias("match_text"),
                slice_text(F.greatest(start - context_length, F.lit(0)), start).alias(
                    "text_before"
                ),
                slice_text(end, end + context_length).alias("text_after"),
            )

        return F.transform(indices(F.shiftright(F.size(ends), 1)), build_match)

    utf32_text = F.encode(text, "UTF-32")
    return let(
        part_ends,
        lambda ends: let(utf32_text, lambda utf32: build_matches(ends, utf32)),
    )
