"""Find which dictionary rows each text mentions, without trying every pattern on every text.

Both strategies first search for the patterns' literal anchors and then run a Java regular
expression on the candidates only, so they give the same result as a brute-force comparison.

* A dictionary of at most ``MAX_INLINE_RULES`` rows is serialized with the tasks. One Aho-Corasick
  pass over each text finds all anchors, at a cost nearly independent of the dictionary size.
  No shuffle is needed.
* A larger dictionary stays distributed as a ``GramIndex`` and is joined with short excerpts
  around candidate anchor positions. The texts are read a second time to join the mentions back,
  and rows without a candidate are never shuffled.
"""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from newstone.functions.literals import MICROSECOND_JSON_OPTIONS, array_literal
from newstone.functions.patterns import alternatives, java_regex, prefilter_pattern
from newstone.functions.text import lowered
from newstone.operators.gram_index import MENTIONS, GramIndex
from newstone.settings import MAX_INLINE_RULES, SEARCHED_FIELDS


class Matcher:
    """Matches texts against a dictionary with a ``pattern`` and an optional ``context_pattern``.

    A *mention* pairs a text with a dictionary row whose pattern matches it at least once. It
    includes the dictionary's other columns and a ``confirmed`` flag, which is true if the row has
    no context pattern or the context pattern also matches. A *hit* is a confirmed mention.
    """

    def __init__(
        self,
        dictionary: DataFrame,
        boundaries: str = "ascii",
        max_inline: int = MAX_INLINE_RULES,
    ):
        if "context_pattern" not in dictionary.columns:
            dictionary = dictionary.withColumn(
                "context_pattern", F.lit(None).cast("string")
            )
        self._dictionary = dictionary
        self._boundaries = boundaries
        self._carried = dictionary.drop("pattern", "context_pattern").schema
        rules = (
            dictionary.select(
                F.to_json(
                    F.struct(*self._carried.names), MICROSECOND_JSON_OPTIONS
                ).alias("carried"),
                alternatives(F.col("pattern"), boundaries).alias("names"),
                alternatives(F.col("context_pattern"), boundaries).alias("contexts"),
            )
            .limit(max_inline + 1)
            .collect()
        )
        self._rules = rules if len(rules) <= max_inline else None

    def annotate(self, df: DataFrame, text_col: str = "search_text") -> DataFrame:
        """Add a ``mentions`` array to every row. The array is empty for a null text."""
        return self._with_arrays(df, text_col, keep_all=True)

    def mentions(self, df: DataFrame, text_col: str = "search_text") -> DataFrame:
        """Return one row per mention. Supports streaming input with a dictionary of any size."""
        if self._rules is None and df.isStreaming:
            return self._index.streamed_mentions(df, text_col)
        prepared, mentions = self._match(df, text_col, keep_all=False)
        return prepared.select(*df.columns, F.inline(mentions))

    def hits(self, df: DataFrame, text_col: str = "search_text") -> DataFrame:
        """Return one row per confirmed mention."""
        return self.mentions(df, text_col).filter(F.col("confirmed")).drop("confirmed")

    def rows_with_hits(self, df: DataFrame, text_col: str = "search_text") -> DataFrame:
        """Filter to rows with at least one hit and add their ``mentions`` array."""
        return self._with_arrays(df, text_col, keep_all=False).filter(has_hit())

    def _with_arrays(self, df: DataFrame, text_col: str, keep_all: bool) -> DataFrame:
        prepared, mentions = self._match(df, text_col, keep_all)
        # The generator stops Spark from inlining the match expression into downstream filters.
        return prepared.select(
            *df.columns, F.explode(F.array(mentions)).alias("mentions")
        )

    def _match(
        self, df: DataFrame, text_col: str, keep_all: bool
    ) -> tuple[DataFrame, Column]:
        """Return rows and their mentions array. May drop unmatched rows unless ``keep_all``."""
        if self._rules is not None:
            return self._match_inline(df, text_col)
        if df.isStreaming:
            raise ValueError(
                "With so large a dictionary, a stream gives mentions only row by row"
            )
        return self._index.with_mentions(df, text_col, keep_all), F.coalesce(
            MENTIONS, F.array()
        )

    def _match_inline(self, df: DataFrame, text_col: str) -> tuple[DataFrame, Column]:
        alts, rule_ids, context_ids = _index_alternatives(self._rules)
        regex_by_alt = array_literal([alt.regex for alt in alts], "array<string>")
        rules_by_alt = array_literal(rule_ids, "array<array<int>>")
        contexts_by_rule = array_literal(context_ids, "array<array<int>>")
        payloads = [json.loads(rule.carried) for rule in self._rules]
        payload_by_rule = array_literal(payloads, ArrayType(self._carried))

        def matches_text(alt_id: Column) -> Column:
            return regex_by_alt[alt_id].isNull() | F.regexp_like(
                F.col(text_col), regex_by_alt[alt_id]
            )

        def build_mention(rule_id: Column) -> Column:
            confirmed = contexts_by_rule[rule_id].isNull() | F.arrays_overlap(
                "_found", contexts_by_rule[rule_id]
            )
            return payload_by_rule[rule_id].withField("confirmed", confirmed)

        candidates = _find_anchors(F.col(text_col), [alt.anchor for alt in alts])
        matched_rule_ids = F.flatten(
            F.transform("_found", lambda alt_id: rules_by_alt[alt_id])
        )
        return (
            df.withColumn("_found", F.filter(candidates, matches_text)),
            F.transform(F.array_distinct(matched_rule_ids), build_mention),
        )

    @cached_property
    def _index(self) -> GramIndex:
        return GramIndex(self._dictionary, self._carried.names, self._boundaries)


def has_hit() -> Column:
    """Return whether a row's ``mentions`` include a confirmed mention."""
    return F.array_contains("mentions.confirmed", True)


def hit_values(column: str) -> Column:
    """Extract a dictionary column from a row's confirmed ``mentions``, keeping duplicates."""
    return F.filter("mentions", lambda mention: mention["confirmed"])[column]


def find_field_mentions(
    articles: DataFrame, dictionary: DataFrame, fields: Sequence[str] = SEARCHED_FIELDS
) -> DataFrame:
    """Return the mentions that match within a single field, with per-field flags in ``in_field``.

    A flag is null if its field is null. The concatenated text loses the field boundaries that an
    arbitrary regex may depend on, so it is only used to prefilter on the pattern's required
    literals. Each candidate's fields are then matched individually.
    """
    pattern = F.col("pattern")
    matcher = Matcher(
        dictionary.withColumns(
            {"regex": java_regex(pattern), "pattern": prefilter_pattern(pattern)}
        )
    )
    flags = F.struct(*[in_field(field, "regex").alias(field) for field in fields])
    return (
        matcher.mentions(articles)
        .withColumn("in_field", F.explode(F.array(flags)))
        .filter(
            F.greatest(F.lit(False), *[F.col("in_field")[field] for field in fields])
        )
        .drop("regex", "confirmed")
    )


def in_field(field: str, regex_col: str) -> Column:
    """Return whether the Java regex in ``regex_col`` matches the lowercased ``field``."""
    return F.regexp_like(lowered(field), regex_col)


def _index_alternatives(
    rules: Sequence[Row],
) -> tuple[list[Row], list[list[int]], list[list[int] | None]]:
    """Return the distinct alternatives, their rule IDs, and each rule's context alternative IDs."""
    rules_by_alt = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        for alt in rule.names or ():
            rules_by_alt[alt].append(rule_id)
    context_alts = [alt for rule in rules for alt in rule.contexts or ()]
    alts = list(dict.fromkeys([*rules_by_alt, *context_alts]))
    id_by_alt = {alt: alt_id for alt_id, alt in enumerate(alts)}
    context_ids = [
        rule.contexts and [id_by_alt[alt] for alt in rule.contexts] for rule in rules
    ]
    return alts, [rules_by_alt[alt] for alt in alts], context_ids


def _find_anchors(text: Column, anchors: Sequence[str]) -> Column:
    """Return the indices of the ``anchors`` found in the text, including overlapping matches."""
    ids_by_anchor = defaultdict(list)
    for anchor_id, anchor in enumerate(anchors):
        ids_by_anchor[anchor].append(anchor_id)
    empty_anchor_ids = ids_by_anchor.pop("", [])

    @F.arrow_udf("array<int>")
    def find_anchors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for anchor, ids in ids_by_anchor.items():
            automaton.add_word(anchor, ids)
        automaton.make_automaton()

        def scan(value: str | None) -> list[int]:
            if value is None:
                return []
            occurrences = automaton.iter(value) if ids_by_anchor else ()
            return empty_anchor_ids + sorted({i for _, ids in occurrences for i in ids})

        for batch in batches:
            yield pa.array(
                [scan(value) for value in batch.to_pylist()], pa.list_(pa.int32())
            )

    return find_anchors(text)
