"""N-gram index for matching texts against a dictionary that is too large to broadcast.

Each pattern alternative is indexed by the rarest gram of its anchor, so names with a common prefix
do not share a join key. Only a bounded-size Bloom filter of those grams is broadcast. The scan
keeps the grams that pass the filter, each with an excerpt of the surrounding bytes that a match
could cover, and only these candidates are joined. The full text enters this join only for
alternatives whose match length is unbounded or extends beyond ``MAX_REACH``.

The mentions are then joined back to the input rows. Small results are broadcast to avoid a shuffle.
Otherwise only rows with a candidate are shuffled, and frequent texts are salted to limit skew.
"""

from collections.abc import Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newstone.functions.arrays import indices
from newstone.functions.patterns import alternatives
from newstone.operators.gram_filter import GRAM_BYTES, MAX_FILTER_WORDS, GramFilter
from newstone.operators.groups import (
    MAX_BROADCAST_BYTES,
    HotKeys,
    estimate_broadcast_bytes,
    salted_join,
)
from newstone.session import materialize, ship_library

# Alternatives whose match can extend more than this many bytes from their gram use the full text.
MAX_REACH = 96
TEXT_KEY = "_text_key"
MENTIONS = "_mentions"

_NEIGHBOURS = 8
_CANDIDATES = pa.list_(pa.struct([("gram", pa.binary()), ("excerpt", pa.binary())]))


class GramIndex:
    """Distributed n-gram index over a dictionary with ``pattern`` and ``context_pattern``."""

    def __init__(
        self,
        dictionary: DataFrame,
        payload_cols: Sequence[str],
        boundaries: str = "ascii",
        max_filter_words: int = MAX_FILTER_WORDS,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ):
        self._max_broadcast_bytes = max_broadcast_bytes
        sc = dictionary.sparkSession.sparkContext
        ship_library(dictionary.sparkSession)
        self._rules = materialize(
            dictionary.repartition(sc.defaultParallelism).select(
                F.monotonically_increasing_id().alias("number"),
                F.struct(*payload_cols).alias("carried"),
                alternatives(F.col("pattern"), boundaries).alias("names"),
                alternatives(F.col("context_pattern"), boundaries).alias("contexts"),
            )
        )
        self._entries = materialize(_entries(self._rules))
        self._filter = sc.broadcast(GramFilter.of(self._entries, max_filter_words))

    def candidates(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return the join candidates: a text key, a ``gram`` and the ``excerpt`` to match."""
        excerpt = F.col("excerpt").cast("string")
        texts = df.select(text_key(text_col), F.col(text_col).alias("text"))
        return texts.select("*", F.inline(self._passing("text"))).select(
            TEXT_KEY,
            "gram",
            excerpt.isNotNull().alias("is_local"),
            F.coalesce(excerpt, "text").alias("excerpt"),
        )

    def with_mentions(
        self, df: DataFrame, text_col: str, keep_all: bool = False
    ) -> DataFrame:
        """Add a ``MENTIONS`` array. Unmatched rows are dropped, or get null with ``keep_all``."""
        candidates = materialize(self.candidates(df, text_col))
        mentions = materialize(self._mentions_by_text(candidates))
        keyed = df.select("*", text_key(text_col))
        how = "left" if keep_all else "inner"
        mentions_json = F.to_json(MENTIONS, {"ignoreNullFields": "false"})
        if (
            estimate_broadcast_bytes(mentions, mentions_json)
            <= self._max_broadcast_bytes
        ):
            return keyed.join(F.broadcast(mentions), TEXT_KEY, how).drop(TEXT_KEY)

        hot_keys = HotKeys.of(candidates.groupBy(TEXT_KEY).count(), TEXT_KEY)
        has_candidate = F.size(self._passing(text_col)) > 0
        joined = hot_keys.join(keyed.filter(has_candidate), mentions, how).drop(
            TEXT_KEY
        )
        if keep_all:
            return joined.union(
                df.filter(~has_candidate).withColumn(MENTIONS, F.lit(None))
            )
        return joined

    def streamed_mentions(self, df: DataFrame, text_col: str) -> DataFrame:
        """Return one row per mention using only stateless streaming operations.

        To avoid duplicates, a rule is emitted only for its first gram that occurs in the text. A
        stream cannot be joined back to itself, so each candidate gram carries its full input row.
        """

        def matches_text(alt: Column) -> Column:
            is_literal = alt["regex"].isNull()
            regex = alt["regex"]
            return F.contains(text_col, alt["anchor"]) & (
                is_literal | F.regexp_like(text_col, regex)
            )

        rule = F.col("_rule")
        text_bytes = F.col(text_col).cast("binary")
        first_gram = F.get(
            F.filter(rule["grams"], lambda gram: F.contains(text_bytes, gram)), 0
        )
        confirmed = rule["contexts"].isNull() | F.exists(rule["contexts"], matches_text)
        return (
            df.withColumn(
                "_gram", F.explode(F.array_distinct(self._passing(text_col)["gram"]))
            )
            .join(self._rules_by_gram, "_gram")
            .filter(
                (F.col("_gram") == first_gram) & F.exists(rule["names"], matches_text)
            )
            .select(*df.columns, "_rule.carried.*", confirmed.alias("confirmed"))
        )

    def _mentions_by_text(self, candidates: DataFrame) -> DataFrame:
        """Return the key and mentions array of each distinct text with at least one mention.

        The join is salted because the grams of frequently mentioned names cause skew.
        """

        def build_mention(rule: Column) -> Column:
            confirmed = rule["contexts"].isNull() | F.arrays_overlap(
                "found", rule["contexts"]
            )
            return rule["carried"].withField("confirmed", confirmed)

        entries = self._entries.withColumn("is_local", F.col("reach").isNotNull())
        return (
            salted_join(candidates, entries, ["gram", "is_local"], spread_by=TEXT_KEY)
            .filter(F.contains("excerpt", "anchor") & F.regexp_like("excerpt", "test"))
            .groupBy(TEXT_KEY)
            .agg(
                F.collect_set("spelling").alias("found"),
                F.collect_set("rule").alias("named"),
            )
            .filter(F.size("named") > 0)
            .select(TEXT_KEY, F.transform("named", build_mention).alias(MENTIONS))
        )

    @cached_property
    def _rules_by_gram(self) -> DataFrame:
        grams = self._entries.groupBy(F.col("rule.number").alias("number")).agg(
            F.sort_array(F.collect_set("gram")).alias("grams")
        )
        rules = self._rules.join(grams, "number").select(F.struct("*").alias("_rule"))
        return materialize(rules.withColumn("_gram", F.explode("_rule.grams")))

    def _passing(self, text_col: str) -> Column:
        broadcast_filter = self._filter

        @F.arrow_udf("array<struct<gram:binary,excerpt:binary>>")
        def passing_grams(texts: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_filter.value.candidates(texts.to_pylist()), _CANDIDATES
            )

        return passing_grams(F.col(text_col).cast("binary"))


def text_key(text_col: str) -> Column:
    """Return the SHA-256 hash of a text column, used as its join key during matching."""
    return F.unhex(F.sha2(F.col(text_col), 256)).alias(TEXT_KEY)


def _entries(rules: DataFrame) -> DataFrame:
    """Index each alternative by ``gram``: once per ``rule`` pattern using it, once as a context."""

    def hash_alternative(alt: Column) -> Column:
        return F.xxhash64(alt["anchor"], alt["regex"])

    rule = F.struct("number", "carried").withField(
        "contexts", F.transform("contexts", hash_alternative)
    )
    name_alts = rules.select(rule.alias("rule"), F.explode("names").alias("spelling"))
    context_alts = rules.select(F.explode("contexts").alias("spelling")).distinct()
    alts = name_alts.unionByName(context_alts, allowMissingColumns=True).select(
        "*", "spelling.*"
    )

    reach = F.col("max_bytes") - F.length("gram")
    is_local = (reach <= MAX_REACH) & (F.col("anchor") != "")
    regex = F.coalesce("regex", "anchor")
    # An excerpt's first and last characters are only for boundary checks and must not be matched.
    excerpt_regex = F.concat(F.lit(r"(?!\A)(?:"), regex, F.lit(r")(?!\z)"))
    return alts.join(
        _select_rarest_grams(alts.select("anchor").distinct()), "anchor"
    ).select(
        "gram",
        F.when(is_local, reach).alias("reach"),
        "anchor",
        F.when(is_local, excerpt_regex).otherwise(regex).alias("test"),
        hash_alternative(F.col("spelling")).alias("spelling"),
        "rule",
    )


def _select_rarest_grams(anchors: DataFrame) -> DataFrame:
    """For each ``anchor``, select the least frequent ``gram`` of the largest width that fits.

    Frequency is counted across all anchors. Ties go to the gram with the rarest neighbours, which
    overlaps least with common words and is therefore least likely to occur in a text by chance.
    """
    data = F.col("anchor").cast("binary")
    width = F.coalesce(
        *[F.when(F.length(data) >= width, width) for width in GRAM_BYTES], F.lit(0)
    )
    offsets = anchors.withColumn(
        "start", F.explode(indices(F.length(data) - width + 1))
    )
    gram = F.substring(data, F.col("start") + 1, width).alias("gram")
    grams = materialize(offsets.select("anchor", "start", gram))
    gram_counts = salted_join(
        grams, grams.groupBy("gram").count(), ["gram"], spread_by="anchor"
    )
    window = (
        Window.partitionBy("anchor")
        .orderBy("start")
        .rowsBetween(-_NEIGHBOURS, _NEIGHBOURS)
    )
    return (
        gram_counts.withColumn("nearby", F.sum("count").over(window))
        .groupBy("anchor")
        .agg(F.min(F.struct("count", "nearby", "gram"))["gram"].alias("gram"))
    )
