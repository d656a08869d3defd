"""Detect personal data (PII) by bootstrapped contextual extraction, using only built-in functions.

Matches of strict formats serve as seeds. Their context words become lexical patterns, which form
a bipartite graph with the identifier-like strings they surround. Confidence propagates iteratively:
a pattern is trusted if most of its distinct instances are, its other instances are discovered, and
those provide evidence for further patterns (based on Agichtein and Gravano, "Snowball", 2000).
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstone.functions.arrays import let
from newstone.llm.documents import (
    DOCUMENT_KEY,
    attach_results,
    result_column,
    expand_results,
    keyed_texts,
)
from newstone.llm.expressions import between, gaps, integer_divide
from newstone.llm.workspace import CheckpointFn, Workspace, store
from newstone.operators.groups import salted_join
from newstone.session import prepare

_SPANS_TYPE = (
    "array<struct<kind:string,start:int,end:int,seed:boolean,confidence:double>>"
)
_FIRST_TWO_WORDS = r"\A\P{L}*+(\p{L}*+\P{L}*+\p{L}*+)"
_CANDIDATE = "candidate"


@dataclass(frozen=True)
class PiiFormat:
    """A PII format: its regex, a ``hint`` character that every match contains, and a validator."""

    kind: str
    pattern: str
    hint: str
    is_valid: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card_number(match: Column) -> Column:
    """Return whether the match has 12 to 19 digits and passes the Luhn check."""

    def luhn_value(digit: Column, index: Column) -> Column:
        value = digit.cast("int") * (index % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    reversed_digits = F.regexp_extract_all(F.reverse(match), F.lit("[0-9]"), 0)
    total = F.aggregate(
        F.transform(reversed_digits, luhn_value), F.lit(0), lambda acc, x: acc + x
    )
    return F.when(
        F.length(_extract_digits(match)).between(12, 19), total % 10 == 0
    ).otherwise(False)


def _is_ipv4_address(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


# The lookbehinds and possessive quantifiers do not affect the results. They keep matching linear
# and prevent stack overflows on long runs of letters or digits.
SEED_FORMATS = (
    PiiFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda _: F.lit(True),
    ),
    PiiFormat("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "[0-9]", _is_ipv4_address),
    PiiFormat("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]", _is_card_number),
    PiiFormat(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[+]",
        lambda match: F.length(_extract_digits(match)).between(9, 15),
    ),
)
KINDS = [seed.kind for seed in SEED_FORMATS]

# Bootstrap candidates: alphanumeric runs joined by punctuation or, between digits, by spaces and
# parentheses. A candidate needs at least six characters, including a digit or an at sign.
_IDENTIFIER = PiiFormat(
    _CANDIDATE,
    r"(?<![\w.%+@/-])(?=\(?+[A-Za-z_.%+/-]*+[0-9@])(?:\+|\((?=[0-9]++\)))?\w++"
    r"(?:[.%+@/:-]++\w++|(?<=[0-9])[ ()]{1,3}+[0-9]\w*+)*+",
    "[0-9@]",
    lambda match: (F.length(match) >= 6) & match.rlike("[0-9@]"),
)


@dataclass(frozen=True)
class BootstrapSettings:
    """Thresholds for trusting a context pattern.

    A pattern must surround at least ``min_support`` distinct known instances of one kind. Its
    confidence is the sum of their confidences divided by ``n + 1``, where ``n`` counts all its
    distinct instances, and must be at least ``min_confidence``. Discovered instances inherit the
    pattern's confidence, so confidence decays with each iteration.
    """

    min_support: int = 3
    min_confidence: float = 0.7


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed counts, seed digest and spans, including discovered spans."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    annotated = find_personal_data(documents)
    seeds = F.filter("spans", lambda span: span["seed"])

    def count_seeds(kind: str) -> Column:
        return F.size(F.filter(seeds, lambda span: span["kind"] == kind)).cast("long")

    return annotated.select(
        "doc_id",
        *[count_seeds(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(spans_as_text(seeds), 256).alias("base_sha256"),
        spans_as_text(F.col("spans")).alias("spans"),
    )


def find_personal_data(
    documents: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    keep: CheckpointFn = store,
) -> DataFrame:
    """Add a ``spans`` array of ``kind, start, end, seed, confidence``, sorted by start, then kind.

    Offsets are in code points and ends are exclusive. Seeds are the leftmost non-overlapping valid
    matches of each of ``SEED_FORMATS``; different kinds may overlap. A discovered identifier is
    marked wherever it occurs, unless it overlaps a seed. Duplicate texts add no evidence.

    Null or empty text has no spans. Duplicate rows are kept, and ids may be null or non-unique.
    An existing ``spans`` column is overwritten, and empty input yields empty output.
    """
    joined = attach_results(documents, _find_document_spans(documents, settings, keep))
    return expand_results(
        joined,
        spans=F.coalesce(result_column(joined)["spans"], F.array().cast(_SPANS_TYPE)),
    )


def redact(
    documents: DataFrame,
    settings: BootstrapSettings = BootstrapSettings(),
    keep: CheckpointFn = store,
) -> DataFrame:
    """Replace each PII span with a tag such as ``<EMAIL>``, preserving all rows and columns.

    Overlapping spans are merged and tagged with the first span's kind. Texts without spans,
    including nulls, are left unchanged.
    """
    joined = attach_results(
        documents,
        _find_document_spans(documents, settings, keep).select(
            *DOCUMENT_KEY, "covered"
        ),
    )
    merged_spans = result_column(joined)["covered"]
    redacted = F.when(
        merged_spans.isNotNull(), _replace_spans_with_tags(F.col("text"), merged_spans)
    )
    return expand_results(joined, text=F.coalesce(redacted, "text"))


def spans_as_text(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` items."""
    items = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(items, ",")


def _find_document_spans(
    documents: DataFrame, settings: BootstrapSettings, keep: CheckpointFn
) -> DataFrame:
    """Return ``spans`` and their merged, disjoint ranges (``covered``) for documents with PII."""
    with Workspace(prepare(documents.sparkSession)) as workspace:
        mentions = workspace.store(_mentions(keyed_texts(documents)))
        seeds = mentions.filter(F.col("kind") != _CANDIDATE)
        candidates = mentions.filter(F.col("kind") == _CANDIDATE).drop("kind")
        known_instances = _bootstrap_instances(mentions, settings, workspace)
        discovered = salted_join(
            candidates, known_instances, ["instance"], spread_by="doc"
        )
        spans = seeds.withColumns(
            {"confidence": F.lit(1.0), "seed": F.lit(True)}
        ).unionByName(discovered.withColumn("seed", F.lit(False)))
        return keep(_collect_spans_by_document(spans))


def _mentions(texts: DataFrame) -> DataFrame:
    """Extract seed mentions and the candidate mentions that do not overlap a seed.

    Returns the document key and ``kind, start, end, instance, patterns``.
    """
    formats = (*SEED_FORMATS, _IDENTIFIER)
    matches = F.concat(
        *[_extract_matches(F.col("text"), pii_format) for pii_format in formats]
    )
    by_match_index = Window.partitionBy(*DOCUMENT_KEY, "kind").orderBy("number")
    by_start = Window.partitionBy(*DOCUMENT_KEY).orderBy("start")
    by_start_desc = Window.partitionBy(*DOCUMENT_KEY).orderBy(F.desc("start"))
    is_seed = F.col("kind") != _CANDIDATE
    overlaps_seed = (
        F.max(F.when(is_seed, F.col("end"))).over(by_start) > F.col("start")
    ) | (F.min(F.when(is_seed, F.col("start"))).over(by_start_desc) < F.col("end"))
    return (
        texts.filter(F.col("text").rlike(_IDENTIFIER.hint))
        .select(*DOCUMENT_KEY, F.inline(matches))
        .repartition(*DOCUMENT_KEY)
        .distinct()
        .withColumn("end", F.sum("advance").over(by_match_index).cast("int"))
        .filter(F.col("instance").isNotNull())
        .withColumn("start", F.col("end") - F.length("instance"))
        .withColumn("is_hidden", ~is_seed & overlaps_seed.eqNullSafe(True))
        .filter(~F.col("is_hidden"))
        .select(
            *DOCUMENT_KEY,
            "kind",
            "start",
            "end",
            "instance",
            _context_patterns().alias("patterns"),
        )
    )


def _extract_matches(text: Column, pii_format: PiiFormat) -> Column:
    """Return each match with its context and ``advance``, its end offset minus the previous one.

    Spark has no function that returns all match offsets, so they are derived from the running sum
    of ``advance``. Invalid matches are therefore included, with a null ``instance``. The context is
    the two nearest whole words on each side, at any distance, but never extends past another match
    of the same format.
    """

    def extract_first_two_words(gap: Column) -> Column:
        return F.regexp_extract(gap, _FIRST_TWO_WORDS, 1)

    def build_matches(gap_texts: Column) -> Column:
        def build_match(match: Column, index: Column) -> Column:
            return F.struct(
                F.lit(pii_format.kind).alias("kind"),
                index.alias("number"),
                (F.length(gap_texts[index]) + F.length(match)).alias("advance"),
                F.when(pii_format.is_valid(match), match).alias("instance"),
                F.reverse(extract_first_two_words(F.reverse(gap_texts[index]))).alias(
                    "before"
                ),
                extract_first_two_words(gap_texts[index + 1]).alias("after"),
            )

        return F.transform(
            F.regexp_extract_all(text, F.lit(pii_format.pattern), 0), build_match
        )

    matches = let(F.split(text, pii_format.pattern), build_matches)
    return F.when(text.rlike(pii_format.hint), matches).otherwise(F.array())


def _context_patterns() -> Column:
    """Build a mention's context patterns: two words before, one on each side, and two after."""
    before, after = (
        F.transform(
            F.regexp_extract_all(side, F.lit(r"\p{L}+"), 0), lambda word: F.lower(word)
        )
        for side in ("before", "after")
    )
    tokens = [F.try_element_at(before, F.lit(index)) for index in (-2, -1)]
    tokens += [F.lit("_"), F.get(after, 0), F.get(after, 1)]
    space = F.lit(" ")
    return F.array_compact(
        F.array(
            *[
                F.concat(a, space, b, space, c)
                for a, b, c in zip(tokens, tokens[1:], tokens[2:])
            ]
        )
    )


def _bootstrap_instances(
    mentions: DataFrame, settings: BootstrapSettings, workspace: Workspace
) -> DataFrame:
    """Return the ``kind`` and ``confidence`` of each seed or discovered ``instance``.

    Iterates until no new instances are discovered. Pattern-instance pairs are deduplicated before
    joining, and the joins are salted to spread hot keys across tasks.
    """
    edges = mentions.select(
        F.explode("patterns").alias("pattern"), "instance"
    ).distinct()
    instance_counts = edges.groupBy("pattern").agg(F.count("*").alias("n_instances"))
    frequent_patterns = instance_counts.filter(
        F.col("n_instances") > settings.min_support
    )
    edges = workspace.store(
        salted_join(edges, frequent_patterns, ["pattern"], spread_by="instance")
    )
    known_instances = workspace.store(
        mentions.filter(F.col("kind") != _CANDIDATE)
        .groupBy("instance")
        .agg(F.min("kind").alias("kind"), F.lit(1.0).alias("confidence"))
    )
    while True:
        trusted_patterns = (
            salted_join(edges, known_instances, ["instance"], spread_by="pattern")
            .groupBy("pattern", "n_instances", "kind")
            .agg(F.count("*").alias("support"), F.sum("confidence").alias("evidence"))
            .withColumn(
                "confidence", F.round(F.col("evidence") / (F.col("n_instances") + 1), 9)
            )
            .filter(F.col("support") >= settings.min_support)
            .filter(F.col("confidence") >= settings.min_confidence)
        )
        new_instances = workspace.store(
            salted_join(edges, trusted_patterns, ["pattern"], spread_by="instance")
            .groupBy("instance")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .join(known_instances, "instance", "left_anti")
            .select("instance", "best.kind", "best.confidence")
        )
        if new_instances.isEmpty():
            return known_instances
        known_instances = known_instances.unionByName(new_instances)


def _collect_spans_by_document(spans: DataFrame) -> DataFrame:
    rank = F.array_position(F.lit(KINDS), F.col("kind"))
    preceding_rows = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("kind", "start", "end", "seed", "confidence").alias("span")
    sorted_spans = F.col("listed")
    # Merge overlapping intervals. "reach" is the maximum end of all preceding spans. A range begins
    # at a span with start >= reach, and ends at the reach of the next range's first span.
    first_spans = F.filter(sorted_spans, lambda item: item["start"] >= item["reach"])
    max_ends = F.array_append(
        first_spans["reach"], F.array_max(sorted_spans["span"]["end"])
    )
    merged_spans = F.zip_with(
        first_spans["span"],
        F.slice(max_ends, 2, F.size(sorted_spans)),
        lambda first_span, end: first_span.withField("end", end),
    )
    return (
        spans.withColumn("rank", rank)
        .withColumn("reach", F.coalesce(F.max("end").over(preceding_rows), F.lit(0)))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("start", "rank", "reach", span))
            ).alias("listed")
        )
        .select(
            *DOCUMENT_KEY,
            sorted_spans["span"].alias("spans"),
            merged_spans.alias("covered"),
        )
    )


def _replace_spans_with_tags(text: Column, merged_spans: Column) -> Column:
    """Replace spans with tags, slicing the text as UTF-32 for constant-time code point access."""
    # Prepend a byte-order mark to each slice so that decoding does not strip a leading U+FEFF.
    bom = F.lit(b"\x00\x00\xfe\xff")

    def build_redacted_text(utf32_bytes: Column) -> Column:
        def build_segment(gap: Column, kind: Column) -> Column:
            gap_bytes = F.concat(
                bom, between(utf32_bytes, 4 * gap["start"], 4 * gap["end"])
            )
            tag = F.concat(F.lit("<"), F.upper(kind), F.lit(">"))
            return F.concat_ws("", F.decode(gap_bytes, "UTF-32"), tag)

        gap_ranges = gaps(merged_spans, integer_divide(F.length(utf32_bytes), 4))
        return F.array_join(
            F.zip_with(gap_ranges, merged_spans["kind"], build_segment), ""
        )

    return let(F.encode(text, "UTF-32"), build_redacted_text)
