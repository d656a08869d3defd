"""Extract registrable domains and look up the primary country that each one reports on."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newstone.functions import records
from newstone.operators.groups import keys_with_join_hint
from newstone.settings import MAJOR_COUNTRIES

MAX_INLINE_SUFFIXES = 1_000

EXCEPTION, WILDCARD = "!", "*"
_LABEL_PATTERN = r"(?:\*|[\p{L}\p{M}\p{N}_-]++)"


def with_domain(
    df: DataFrame, suffixes: DataFrame, max_inline: int = MAX_INLINE_SUFFIXES
) -> DataFrame:
    """Add the ``host`` of each ``url`` and its ``domain``: the public suffix plus one label."""
    hosts = df.withColumn("host", records.host("url"))
    return with_suffix_rule(hosts, suffixes, max_inline).drop("suffix_rule")


def with_suffix_rule(
    df: DataFrame, suffixes: DataFrame, max_inline: int = MAX_INLINE_SUFFIXES
) -> DataFrame:
    """Add the prevailing ``suffix_rule`` and the resulting ``domain`` for each ``host``.

    A rule matches a host that ends in its labels, where ``*`` matches any single label. Exception
    rules (prefixed with ``!``) take precedence, and their first label is not part of the public
    suffix. Next comes the longest rule, then the one with the fewest wildcards. The domain is null
    if no rule matches, or if the public suffix is the whole host.

    A host can match only one rule per shape, and that rule can be derived from the host alone.
    Small rule lists are therefore inlined as set lookups; larger ones are joined once per shape.
    """
    rules = suffixes.filter(F.col("suffix").isNotNull()).select(
        "suffix", _rule_shape().alias("shape")
    )
    collected_rules = rules.limit(max_inline + 1).collect()
    can_inline = len(collected_rules) <= max_inline
    shape_rows = (
        collected_rules if can_inline else rules.select("shape").distinct().collect()
    )
    rule = domain = F.lit(None).cast("string")
    temp_cols = []
    for shape in sorted({row.shape for row in shape_rows}, key=_rule_precedence):
        candidate = _candidate_rule(shape)
        if can_inline:
            is_match = candidate.isin(
                [row.suffix for row in collected_rules if row.shape == shape]
            )
        else:
            temp_cols.append(name := f"_suffix_{len(temp_cols)}")
            lookup = rules.filter(F.col("shape") == shape).select(
                F.col("suffix").alias(name)
            )
            df = df.join(
                keys_with_join_hint(lookup.distinct(), name),
                candidate == F.col(name),
                "left",
            )
            is_match = F.col(name).isNotNull()
        rule = F.when(is_match, candidate).otherwise(rule)
        domain = F.when(is_match, _registrable_domain(shape)).otherwise(domain)
    return df.withColumns({"domain": domain, "suffix_rule": rule}).drop(*temp_cols)


def is_suffix_rule(text: Column) -> Column:
    """Return whether text is dot-separated labels or wildcards (at least two for an exception)."""
    return text.rlike(
        rf"\A(?:!{_LABEL_PATTERN}\.)?{_LABEL_PATTERN}(?:\.{_LABEL_PATTERN})*+\z"
    ).eqNullSafe(True)


def get_primary_countries(outlet_counts: DataFrame) -> DataFrame:
    """Return one row per domain with its maximum count and top-ranked non-null country code.

    Null counts rank last and ties are broken by ascending code. Counts are not summed.
    """
    code = F.col("countrycode")
    sort_key = F.struct(F.col("cnt").isNull(), F.bitwise_not("cnt"), code)
    return (
        outlet_counts.filter(F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(
            F.min_by(code, F.when(code.isNotNull(), sort_key)).alias("countrycode"),
            F.max("cnt").alias("cnt"),
        )
    )


def with_country(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the primary ``countrycode`` of each row's domain, or null if it has none.

    The lookup grows with the number of outlets, so the join strategy is left to Spark. Where
    possible, aggregate by domain first to reduce skew from high-volume outlets.
    """
    return df.join(lookup.select("domain", "countrycode"), "domain", "left")


def filter_by_country(
    df: DataFrame, lookup: DataFrame, countries: Sequence[str] = MAJOR_COUNTRIES
) -> DataFrame:
    """Keep rows whose domain's primary country is in ``countries``, adding ``countrycode``."""
    return with_country(df, lookup).filter(F.col("countrycode").isin(*countries))


def _last_labels(count: int) -> Column:
    return F.substring_index("host", ".", -count)


def _rule_shape() -> Column:
    """Return a rule's shape: ``x`` for each literal label and no dots, e.g. ``*xx`` or ``!xxx``."""
    return F.replace(F.regexp_replace("suffix", r"(?!\A!)[^.*]+", "x"), F.lit("."))


def _rule_precedence(shape: str) -> tuple:
    return shape.startswith(EXCEPTION), len(shape), -shape.count(WILDCARD), shape


def _candidate_rule(shape: str) -> Column:
    """Build the only rule of the given shape that could match the host."""
    tokens = shape.removeprefix(EXCEPTION)
    n_leading = tokens.rfind(WILDCARD) + 1
    parts = [F.lit(EXCEPTION)] if tokens != shape else []
    for index, token in enumerate(tokens[:n_leading]):
        label = F.try_element_at(F.split("host", r"\."), F.lit(index - len(tokens)))
        parts += [
            F.when(label != "", WILDCARD) if token == WILDCARD else label,
            F.lit("."),
        ]
    if n_leading == len(tokens):
        return F.concat(*parts[:-1])
    return F.concat(*parts, _last_labels(len(tokens) - n_leading))


def _registrable_domain(shape: str) -> Column:
    n_suffix_labels = len(shape) - 2 * shape.startswith(EXCEPTION)
    candidate = _last_labels(n_suffix_labels + 1)
    return F.when(
        F.length(candidate) > F.length(_last_labels(n_suffix_labels)) + 1, candidate
    )
