"""Build, validate and version the dictionaries used to match articles."""

import logging
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newstone.functions.literals import single_row
from newstone.functions.numbers import total
from newstone.functions.patterns import is_plain, java_regex
from newstone.functions.text import lowered
from newstone.settings import EXPECTED_COMPANIES, EXPECTED_KEYWORDS

log = logging.getLogger(__name__)

GAUGE = "gauge"
RANKING = "ranking"
DEFINITION_COLUMNS = ("label", "pattern", "needs_context")


class DictionaryError(ValueError):
    """Raised when a dictionary is invalid and cannot be used for a run."""


def market_context_pattern(context_terms: DataFrame) -> Column:
    """Return the distinct context patterns, sorted and joined by ``|``; null if there are none."""
    patterns = F.array_sort(F.collect_set("pattern"))
    return context_terms.agg(
        F.when(F.size(patterns) > 0, F.array_join(patterns, "|"))
    ).scalar()


def company_dictionary(companies: DataFrame, context_terms: DataFrame) -> DataFrame:
    """Add a ``context_pattern`` for ambiguous companies: a context term or the whole-word ticker.

    Any extra input columns are preserved.
    """
    is_ambiguous = F.col("needs_context")
    ticker_pattern = F.concat(F.lit(r"\b"), lowered("ticker"), F.lit(r"\b"))
    context_pattern = F.concat_ws(
        "|", market_context_pattern(context_terms), ticker_pattern
    )
    return companies.withColumns(
        {
            "kind": F.when(is_ambiguous, "ambiguous").otherwise("safe"),
            "context_pattern": F.when(is_ambiguous, context_pattern),
        }
    ).drop("needs_context")


def watchlist_companies(companies: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Filter companies to the watchlist, ignoring duplicate and unknown watchlist tickers."""
    return companies.join(watchlist, "ticker", "left_semi")


def keyword_dictionary(
    market_terms: DataFrame, leading_companies: DataFrame
) -> DataFrame:
    """Build the gauge keywords from market terms and leading companies. None requires context."""
    null_string = F.lit(None).cast("string")
    terms = market_terms.withColumns({"kind": F.lit("term"), "ticker": null_string})
    companies = leading_companies.withColumn("kind", F.lit("company")).select(
        terms.columns
    )
    return terms.union(companies).withColumn("context_pattern", null_string)


def both_dictionaries(keywords: DataFrame, companies: DataFrame) -> DataFrame:
    """Union both dictionaries, tagged by a ``dictionary`` column, for single-pass matching."""
    return keywords.withColumn("dictionary", F.lit(GAUGE)).unionByName(
        companies.withColumn("dictionary", F.lit(RANKING))
    )


def drop_invalid_patterns(dictionary: DataFrame) -> DataFrame:
    """Log and drop rows whose pattern cannot be evaluated.

    Plain patterns are always valid, so only the others are tested, one at a time.
    """
    candidates = (
        dictionary.filter(~is_plain(F.col("pattern")))
        .select("label", "pattern")
        .distinct()
    )
    invalid_patterns = []
    for label, pattern in candidates.toLocalIterator():
        test_expr = F.regexp_like(F.lit(""), java_regex(F.lit(pattern)))
        try:
            single_row(dictionary.sparkSession).select(test_expr).collect()
        except PySparkException:
            log.warning(
                "Skipping keyword %r: its pattern %r cannot be evaluated",
                label,
                pattern,
            )
            invalid_patterns.append(pattern)
    return dictionary.filter(~F.col("pattern").isin(invalid_patterns))


def audit_companies(
    companies: DataFrame, expected: int = EXPECTED_COMPANIES
) -> DataFrame:
    """Audit the company list: row count, duplicate tickers and labels, and safe/ambiguous counts."""
    values = companies.unpivot("needs_context", ["ticker", "label"], "column", "value")
    counts = values.groupBy("column", "value").agg(
        F.count("*").alias("n_rows"), F.count_if("needs_context").alias("n_ambiguous")
    )
    is_ticker = F.col("column") == "ticker"
    is_duplicate = F.col("n_rows") > 1
    n_companies = total(F.when(is_ticker, F.col("n_rows")))
    n_ambiguous = total(F.when(is_ticker, F.col("n_ambiguous")))
    return _build_findings(
        counts,
        companies=(n_companies, expected),
        repeated_tickers=(F.count_if(is_ticker & is_duplicate), 0),
        repeated_labels=(F.count_if(~is_ticker & is_duplicate), 0),
        safe=(n_companies - n_ambiguous, None),
        ambiguous=(n_ambiguous, None),
    )


def audit_keywords(
    keywords: DataFrame, watchlist: DataFrame, expected: int = EXPECTED_KEYWORDS
) -> DataFrame:
    """Audit the gauge keywords: row count, and watchlist tickers with no matching keyword."""
    unmatched = watchlist.join(keywords, "ticker", "left_anti")
    return _build_findings(keywords, gauge_keywords=(F.count("*"), expected)).union(
        _build_findings(unmatched, unknown_watchlist=(F.count_distinct("ticker"), 0))
    )


def enforce_audit_checks(findings: DataFrame) -> None:
    """Raise ``DictionaryError`` on duplicate tickers, and log any other failed check."""
    for name, observed, expected, _ in findings.filter(~F.col("passed")).collect():
        if name == "repeated_tickers":
            raise DictionaryError(
                f"{observed} tickers occur more than once in the company list"
            )
        log.warning(
            "Dictionary check %s: found %d, expected %d", name, observed, expected
        )


def is_valid_edit() -> Column:
    """Return whether an edit is a ``drop``, or a ``put`` with a complete definition. Never null."""
    is_complete = F.least(*[F.col(name).isNotNull() for name in DEFINITION_COLUMNS])
    return F.col("op").eqNullSafe("drop") | (
        F.col("op").eqNullSafe("put") & is_complete
    )


def company_history(companies: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of each ticker's definition.

    ``valid_from`` is inclusive, and null for the initial list; ``valid_to`` is exclusive, and null
    for open-ended versions. Among a ticker's edits with the same timestamp, the highest id wins.
    """
    definition = F.struct(*DEFINITION_COLUMNS)
    initial = companies.select(
        "ticker",
        F.lit(None).cast("timestamp").alias("valid_from"),
        definition.alias("state"),
    )
    updates = (
        edits.filter(is_valid_edit())
        .groupBy("ticker", F.col("effective_at").alias("valid_from"))
        .agg(
            F.max_by(F.when(F.col("op") == "put", definition), "edit_id").alias("state")
        )
    )
    ticker_window = Window.partitionBy("ticker").orderBy(
        F.col("valid_from").asc_nulls_first()
    )
    return (
        initial.union(updates)
        .withColumn(
            "unchanged", F.col("state").eqNullSafe(F.lag("state").over(ticker_window))
        )
        .filter(~F.col("unchanged"))
        .withColumn("valid_to", F.lead("valid_from").over(ticker_window))
        .filter(F.col("state").isNotNull())
        .withColumn("version", F.row_number().over(ticker_window))
        .select("ticker", "version", "valid_from", "valid_to", "state.*")
    )


def is_effective_at(timestamp: Column) -> Column:
    """Return whether a company history row is in effect at the given timestamp."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= timestamp)
    return has_started & (F.col("valid_to").isNull() | (timestamp < F.col("valid_to")))


def get_companies_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return a point-in-time snapshot of the company list."""
    return history.filter(is_effective_at(F.lit(timestamp))).select(
        "ticker", *DEFINITION_COLUMNS
    )


def diff_companies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return tickers that differ between two company lists, with ``change_kind`` and new label."""
    before, after = (
        companies.select("ticker", F.struct(*DEFINITION_COLUMNS).alias(name))
        for companies, name in ((old, "old"), (new, "new"))
    )

    def has_changed(name: str) -> Column:
        return F.col("old")[name] != F.col("new")[name]

    change_kind = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(has_changed("pattern") | has_changed("needs_context"), "rule")
        .when(has_changed("label"), "label")
    )
    joined = before.join(after, "ticker", "full")
    return joined.select(
        "ticker", change_kind.alias("change_kind"), "new.label"
    ).dropna(subset="change_kind")


def _build_findings(df: DataFrame, **checks: tuple[Column, int | None]) -> DataFrame:
    findings = [
        F.struct(
            F.lit(name).alias("check_name"),
            observed.alias("observed"),
            F.lit(expected).cast("bigint").alias("expected"),
        )
        for name, (observed, expected) in checks.items()
    ]
    passed = F.col("expected").isNull() | (F.col("expected") == F.col("observed"))
    results = df.agg(F.array(*findings).alias("findings")).select(F.inline("findings"))
    return results.withColumn("passed", passed)
