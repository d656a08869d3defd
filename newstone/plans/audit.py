"""Trace published metrics back to their articles and preview the impact of new patterns."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.display import run_tag
from newstone.functions.literals import array_literal, single_row
from newstone.functions.patterns import java_regex
from newstone.functions.text import list_names, lowered
from newstone.operators.articles import filter_by_scope, tone_within
from newstone.operators.concordance import find_field_occurrences
from newstone.operators.coverage import THEMES_SAMPLE_LENGTH
from newstone.operators.dictionaries import GAUGE, RANKING, drop_invalid_patterns
from newstone.operators.groups import sample_per_group, add_empty_groups
from newstone.operators.matching import find_field_mentions, has_hit
from newstone.operators.runs import Days, in_time_span
from newstone.session import materialize, resolve_output_folder
from newstone.settings import SCOPES, SEARCHED_FIELDS, resolve_run_time
from newstone.sources.inputs import RECORD_FIELDS, SCHEMAS, DataDir
from newstone.sources.tables import WriteDistribution, TableSpec

log = logging.getLogger(__name__)

AUDIT_TRAILS = TableSpec(
    "audit_trails",
    f"{SCHEMAS['news']}, record_time timestamp, outlet string, scope string, url string, "
    "title string, tone double, status string, keywords array<string>, companies array<string>, "
    "unconfirmed array<string>, run_tag string",
    partition_by=("run_tag",),
    layout=WriteDistribution.AS_IS,
)
PROBE_SAMPLES = TableSpec(
    "probe_samples",
    "pattern string, scope string, pick int, url string, themes_sample string, v2tone string",
)
SAMPLES_PER_PATTERN = 5
# Defaults for ``pattern_probe``: one example of each kind of pattern.
EXAMPLE_PATTERNS = (
    "zuvar",
    r"vakfı|\bodası\b",
    "merger.?talks",
    r"\bilvara\b.*council",
    r"\bqqzz\b",
)
# Defaults for ``match_concordance``, which accepts any regular expression.
EXAMPLE_EXPRESSIONS = (
    "^(zuvar|duyuru)",
    "council,[0-9]+$",
    "(?<![a-z])stock",
    r"\bvarx(?!.?100)",
    r"\bodz\b.*duyuru",
    r"^https?://([0-9]{1,3}\.){3}[0-9]{1,3}/",
)


def run_audit_trail(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    as_of: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """List every article in a run's window with its matches and why it was included or excluded.

    ``status`` is the first filter that an article fails, so the ``counted`` articles are exactly
    those used by the gauges and rankings. The audit trail is written with the articles' original
    fields, partitioned by run time. A rerun overwrites its partition.
    """
    corpus = Corpus(spark, data_dir)
    as_of = resolve_run_time(as_of, output_dir)
    hours = corpus.settings.window_hours
    window_articles = (
        corpus.articles.filter(
            Days.touched_by(as_of, hours).holds(F.col("partition_date"))
        )
        .withColumn("as_of", F.lit(as_of))
        .filter(in_time_span(hours))
    )

    def get_mention_values(field: str, dictionary: str, confirmed: bool) -> Column:
        def matches_filter(mention: Column) -> Column:
            return (mention["dictionary"] == dictionary) & (
                mention["confirmed"] == confirmed
            )

        return F.array_sort(F.filter("mentions", matches_filter)[field])

    status = (
        F.when(F.col("tone").isNull(), "no_tone")
        .when(~tone_within(corpus.settings.tone_limit), "extreme_tone")
        .when(~F.col("financial"), "not_financial")
        .when(F.col("scope").isNull(), "no_scope")
        .when(~has_hit(), "no_hit")
        .otherwise("counted")
    )
    audit_trail = (
        corpus.matcher(corpus.both_dictionaries)
        .annotate(window_articles)
        .withColumns(
            {
                "status": status,
                "keywords": get_mention_values("label", GAUGE, True),
                "companies": get_mention_values("ticker", RANKING, True),
                "unconfirmed": get_mention_values("ticker", RANKING, False),
                "run_tag": run_tag(),
            }
        )
    )
    audit_table = AUDIT_TRAILS.at(spark, resolve_output_folder(spark, output_dir))
    tag = f"{as_of:%Y%m%d_%H%M}"
    audit_table.replace_partitions(audit_trail, covering=[tag])
    return (
        audit_table.read()
        .filter(F.col("run_tag") == tag)
        .select(
            "gkgrecordid",
            "record_time",
            "outlet",
            "scope",
            "url",
            "title",
            "tone",
            "status",
            "keywords",
            "companies",
            "unconfirmed",
        )
    )


def pattern_probe(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    patterns: Sequence[str] = (),
    tickers: Sequence[str] = (),
    scopes: Sequence[str] = SCOPES,
    days: Days | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Evaluate candidate dictionary patterns by counting total, per-field and new matches.

    An article matches if any single field matches, and is new if it has no company hit. The
    matched names show what a pattern actually captures. A sample of matching articles is written
    for manual review. Invalid patterns and unknown tickers are logged and skipped.
    """
    corpus = Corpus(spark, data_dir)
    group_keys = ["pattern", "scope"]
    probes = _build_probes(
        corpus, patterns if patterns or tickers else EXAMPLE_PATTERNS, tickers
    )
    articles = filter_by_scope(corpus.articles, scopes)
    if days:
        articles = articles.filter(days.holds(F.col("partition_date")))
    names = list_names(F.concat_ws(";", "v2persons", "v2organizations", "allnames"))
    matches = materialize(
        corpus.matcher(corpus.companies)
        .annotate(find_field_mentions(articles, probes))
        .select(
            F.col("label").alias("pattern"),
            "scope",
            "url",
            F.substring("v2themes", 1, THEMES_SAMPLE_LENGTH).alias("themes_sample"),
            "v2tone",
            "financial",
            "in_field",
            (~has_hit()).alias("is_new"),
            F.filter(names, lambda name: F.regexp_like(lowered(name), "test")).alias(
                "caught"
            ),
        )
    )
    sample_candidates = matches.select(*group_keys, "url", "themes_sample", "v2tone")
    samples_table = PROBE_SAMPLES.at(spark, resolve_output_folder(spark, output_dir))
    samples_table.replace(
        sample_per_group(sample_candidates, group_keys, SAMPLES_PER_PATTERN)
    )

    name_counts = (
        matches.select(*group_keys, F.explode("caught").alias("name"))
        .groupBy(*group_keys, "name")
        .count()
    )
    expected_groups = probes.withColumn("scope", F.explode(F.lit(list(scopes))))
    combined = matches.unionByName(name_counts, allowMissingColumns=True)
    most_frequent_first = F.when(
        F.col("name").isNotNull(), F.struct(-F.col("count"), "name")
    )
    return (
        add_empty_groups(combined, expected_groups, group_keys)
        .groupBy(group_keys)
        .agg(
            F.count("is_new").alias("n_rows"),
            F.count_if("financial").alias("n_financial"),
            F.count_if("is_new").alias("n_new"),
            F.array(
                *[F.count_if(f"in_field.{name}") for name in SEARCHED_FIELDS]
            ).alias("n_by_field"),
            F.count("name").alias("n_names"),
            F.min_by("name", most_frequent_first).alias("top_name"),
        )
    )


def match_concordance(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    patterns: Sequence[str] = EXAMPLE_EXPRESSIONS,
    fields: Sequence[str] = SEARCHED_FIELDS,
    scopes: Sequence[str] | None = None,
    days: Days | None = None,
) -> DataFrame:
    """List every regex match in the given fields with its surrounding text.

    Each field is lowercased and searched separately, so ``^`` and ``$`` anchor to that field. Only
    the ``scopes`` and ``days`` filters apply, and there is no shuffle. Invalid patterns are logged
    and skipped.
    """
    if not fields or not set(fields) <= set(RECORD_FIELDS):
        raise ValueError(f"Fields must be some of {', '.join(RECORD_FIELDS)}")
    corpus = Corpus(spark, data_dir)
    articles = (corpus.within(days) if days else corpus).articles
    if scopes is not None:
        articles = filter_by_scope(articles, scopes)
    return find_field_occurrences(
        articles, _build_probes(corpus, patterns, ()).drop("test"), fields
    ).select(
        F.col("label").alias("pattern"),
        "gkgrecordid",
        "field",
        "match_start",
        "match_text",
        "text_before",
        "text_after",
    )


def _build_probes(
    corpus: Corpus, patterns: Sequence[str], tickers: Sequence[str]
) -> DataFrame:
    """Return the distinct valid patterns, each as its own ``label`` and a Java regex ``test``."""
    companies = (
        corpus.table("entities").filter(F.col("ticker").isin(list(tickers))).collect()
    )
    for ticker in sorted(set(tickers) - {company.ticker for company in companies}):
        log.warning("Skipping %r: it is not a known ticker", ticker)
    unique_patterns = sorted({*patterns, *(company.pattern for company in companies)})
    probes = single_row(corpus.spark).select(
        F.explode(array_literal(unique_patterns, "array<string>"))
    )
    probes = drop_invalid_patterns(probes.select("col", "col").toDF("label", "pattern"))
    return probes.withColumn("test", java_regex(F.col("pattern")))
