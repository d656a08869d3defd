"""Refresh the public suffix list and recompute the domains derived from it."""

import logging
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.operators.domains import is_suffix_rule, with_suffix_rule
from newstone.operators.runs import Days
from newstone.plans.facts import article_table_build
from newstone.session import materialize, resolve_output_folder
from newstone.sources.catalog import ARTICLES, HITS, SUFFIX_LIST
from newstone.sources.inputs import DataDir, read_suffix_list
from newstone.sources.tables import WriteDistribution, Table, TableSpec

log = logging.getLogger(__name__)

REJECTED_RULES = TableSpec(
    "rejected_suffix_rules", "suffix string", layout=WriteDistribution.AS_IS
)
MAX_LOGGED_RULES = 20


def suffix_list_refresh(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    list_file: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replace the stored suffix list and reassign the domains of stored articles and hits.

    ``list_file`` has one rule per line; if omitted, the ``suffixes`` table is used as the new list.
    Malformed rules are logged and quarantined. Missing articles are backfilled first, then only
    partitions with a changed domain are rewritten, so the refresh is idempotent. Other jobs use
    the new list when the output folder is passed as ``prebuilt``.
    Returns each host with its domain under the ``suffixes`` table, and its new rule and domain.
    """
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    original_rules_df = corpus.table("suffixes")
    rules_df = _validate_rules(
        read_suffix_list(spark, list_file) if list_file else original_rules_df, folder
    )
    articles_table = ARTICLES.at(spark, folder)
    for days in _find_stale_day_ranges(corpus, articles_table):
        article_table_build(spark, data_dir, days=days, output_dir=folder)
    _replace_suffix_list(SUFFIX_LIST.at(spark, folder), rules_df)
    for table in (articles_table, HITS.at(spark, folder)):
        reassign_domains(table, rules_df)

    hosts_df = articles_table.read().filter(F.col("host").isNotNull())
    hosts_df = hosts_df.groupBy("host", F.col("domain").alias("new_domain")).count()
    old_domains_df = with_suffix_rule(hosts_df, original_rules_df).withColumnRenamed(
        "domain", "old_domain"
    )
    return with_suffix_rule(old_domains_df, rules_df).select(
        "host",
        F.col("count").alias("n_rows"),
        "old_domain",
        "suffix_rule",
        "new_domain",
    )


def reassign_domains(table: Table, rules_df: DataFrame) -> None:
    """Rewrite the partitions in which the rules map any ``host`` to a different ``domain``."""
    table.recover()
    if not table.exists():
        return
    stored_df = table.read().select(
        "partition_date", "host", F.col("domain").alias("stored")
    )
    changed_df = with_suffix_rule(stored_df.distinct(), rules_df).filter(
        ~F.equal_null("domain", "stored")
    )
    if days := [
        day for (day,) in changed_df.select("partition_date").distinct().collect()
    ]:
        affected_df = table.read().filter(F.col("partition_date").isin(days))
        table.commit(with_suffix_rule(affected_df, rules_df))


def _validate_rules(rules_df: DataFrame, folder: str) -> DataFrame:
    """Return the distinct valid rules and quarantine the rest.

    Raises ``ValueError`` if none are valid, as that would leave every article without a domain.
    """
    rules_df = materialize(rules_df.distinct())
    is_valid = is_suffix_rule(F.col("suffix"))
    REJECTED_RULES.at(rules_df.sparkSession, folder).replace(rules_df.filter(~is_valid))
    for (rule,) in rules_df.filter(~is_valid).orderBy("suffix").take(MAX_LOGGED_RULES):
        log.warning(
            "Skipping %r: it is no suffix rule; see %s", rule, REJECTED_RULES.name
        )
    if rules_df.filter(is_valid).isEmpty():
        raise ValueError("The suffix list has no valid rule")
    return rules_df.filter(is_valid)


def _find_stale_day_ranges(corpus: Corpus, articles_table: Table) -> list[Days]:
    """Return the contiguous date ranges whose stored articles are missing or stale."""
    stored_provenance = articles_table.state()
    stale_days = [
        day
        for day, provenance in corpus.provenance(ARTICLES).items()
        if stored_provenance.get(day) != provenance
    ]
    indexed_days = enumerate(sorted(map(date.fromisoformat, stale_days)))
    consecutive_groups = groupby(
        indexed_days, lambda entry: entry[1].toordinal() - entry[0]
    )
    return [Days.around([day for _, day in group]) for _, group in consecutive_groups]


def _replace_suffix_list(table: Table, rules_df: DataFrame) -> None:
    """Overwrite the list unless its checksum matches. An incomplete write leaves no checksum."""
    state = {
        "checksum": str(
            rules_df.agg(F.sum(F.xxhash64("suffix").cast("decimal(38)"))).first()[0]
        )
    }
    if table.state() != state:
        table.replace(rules_df)
        table.record_state(state)
