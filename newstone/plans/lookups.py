"""Maintain the reference tables that runs depend on: the dictionaries and the outlet lookup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.text import null_if_empty
from newstone.operators import dictionaries
from newstone.operators.domains import get_primary_countries
from newstone.session import resolve_output_folder
from newstone.sources.catalog import DICTIONARIES, OUTLET_LOOKUP
from newstone.sources.inputs import SCHEMAS, DataDir
from newstone.sources.tables import WriteDistribution, TableSpec

ACCEPTED_EDITS = TableSpec(
    "accepted_edits", SCHEMAS["entity_edits"], layout=WriteDistribution.AS_IS
)
REJECTED_EDITS = TableSpec(
    "rejected_edits", SCHEMAS["entity_edits"], layout=WriteDistribution.AS_IS
)
COMPANY_HISTORY = TableSpec(
    "company_history",
    "ticker string, version int, valid_from timestamp, valid_to timestamp, label string, "
    "pattern string, needs_context boolean",
    layout=WriteDistribution.AS_IS,
)


def replace_outlet_lookup(outlet_counts: DataFrame, folder: str) -> DataFrame:
    """Overwrite the outlet lookup with each domain's primary country and return the stored table.

    Empty domains and country codes are treated as null, regardless of the input format.
    """
    lookup = OUTLET_LOOKUP.at(outlet_counts.sparkSession, folder)
    cleaned_columns = {
        name: null_if_empty(F.col(name)) for name in ("domain", "countrycode")
    }
    lookup.replace(get_primary_countries(outlet_counts.withColumns(cleaned_columns)))
    return lookup.read()


def outlet_lookup_refresh(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the lookup of each domain's primary country from the outlet counts, usually a CSV.

    This is a full refresh, so domains no longer in the source are removed.
    """
    outlet_counts = Corpus(spark, data_dir).table("outlets")
    return replace_outlet_lookup(
        outlet_counts, resolve_output_folder(spark, output_dir)
    )


def dictionary_build(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Build and store the gauge and ranking dictionaries from the editor-maintained lists."""
    corpus = Corpus(spark, data_dir)
    keywords = dictionaries.keyword_dictionary(
        corpus.table("market_terms"), corpus.leaders
    )
    companies = corpus.dictionary_of(corpus.table("entities"))
    table = DICTIONARIES.at(spark, resolve_output_folder(spark, output_dir))
    table.replace(dictionaries.both_dictionaries(keywords, companies))
    return table.read()


def dictionary_audit(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check the dictionaries for unexpected sizes, duplicate names and unknown watchlist tickers.

    Returns one row per check with the observed and expected values. Failed checks do not raise.
    """
    corpus = Corpus(spark, data_dir)
    return dictionaries.audit_companies(corpus.table("entities")).union(
        dictionaries.audit_keywords(corpus.keywords, corpus.table("watchlist"))
    )


def dictionary_history_merge(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Merge membership changes and pattern edits into the company history (SCD Type 2).

    Valid edits are logged once per id and invalid ones are quarantined. The history is rebuilt
    from the full log, so edits can be replayed, split across batches or arrive out of order.
    """
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    edits = corpus.table("entity_edits")
    is_valid = dictionaries.is_valid_edit()
    edit_log = ACCEPTED_EDITS.at(spark, folder)
    edit_log.append_new(edits.filter(is_valid), ["edit_id"])
    REJECTED_EDITS.at(spark, folder).append_new(edits.filter(~is_valid), ["edit_id"])
    history = COMPANY_HISTORY.at(spark, folder)
    history.replace(
        dictionaries.company_history(corpus.table("entities"), edit_log.read())
    )
    return history.read()
