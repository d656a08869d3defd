"""Input tables and the preprocessing steps shared by most jobs."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date, datetime
from functools import cached_property
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.operators import dictionaries
from newstone.operators.articles import is_usable, normalise
from newstone.operators.domains import get_primary_countries, with_domain
from newstone.operators.matching import Matcher
from newstone.operators.runs import Days, Runs
from newstone.session import prepare
from newstone.sources.catalog import (
    ARTICLES,
    DICTIONARIES,
    HITS,
    OUTLET_LOOKUP,
    SUFFIX_LIST,
)
from newstone.sources.files import SharedPath
from newstone.sources.inputs import DataDir, Locations, read_input
from newstone.sources.tables import Table, TableSpec


class Corpus:
    """Articles, dictionaries, runs and hits as lazy DataFrames over one set of input tables."""

    def __init__(self, spark: SparkSession, data_dir: DataDir):
        self.spark = prepare(spark)
        self.locations = (
            data_dir if isinstance(data_dir, Locations) else Locations(str(data_dir))
        )
        self.settings = self.locations.settings

    def within(self, days: Days) -> "Corpus":
        """Return a corpus whose news is further restricted to the given partition dates."""
        current = self.locations.news_days or days
        overlap = Days(max(days.first, current.first), min(days.last, current.last))
        return Corpus(self.spark, replace(self.locations, news_days=overlap))

    def table(self, name: str) -> DataFrame:
        """Read the current contents of an input table using its declared schema."""
        df = read_input(
            self.spark, name, self.locations.path(name), self.locations.multiline_csv
        )
        return self._within_news_days(df) if name == "news" else df

    def normalise(self, news_df: DataFrame, strict: bool = False) -> DataFrame:
        """Add the derived columns to news rows using the job's settings."""
        return normalise(
            news_df,
            strict=strict,
            home_suffix=self.settings.home_suffix,
            theme_terms=self.settings.theme_terms,
            searched_fields=self.settings.searched_fields,
        )

    def is_usable(self) -> Column:
        """Return whether an article is financial and has a timestamp, scope and in-range tone."""
        return is_usable(self.settings.tone_limit)

    def usable(self, news_df: DataFrame) -> DataFrame:
        """Normalise news rows and filter them to usable articles."""
        return self.normalise(news_df).filter(self.is_usable())

    def matcher(self, dictionary_df: DataFrame) -> Matcher:
        """Build a matcher for the given dictionary."""
        return Matcher(dictionary_df, max_inline=self.settings.max_inline_rules)

    @cached_property
    def articles(self) -> DataFrame:
        """All news rows with their raw and derived columns."""
        return self.normalise(self.table("news"))

    @cached_property
    def usable_articles(self) -> DataFrame:
        """The financial articles that have a timestamp, scope and in-range tone."""
        return self.articles.filter(self.is_usable())

    @cached_property
    def days(self) -> Days:
        """The date range from the earliest to the latest news partition."""
        return Days.around(self._news_per_day)

    def runs(self, days: Days | None = None) -> Runs:
        """Return the scheduled runs on the given days, defaulting to the full date range."""
        runs = Runs.scheduled(self.table("run_schedule"), days or self.days)
        return replace(runs, hours=self.settings.window_hours)

    def run_at(self, as_of: datetime, *job_types: str) -> Runs:
        """Return one run per job type at ``as_of``."""
        return replace(Runs.at(as_of, *job_types), hours=self.settings.window_hours)

    @cached_property
    def leaders(self) -> DataFrame:
        """The index constituents on the watchlist."""
        return dictionaries.watchlist_companies(
            self.table("entities"), self.table("watchlist")
        )

    @cached_property
    def keywords(self) -> DataFrame:
        """The keyword dictionary used for the gauge."""
        if (
            stored_df := self._stored_dictionary(dictionaries.GAUGE, "market_terms")
        ) is not None:
            return stored_df
        return dictionaries.keyword_dictionary(self.table("market_terms"), self.leaders)

    @cached_property
    def companies(self) -> DataFrame:
        """The company dictionary used for the rankings."""
        if (
            stored_df := self._stored_dictionary(dictionaries.RANKING, "entities")
        ) is not None:
            return stored_df
        return self.dictionary_of(self.table("entities"))

    @cached_property
    def ambiguous_companies(self) -> DataFrame:
        """The company dictionary entries with ambiguous names."""
        return self.companies.filter(F.col("kind") == "ambiguous")

    def dictionary_of(self, companies_df: DataFrame) -> DataFrame:
        """Build a company dictionary in which ambiguous names require market context to match."""
        return dictionaries.company_dictionary(
            companies_df, self.table("context_terms")
        )

    def company_history(self) -> DataFrame:
        """Return the version history of the company list, based on the edits recorded so far."""
        return dictionaries.company_history(
            self.table("entities"), self.table("entity_edits")
        )

    @cached_property
    def outlet_lookup(self) -> DataFrame:
        """The lookup table from domain to primary country."""
        table = self._prebuilt(OUTLET_LOOKUP)
        return (
            get_primary_countries(self.table("outlets"))
            if table is None
            else table.read()
        )

    def keyword_hits(self) -> DataFrame:
        """Return one row per usable article and matched gauge keyword."""
        if self._prebuilt(HITS):
            return self.all_hits().filter(F.col("dictionary") == dictionaries.GAUGE)
        return self.hits_of(self.keywords)

    def company_hits(self) -> DataFrame:
        """Return one row per usable article and index constituent with a confirmed match."""
        if self._prebuilt(HITS):
            return self.all_hits().filter(F.col("dictionary") == dictionaries.RANKING)
        return self.hits_of(self.companies)

    def all_hits(self) -> DataFrame:
        """Return keyword and company hits from a single pass, labelled by ``dictionary``."""
        return self._stored_or_computed(
            HITS, lambda: self.hits_of(self.both_dictionaries)
        )

    @cached_property
    def both_dictionaries(self) -> DataFrame:
        """The union of the keyword and company dictionaries, labelled by ``dictionary``."""
        return dictionaries.both_dictionaries(self.keywords, self.companies)

    def hits_of(self, dictionary_df: DataFrame) -> DataFrame:
        """Match the given dictionary against the usable articles and return the hits."""
        articles_df = self._stored_or_computed(
            ARTICLES, lambda: self.articles.withColumn("usable", self.is_usable())
        )
        return self.matcher(dictionary_df).hits(
            articles_df.filter(F.col("usable")).drop("usable")
        )

    def suffixes(self, output_dir: str | None = None) -> DataFrame:
        """Read the suffix list, trying ``output_dir``, the prebuilt tables, then the input."""
        for directory in filter(None, (output_dir, self.locations.prebuilt)):
            table = SUFFIX_LIST.at(self.spark, directory)
            if table.state():
                return table.read()
            if table.exists():
                raise ValueError(
                    f"{table.path} is incomplete; run suffix_list_refresh again"
                )
        return self.table("suffixes")

    def with_domain(self, df: DataFrame, output_dir: str | None = None) -> DataFrame:
        """Add ``host`` and ``domain``. Apply this to hits, which have fewer rows than articles.

        Rows to be written to ``output_dir`` use the suffix list stored there, if there is one.
        """
        return (
            df if "domain" in df.columns else with_domain(df, self.suffixes(output_dir))
        )

    def provenance(self, spec: TableSpec) -> dict[str, list]:
        """Return the current input fingerprint for each partition of the articles or hits table.

        A fingerprint is a digest of the settings and dictionaries plus the day's news row count.
        """
        row_counts = {str(day): n_rows for day, n_rows in self._news_per_day.items()}
        if spec is HITS and (articles_table := self._prebuilt(ARTICLES)):
            expected = self._rules_digest(ARTICLES)
            state = articles_table.state()
            row_counts = {
                day: n for day, (digest, n) in state.items() if digest == expected
            } | row_counts
        digest = self._rules_digest(spec)
        return {day: [digest, n_rows] for day, n_rows in row_counts.items()}

    def _within_news_days(self, df: DataFrame) -> DataFrame:
        days = self.locations.news_days
        return df.filter(days.holds(F.col("partition_date"))) if days else df

    @cached_property
    def _news_per_day(self) -> dict[date, int]:
        return dict(
            self.table("news").groupBy("partition_date").count().dropna().collect()
        )

    @cached_property
    def _dictionary_checksum(self) -> str:
        checksum = F.sum(F.xxhash64("*").cast("decimal(38)"))
        return str(self.both_dictionaries.agg(checksum).first()[0])

    def _rules_digest(self, spec: TableSpec) -> str:
        setting_names = "home_suffix", "theme_terms", "searched_fields", "tone_limit"
        rules = [getattr(self.settings, name) for name in setting_names]
        if spec is HITS:
            rules.append(self._dictionary_checksum)
        return sha256(repr(rules).encode()).hexdigest()[:16]

    def _stored_or_computed(
        self, spec: TableSpec, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Read the up-to-date prebuilt partitions and compute any that are stale or missing."""
        table = self._prebuilt(spec)
        if table is None:
            return compute()
        state, expected, digest = (
            table.state(),
            self.provenance(spec),
            self._rules_digest(spec),
        )
        if self.locations.news_days:
            state = {
                day: state[day]
                for day in map(str, self.locations.news_days)
                if day in state
            }
        if unrecoverable := [
            day
            for day, (old, _) in state.items()
            if old != digest and day not in expected
        ]:
            raise ValueError(
                f"{table.path} was built with other settings or dictionaries, and the news of "
                f"{min(unrecoverable)} to {max(unrecoverable)} is no longer there to be read again"
            )
        fresh_days = {
            day for day, stored in state.items() if expected.get(day, stored) == stored
        }

        def in_partitions(days: set[str]) -> Column:
            return F.col("partition_date").isin(sorted(map(date.fromisoformat, days)))

        stored_df = self._within_news_days(
            table.read().filter(in_partitions(fresh_days))
        )
        if days_to_compute := expected.keys() - fresh_days:
            computed_df = self.with_domain(
                compute().filter(in_partitions(days_to_compute))
            )
            return stored_df.union(computed_df.select(stored_df.columns))
        return stored_df

    def _stored_dictionary(self, name: str, source_table: str) -> DataFrame | None:
        """Return the prebuilt dictionary, if any, when its source table is missing or empty."""
        table = self._prebuilt(DICTIONARIES)
        if table is None:
            return None
        source_path = SharedPath(self.spark, self.locations.path(source_table))
        if source_path.exists() and not self.table(source_table).isEmpty():
            return None
        return table.read().filter(F.col("dictionary") == name).drop("dictionary")

    def _prebuilt(self, spec: TableSpec) -> Table | None:
        if self.locations.prebuilt is None:
            return None
        table = spec.at(self.spark, self.locations.prebuilt)
        return table if table.exists() else None
