"""Persisted fact tables, so articles are normalised and matched once instead of in every job."""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.numbers import mean_tone, pooled_sums, tone_sums, total
from newstone.functions.records import record_day
from newstone.operators import dictionaries
from newstone.operators.runs import Days
from newstone.session import materialize, resolve_output_folder
from newstone.sources.catalog import ARTICLES, HITS
from newstone.sources.inputs import COMPANY_COLUMNS, DataDir
from newstone.sources.loads import (
    Loads,
    LoadModifiedError,
    in_load_increment,
    in_loads,
    find_updated_loads,
)
from newstone.sources.tables import WriteDistribution, Table, TableSpec

DAILY_TONE = TableSpec(
    "daily_tone",
    "record_day date, scope string, label string, n_articles bigint, tone_sum double, "
    "min_tone double, max_tone double, loads array<date>",
    partition_by=("record_day",),
    layout=WriteDistribution.ONE_FILE_EACH,
)

# ``text_key`` is a hash of the search text, so rows with the same key match the same companies.
HITS_BY_TICKER = TableSpec(
    "hits_by_ticker",
    "ticker string, label string, gkgrecordid string, text_key binary, record_time timestamp, "
    "scope string, tone double, loaded_at timestamp",
    partition_by=("ticker",),
)
MATCHED_COMPANIES = TableSpec(
    "matched_companies", f"{COMPANY_COLUMNS}, revision int", ("revision",)
)
# A revision's report is summed over its steps: the update itself and each later incremental load.
REMATCH_REPORTS = TableSpec(
    "rematch_reports",
    "ticker string, change_kind string, n_kept bigint, n_old bigint, n_new bigint, "
    "old_sum double, new_sum double, revision int, step int",
    partition_by=("step",),
)


def article_table_build(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: Days | None = None,
    strict: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Write every article with its time, scope, domain, tone, filter flags and search text.

    Rows are neither filtered nor shuffled. Only the partitions for ``days`` (default: the input's
    date range) are overwritten. With ``strict``, a malformed tone fails the job and changes nothing.
    """
    corpus = Corpus(spark, data_dir)
    articles = corpus.normalise(corpus.table("news"), strict)
    articles = articles.withColumn("usable", corpus.is_usable())
    folder = resolve_output_folder(spark, output_dir)
    return _rebuild(corpus, ARTICLES, folder, articles, days or corpus.days).select(
        "gkgrecordid",
        "partition_date",
        "record_time",
        "scope",
        "host",
        "domain",
        "tone",
        "financial",
        "usable",
        "search_text",
    )


def hit_table_build(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    days: Days | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Match the usable articles against both dictionaries in one pass and store the hits.

    Only the partitions for ``days`` (default: the input's date range) are overwritten. Jobs that
    use this table via ``Locations.prebuilt`` do not read any article text.
    """
    corpus = Corpus(spark, data_dir)
    hits = corpus.hits_of(corpus.both_dictionaries)
    folder = resolve_output_folder(spark, output_dir)
    return _rebuild(corpus, HITS, folder, hits, days or corpus.days).select(
        "dictionary",
        "label",
        "ticker",
        "gkgrecordid",
        "record_time",
        "scope",
        "domain",
        "tone",
    )


def daily_tone_incremental(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    through: date = date.max,
    loads_per_commit: int = 8,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally merge new loads into the daily company tone table and return the table.

    A load is one arrival date; its late-arriving articles update their own record days. Loads are
    applied oldest first, in batches of ``loads_per_commit``. Each commit stores a high-water mark
    per load, so no row is matched or counted twice, even after a restart, and the next run picks
    up the rest of a partial load. Loads after ``through`` are deferred. The job fails if new rows
    appear before a load's high-water mark.
    """
    corpus = Corpus(spark, data_dir)
    table = DAILY_TONE.at(spark, resolve_output_folder(spark, output_dir))
    processed = table.state()
    updated = find_updated_loads(corpus.table("news"), processed)
    pending = [
        (load, progress)
        for load, progress in updated.items()
        if load <= through.isoformat()
    ]
    hits = corpus.company_hits()
    for start in range(0, len(pending), loads_per_commit):
        batch = dict(pending[start : start + loads_per_commit])
        _merge_hits(
            table, hits.filter(in_load_increment(processed, batch)), processed | batch
        )
        processed |= batch
    return table.read().select(
        "record_day",
        "scope",
        "label",
        "n_articles",
        mean_tone().alias("avg_tone"),
        "min_tone",
        "max_tone",
        F.size("loads").cast("bigint").alias("n_loads"),
        F.array_max("loads").alias("last_load"),
    )


def hit_table_rematch(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    as_of: datetime | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Sync stored company hits with the dictionary at ``as_of`` (default: the latest arrival time).

    The first run stores the hits for the unedited company list; later runs first ingest newly
    arrived news. If earlier loads were modified, the table is fully rebuilt. Returns the latest
    update's report over all news: the hits each changed company kept, gained and lost.
    """
    corpus = Corpus(spark, data_dir)
    stored_hits = StoredHits(corpus, resolve_output_folder(spark, output_dir))
    stored_hits.take_in_news()
    as_of = as_of or stored_hits.last_arrival()
    stored_hits.move_to(
        dictionaries.get_companies_as_of(corpus.company_history(), as_of)
    )
    return stored_hits.report()


class StoredHits:
    """Company hits partitioned by ticker, with the company list and loads that produced them.

    Reports and company lists are written first and take effect only once the hit table's state
    references their step and revision, so updates are safe to interrupt or retry.
    """

    def __init__(self, corpus: Corpus, folder: str):
        self._corpus = corpus
        self._hits, self._lists, self._reports = (
            spec.at(corpus.spark, folder)
            for spec in (HITS_BY_TICKER, MATCHED_COMPANIES, REMATCH_REPORTS)
        )

    def take_in_news(self) -> None:
        """Match newly arrived rows and add their hits to the latest update's report."""
        state = self._hits.state()
        try:
            updated_loads = find_updated_loads(
                self._corpus.table("news"), state.get("loads", {})
            )
        except LoadModifiedError:
            state, updated_loads = {}, find_updated_loads(
                self._corpus.table("news"), {}
            )
        if not state:
            self._start(updated_loads)
        elif updated_loads:
            is_new = in_load_increment(state["loads"], updated_loads)
            revision = state["revision"]
            previous = self._list(max(revision - 1, 0))
            current = self._list(revision)
            changes = materialize(dictionaries.diff_companies(previous, current))
            old = self._match(previous.join(changes, "ticker", "left_semi"), is_new)
            new = materialize(self._match(current, is_new))
            state = self._reported(
                state, changes, old, new.join(changes, "ticker", "left_semi")
            )
            self._hits.append_new(new, ["ticker", "gkgrecordid", "loaded_at"])
            self._hits.record_state(state | {"loads": state["loads"] | updated_loads})

    def move_to(self, companies: DataFrame) -> None:
        """Apply a new company list, rewriting only the partitions of changed tickers.

        New and redefined companies are matched, renamed ones relabelled and removed ones deleted.
        """
        state = self._hits.state()
        companies = materialize(companies)
        previous = self._list(state["revision"])
        revision = state["revision"] + 1
        changes = materialize(dictionaries.diff_companies(previous, companies))
        tickers = [ticker for (ticker,) in changes.select("ticker").collect()]
        if not tickers:
            return
        kind = F.col("change_kind")
        old = self._hits.read().filter(F.col("ticker").isin(tickers))
        renamed = changes.filter(kind == "label").select("ticker", "label")
        redefined = companies.join(
            changes.filter(kind.isin("added", "rule")), "ticker", "left_semi"
        )
        rematched = self._match(redefined, in_loads(state["loads"]))
        new = materialize(
            rematched.unionByName(old.drop("label").join(renamed, "ticker"))
        )
        state = self._reported(state | {"revision": revision}, changes, old, new)
        snapshot = companies.withColumn("revision", F.lit(revision))
        self._lists.replace_partitions(snapshot, covering=[revision])
        self._hits.commit(new, covering=tickers, state=state)

    def last_arrival(self) -> datetime:
        """Return the arrival time of the latest ingested row."""
        micros = max(
            (latest for _, latest in self._hits.state()["loads"].values()), default=0
        )
        return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)

    def report(self) -> DataFrame:
        """Return the hits kept, gained and lost by each company changed in the latest update."""
        state = self._hits.state()
        is_current = (F.col("revision") == state["revision"]) & (
            F.col("step") <= state["step"]
        )
        return (
            self._reports.read()
            .filter(is_current)
            .groupBy("ticker", "change_kind")
            .agg(
                total("n_kept").alias("n_kept"),
                (total("n_new") - total("n_kept")).alias("n_gained"),
                (total("n_old") - total("n_kept")).alias("n_lost"),
                F.try_divide(F.sum("old_sum"), F.sum("n_old")).alias("old_tone"),
                F.try_divide(F.sum("new_sum"), F.sum("n_new")).alias("new_tone"),
            )
        )

    def _start(self, loads: Loads) -> None:
        initial_companies = self._corpus.table("entities")
        self._hits.replace(self._match(initial_companies, in_loads(loads)))
        self._lists.replace(initial_companies.withColumn("revision", F.lit(0)))
        self._hits.record_state({"revision": 0, "step": 0, "loads": loads})

    def _list(self, revision: int) -> DataFrame:
        return self._lists.read().filter(F.col("revision") == revision).drop("revision")

    def _match(self, companies: DataFrame, load_filter: Column) -> DataFrame:
        matcher = self._corpus.matcher(self._corpus.dictionary_of(companies))
        hits = matcher.hits(self._corpus.usable_articles.filter(load_filter))
        keyed_hits = hits.withColumn("text_key", F.unhex(F.md5("search_text")))
        return keyed_hits.select(self._hits.schema.names)

    def _reported(
        self, state: dict, changes: DataFrame, old: DataFrame, new: DataFrame
    ) -> dict:
        """Write the next report step and return the state to commit for it to take effect."""
        step = state["step"] + 1
        version_columns = {"revision": F.lit(state["revision"]), "step": F.lit(step)}
        step_report = _compare_hits(changes, old, new).withColumns(version_columns)
        self._reports.replace_partitions(step_report, covering=[step])
        return state | {"step": step}


def _rebuild(
    corpus: Corpus, spec: TableSpec, folder: str, df: DataFrame, days: Days
) -> DataFrame:
    """Overwrite the ``days`` partitions. They count as missing until provenance is rewritten."""
    table = spec.at(corpus.spark, folder)
    target_days = set(map(str, days))
    retained_state = {
        day: entry for day, entry in table.state().items() if day not in target_days
    }
    new_state = {
        day: entry
        for day, entry in corpus.provenance(spec).items()
        if day in target_days
    }
    table.record_state(retained_state)
    df = corpus.with_domain(df, folder).filter(days.holds(F.col("partition_date")))
    table.replace_partitions(df, covering=days)
    table.record_state(retained_state | new_state)
    return table.read()


def _merge_hits(table: Table, hits: DataFrame, state: Loads) -> None:
    merge_key = ["record_day", "scope", "label"]
    increment = materialize(
        hits.groupBy(record_day(), "scope", "label").agg(
            *tone_sums(),
            F.min("tone").alias("min_tone"),
            F.max("tone").alias("max_tone"),
            F.collect_set(F.to_date("loaded_at")).alias("loads"),
        )
    )
    merged = (
        table.read_partitions_of(increment)
        .unionByName(increment)
        .groupBy(merge_key)
        .agg(
            *pooled_sums(),
            F.min("min_tone").alias("min_tone"),
            F.max("max_tone").alias("max_tone"),
            F.array_distinct(F.flatten(F.collect_list("loads"))).alias("loads"),
        )
    )
    table.commit(merged, state=state)


def _compare_hits(changes: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """Return old and new hit counts, their overlap and their tone sums for each changed ticker."""
    all_hits = old.select("ticker", "text_key", F.col("tone").alias("old")).unionByName(
        new.select("ticker", "text_key", F.col("tone").alias("new")),
        allowMissingColumns=True,
    )
    per_text = all_hits.groupBy("ticker", "text_key").agg(
        F.least(F.count("old"), F.count("new")).alias("n_kept"),
        *[F.count(side).alias(f"n_{side}") for side in ("old", "new")],
        *[F.sum(side).alias(f"{side}_sum") for side in ("old", "new")],
    )
    sum_exprs = [F.sum(name).alias(name) for name in per_text.columns[2:]]
    per_ticker = per_text.unionByName(changes, allowMissingColumns=True).groupBy(
        "ticker"
    )
    return per_ticker.agg(F.max("change_kind").alias("change_kind"), *sum_exprs)
