"""Propagate new and corrected feed records to the hits, gauges and rankings.

News rows and feed lines are each matched once and appended to separate logs. Current hits and run
results are derived from the logs alone, so recomputing them after an interruption is idempotent.
"""

import math
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.numbers import mean_tone
from newstone.functions.records import record_day
from newstone.operators.gauge import gauges
from newstone.operators.groups import split_by_keys
from newstone.operators.matching import hit_values
from newstone.operators.ranking import top_companies
from newstone.operators.runs import GAUGE_JOB, Runs
from newstone.plans.ingest import REJECTED_LINE_COLUMNS
from newstone.plans.outbox import RUN_KEY, aggregate_run_tones
from newstone.session import run_concurrently, materialize, resolve_output_folder
from newstone.sources import feed
from newstone.sources.inputs import DataDir
from newstone.sources.loads import in_load_increment, find_updated_loads
from newstone.sources.tables import Table, TableSpec

_RECORD_SCHEMA = (
    "gkgrecordid string, loaded_at timestamp, record_time timestamp, partition_date date, "
    "scope string, tone double, record_day date"
)
_HIT_SCHEMA = f"{_RECORD_SCHEMA}, dictionary string, label string"
_RESULT_SCHEMA = (
    "as_of timestamp, job_type string, item string, rank int, articles bigint, tone double, "
    "run_day date, step int"
)
NEWS_HITS = TableSpec("news_hits", _HIT_SCHEMA, ("record_day",))
CURRENT_HITS = TableSpec("current_hits", _HIT_SCHEMA, ("record_day",))
# ``step`` numbers the job's executions and identifies lines not yet reflected in the results.
MATCHED_LINES = TableSpec(
    "matched_lines",
    f"{_RECORD_SCHEMA}, line_id bigint, step int, hits array<struct<dictionary:string,label:string>>",
    ("record_day",),
)
REJECTED_LINES = TableSpec("rejected_corrections", REJECTED_LINE_COLUMNS, ("load_day",))
# Each step writes a new version of the runs it recomputes and retains earlier versions. A marker
# row with a null item records the version, since a run may end up with no items.
ORIGINAL_RESULTS = TableSpec("original_results", _RESULT_SCHEMA, ("run_day", "step"))
CORRECTED_RESULTS = TableSpec("corrected_results", _RESULT_SCHEMA, ("run_day", "step"))
# Written before the current hits are overwritten, because the diff cannot be computed afterwards.
CHANGED_RUNS = TableSpec(
    "changed_runs", "as_of timestamp, job_type string, step int", ("step",)
)
_ITEM_KEY = [*RUN_KEY, "item"]
_MEASURES = ("rank", "articles", "tone")
# The only hit columns that affect a run's results.
_HIT_COMPARISON_COLUMNS = [
    "record_time",
    "partition_date",
    "scope",
    "dictionary",
    "label",
    "tone",
]


def correction_propagation(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert feed lines over news rows by record id and return each result before and after.

    The latest line per id applies unless a news row with that id was loaded later. Each call is an
    incremental step that matches only new rows and lines and recomputes only the runs whose hits
    changed. ``get_results_at_step`` reads the results as of any step. An item is a gauge's scope or
    a ranked company; its old or new values are null if it is absent from that side.
    """
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    news_hits, lines, current_hits, original, corrected = (
        spec.at(spark, folder)
        for spec in (
            NEWS_HITS,
            MATCHED_LINES,
            CURRENT_HITS,
            ORIGINAL_RESULTS,
            CORRECTED_RESULTS,
        )
    )
    state = corrected.state() or {"loads": {}, "step": 0, "days": []}
    updated_loads = find_updated_loads(corpus.table("news"), state["loads"])
    step = state["step"] + 1
    is_new = in_load_increment(state["loads"], updated_loads)
    new_articles = corpus.articles.filter(is_new).select("*", record_day())
    new_hits = corpus.matcher(corpus.both_dictionaries).hits(
        new_articles.filter(corpus.is_usable())
    )
    news_days, runs, new_hits, _ = run_concurrently(
        spark,
        lambda: _collect_days(new_articles, F.col("record_day")),
        corpus.runs,
        partial(_persist_hits, news_hits, new_hits),
        lambda: _log_new_lines(corpus, folder, step),
    )

    changed_runs = CHANGED_RUNS.at(spark, folder)
    is_current_step = F.col("step") == step
    if affected_days := news_days | _collect_days(
        lines.read().filter(is_current_step), F.col("record_day")
    ):
        hits = _apply_corrections(
            corpus,
            _read_days(news_hits, affected_days),
            _read_days(lines, affected_days),
        )
        affected_runs = _find_affected_runs(
            _diff_hits(_read_days(current_hits, affected_days), hits), runs
        )
        changed_runs.append_new(
            materialize(affected_runs.withColumn("step", F.lit(step))), RUN_KEY
        )
        current_hits.replace_partitions(hits, covering=affected_days)

    is_processed_day = F.to_date("as_of").cast("string").isin(state["days"])
    new_runs = runs.grid(spark).filter(~is_processed_day).select(RUN_KEY)
    recompute = partial(_recompute, corpus, runs, step)
    stale_runs = changed_runs.read().filter(is_current_step).select(RUN_KEY)
    run_concurrently(
        spark,
        lambda: recompute(
            news_hits, original, new_runs.union(_find_affected_runs(new_hits, runs))
        ),
        lambda: recompute(current_hits, corrected, new_runs.union(stale_runs)),
    )
    days = list(map(str, corpus.days))
    corrected.record_state(
        {"loads": state["loads"] | updated_loads, "step": step, "days": days}
    )

    old = get_results_at_step(original, step).alias("old")
    new = get_results_at_step(corrected, step).alias("new")
    return old.join(new, _ITEM_KEY, "full").select(
        *_ITEM_KEY,
        *[
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in _MEASURES
            for side in ("old", "new")
        ],
    )


def get_results_at_step(results: Table, step: int) -> DataFrame:
    """Return the items in the latest version of each run as of ``step`` (1-based)."""
    is_latest = F.col("step") == F.max("step").over(Window.partitionBy(*RUN_KEY))
    versions = (
        results.read().filter(F.col("step") <= step).withColumn("is_latest", is_latest)
    )
    return versions.filter(F.col("is_latest") & F.col("item").isNotNull()).drop(
        "is_latest"
    )


def _persist_hits(log: Table, hits: DataFrame) -> DataFrame:
    hits = materialize(hits.select(log.schema.names))
    log.append_new(hits, ["gkgrecordid", "loaded_at"])
    return hits


def _log_new_lines(corpus: Corpus, folder: str, step: int) -> None:
    """Match and log new feed lines, and quarantine those that do not parse as a record."""
    log = MATCHED_LINES.at(corpus.spark, folder)
    parsed = feed.parse_lines(corpus.table("feed_lines"))
    REJECTED_LINES.at(corpus.spark, folder).append_new(
        parsed.filter(~feed.is_record()), ["line_id"]
    )
    new_lines = parsed.filter(feed.is_record()).join(log.read(), "line_id", "left_anti")
    matched = corpus.matcher(corpus.both_dictionaries).annotate(
        corpus.normalise(new_lines)
    )
    hits = F.arrays_zip(
        *[hit_values(name).alias(name) for name in ("dictionary", "label")]
    )
    log_entries = matched.select(
        "*",
        record_day(),
        F.lit(step).alias("step"),
        F.when(corpus.is_usable(), hits).alias("hits"),
    )
    log.append_new(
        materialize(log_entries.select(log.schema.names).distinct()), ["line_id"]
    )


def _apply_corrections(
    corpus: Corpus, news_hits: DataFrame, lines: DataFrame
) -> DataFrame:
    """Replace each record's hits with those of its latest feed line, unless a news row is newer."""
    value_cols = [
        name
        for name in lines.columns
        if name not in ("gkgrecordid", "loaded_at", "line_id")
    ]
    latest_line = F.max(F.struct("loaded_at", "line_id", *value_cols)).alias("line")
    latest_lines = materialize(lines.groupBy("gkgrecordid").agg(latest_line))
    # Record ids start with a timestamp, so an id range filter lets Parquet skip other days' data.
    in_id_range = F.col("gkgrecordid").between(
        *latest_lines.agg(F.min("gkgrecordid"), F.max("gkgrecordid")).first()
    )
    matching_news, _ = split_by_keys(
        corpus.table("news").filter(in_id_range), latest_lines, "gkgrecordid"
    )
    latest_news_loads = matching_news.groupBy("gkgrecordid").agg(
        F.max("loaded_at").alias("held")
    )
    corrections = materialize(
        latest_lines.join(latest_news_loads, "gkgrecordid", "left")
        .filter(F.col("held").isNull() | (F.col("held") <= F.col("line.loaded_at")))
        .select("gkgrecordid", "line.*")
    )
    _, unchanged_hits = split_by_keys(news_hits, corrections, "gkgrecordid")
    return unchanged_hits.union(
        corrections.select("*", F.inline("hits")).select(unchanged_hits.columns)
    )


def _diff_hits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the hits whose counts differ between the inputs, grouped by the comparison columns."""
    deltas = before.select(*_HIT_COMPARISON_COLUMNS, F.lit(-1).alias("sign")).union(
        after.select(*_HIT_COMPARISON_COLUMNS, F.lit(1))
    )
    return (
        deltas.groupBy(_HIT_COMPARISON_COLUMNS)
        .agg(F.sum("sign").alias("net"))
        .filter(F.col("net") != 0)
    )


def _find_affected_runs(hits: DataFrame, runs: Runs) -> DataFrame:
    return aggregate_run_tones(hits, runs).select(RUN_KEY).distinct()


def _recompute(
    corpus: Corpus, runs: Runs, step: int, hits: Table, results: Table, due: DataFrame
) -> None:
    """Write a new version of the gauges and rankings for the runs in ``due``."""
    due = materialize(due.distinct())
    settings = corpus.settings
    days = _collect_days(due, F.to_date("as_of"))
    if not days:
        return
    lags = [timedelta(days=lag) for lag in range(math.ceil(runs.hours / 24) + 1)]
    window_hits = _read_days(hits, {day - lag for day in days for lag in lags})
    tones = materialize(
        aggregate_run_tones(window_hits, runs).join(due, RUN_KEY, "left_semi")
    )
    is_gauge = F.col("job_type") == GAUGE_JOB
    due_gauges = runs.gauges().grid(corpus.spark).join(due, RUN_KEY, "left_semi")
    gauge_results = gauges(
        tones.filter(is_gauge), due_gauges, min_articles=settings.min_keyword_articles
    )
    rankings = top_companies(
        tones.filter(~is_gauge).withColumn("avg_tone", mean_tone()),
        settings.ranking_length,
        settings.min_company_articles,
        settings.min_ranked_companies,
    )
    results.replace_partitions(
        rankings.select(*RUN_KEY, "label", "rank", "n_articles", "avg_tone")
        .union(
            gauge_results.select(
                "as_of", F.lit(GAUGE_JOB), "scope", F.lit(None), "n_articles", "gauge"
            )
        )
        .toDF(*_ITEM_KEY, *_MEASURES)
        .unionByName(due, allowMissingColumns=True)
        .withColumns({"run_day": F.to_date("as_of"), "step": F.lit(step)})
    )


def _collect_days(df: DataFrame, day: Column) -> set[date]:
    return {value for (value,) in df.select(day).dropna().distinct().collect()}


def _read_days(table: Table, days: set[date]) -> DataFrame:
    return table.read().filter(
        F.col("record_day").cast("string").isin(sorted(map(str, days)))
    )
