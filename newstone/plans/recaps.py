"""Build recaps for time windows of any length as threads of posts."""

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.literals import array_literal, single_row
from newstone.operators.groups import add_empty_groups
from newstone.operators.posts import build_thread_posts
from newstone.operators.runs import Days, add_hours, in_window
from newstone.session import resolve_output_folder
from newstone.settings import SCOPES, resolve_run_time
from newstone.sources.inputs import DataDir
from newstone.sources.tables import WriteDistribution, TableSpec

RECAP_OUTBOX = TableSpec(
    "recap_outbox",
    "as_of timestamp, window_hours int, scope string, post_no int, post_id string, "
    "reply_to string, skipped boolean, reason string, post_text string, "
    "companies array<struct<rank:int,label:string,n_articles:bigint,avg_tone:double,"
    "previous_tone:double>>, thread string",
    partition_by=("thread",),
    file_format="json",
    layout=WriteDistribution.ONE_FILE_EACH,
)
# Default window end for a trial run, where neither ``as_of`` nor ``output_dir`` is given.
EXAMPLE_AS_OF = datetime(2024, 1, 7, 22, tzinfo=timezone.utc)
_THREAD_KEY = ["window_hours", "scope"]


def recap_thread_publishing(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    as_of: datetime | None = None,
    window_hours: Sequence[int] = (48, 168),
    output_dir: str | None = None,
) -> DataFrame:
    """Write a recap thread of all qualifying companies per scope and window ending at ``as_of``.

    Companies are ranked by hit count and listed with their current and previous period's tone.
    All windows share one pass over the days they overlap. Each thread is keyed by run time, window
    length and scope, and holds one record per post or a skip record; a rerun overwrites the whole
    thread. Returns each listed company with its post, as read back from storage.
    """
    lengths, as_of = sorted(set(window_hours)), resolve_run_time(
        as_of, output_dir, EXAMPLE_AS_OF
    )
    if not lengths or lengths[0] < 1:
        raise ValueError(
            "There must be at least one window, and each must be an hour or more"
        )
    corpus = Corpus(spark, data_dir).within(Days.touched_by(as_of, 2 * lengths[-1]))
    specs = [
        {
            "window_hours": hours,
            "scope": scope,
            "thread": f"{as_of:%Y%m%d_%H%M}_{hours}h_{scope}",
        }
        for hours in lengths
        for scope in SCOPES
    ]
    threads = single_row(spark).select(
        F.lit(as_of).alias("as_of"),
        F.inline(
            array_literal(
                specs, "array<struct<window_hours:int,scope:string,thread:string>>"
            )
        ),
    )
    min_articles = corpus.settings.min_company_articles
    tones = _aggregate_period_tones(corpus.company_hits(), as_of, lengths, min_articles)
    rankings = _rank_thread_companies(
        add_empty_groups(tones, threads, _THREAD_KEY)
    ).join(threads, _THREAD_KEY)

    outbox = RECAP_OUTBOX.at(spark, resolve_output_folder(spark, output_dir))
    outbox.replace_partitions(build_thread_posts(rankings, corpus.settings.wording))
    run_posts = outbox.read().filter(
        F.col("thread").isin([spec["thread"] for spec in specs])
    )
    return run_posts.select(*_THREAD_KEY, F.inline("companies"), "post_no", "post_text")


def _aggregate_period_tones(
    hits: DataFrame, as_of: datetime, lengths: list[int], min_articles: int
) -> DataFrame:
    """Return current and previous period tone per window and scope for labels with enough hits."""
    hours = F.col("window_hours")
    periods_back = F.col("periods_back")
    current, previous = (
        F.when(periods_back == offset, F.col("tone")) for offset in (0, 1)
    )
    return (
        hits.select("record_time", "partition_date", "scope", "label", "tone")
        .withColumn("window_hours", F.explode(array_literal(lengths, "array<int>")))
        .withColumn("periods_back", F.explode(F.lit([0, 1])))
        .withColumn("as_of", add_hours(F.lit(as_of), -periods_back * hours))
        .filter(in_window(hours.cast("long")))
        .groupBy(*_THREAD_KEY, "label")
        .agg(
            F.count(current).alias("n_articles"),
            F.avg(current).alias("avg_tone"),
            F.when(F.count(previous) >= min_articles, F.avg(previous)).alias(
                "previous_tone"
            ),
        )
        .filter(F.col("n_articles") >= max(min_articles, 1))
    )


def _rank_thread_companies(tones: DataFrame) -> DataFrame:
    """Collect each thread's ranked ``companies`` into an array, bounded by the dictionary size."""
    fields = ["label", "n_articles", "avg_tone", "previous_tone"]

    def add_rank(company: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("rank"), *[company[name].alias(name) for name in fields]
        )

    companies = F.collect_list(
        F.when(F.col("n_articles") > 0, F.struct(-F.col("n_articles"), *fields))
    )
    return tones.groupBy(*_THREAD_KEY).agg(
        F.transform(F.sort_array(companies), add_rank).alias("companies")
    )
