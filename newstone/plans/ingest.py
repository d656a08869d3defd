"""Ingest raw feed lines into article tables, either append-only or upserted by record id."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions import records
from newstone.operators.groups import split_by_keys
from newstone.session import run_concurrently, materialize, resolve_output_folder
from newstone.sources import feed
from newstone.sources.inputs import RECORD_COLUMNS, RECORD_FIELDS, SCHEMAS, DataDir
from newstone.sources.loads import in_load_increment, find_updated_loads
from newstone.sources.tables import Table, TableSpec

FEED_ARTICLES = TableSpec(
    "feed_articles",
    f"line_id bigint, {SCHEMAS['news']}",
    partition_by=("partition_date",),
)
REJECTED_LINE_COLUMNS = f"{SCHEMAS['feed_lines']}, status string, load_day date"
FEED_QUARANTINE = TableSpec(
    "feed_quarantine", REJECTED_LINE_COLUMNS, partition_by=("load_day",)
)

# ``line_id`` is null when the latest version is a news row; ``n_news_rows`` counts news rows per id.
CURRENT_RECORDS = TableSpec(
    "current_records",
    f"{RECORD_COLUMNS}, loaded_at timestamp, line_id bigint, n_news_rows bigint, record_day date",
    partition_by=("record_day",),
)
MERGED_LINES = TableSpec(
    "merged_lines",
    "line_id bigint, gkgrecordid string, record_day date",
    partition_by=("record_day",),
)
UNMERGED_LINES = TableSpec(
    "unmerged_lines", REJECTED_LINE_COLUMNS, partition_by=("load_day",)
)
UNMERGED_NEWS = TableSpec("unmerged_news", SCHEMAS["news"])


def feed_ingest(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Parse raw lines into a date-partitioned table and quarantine invalid ones with a reason.

    Each line is written to exactly one of the two tables. Lines already stored are skipped, so a
    load can be retried or resumed. Returns the status of every stored line.
    """
    folder = resolve_output_folder(spark, output_dir)
    articles = FEED_ARTICLES.at(spark, folder)
    quarantine = FEED_QUARANTINE.at(spark, folder)
    lines = feed.parse_lines(Corpus(spark, data_dir).table("feed_lines"))
    is_valid = F.col("status") == feed.LOADED
    run_concurrently(
        spark,
        lambda: articles.append_new(lines.filter(is_valid), ["line_id"]),
        lambda: quarantine.append_new(lines.filter(~is_valid), ["line_id"]),
    )
    loaded = articles.read().select(
        "line_id",
        F.lit(feed.LOADED).alias("status"),
        "gkgrecordid",
        "sourcecommonname",
        "documentidentifier",
        "partition_date",
        records.tone("v2tone").alias("tone"),
    )
    rejected = quarantine.read().select("line_id", "status")
    return loaded.unionByName(rejected, allowMissingColumns=True)


def news_upsert(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected feed records into a table that keeps each id's latest version.

    The first run does an initial load of the news table; later runs also merge newly arrived news
    rows. Returns each id with its version count and outcome: ``inserted`` or ``updated`` by the
    feed, or ``kept`` if the news row is still the latest version.
    """
    corpus = Corpus(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    target = CURRENT_RECORDS.at(spark, folder)
    merge_news(corpus.table("news"), folder)
    merge_lines(corpus.table("feed_lines"), folder)

    lines_per_id = MERGED_LINES.at(spark, folder).read().groupBy("gkgrecordid").count()
    outcome = (
        F.when(F.col("n_news_rows") == 0, "inserted")
        .when(F.col("line_id").isNotNull(), "updated")
        .otherwise("kept")
    )
    return (
        target.read()
        .join(lines_per_id, "gkgrecordid", "left")
        .select(
            "gkgrecordid",
            "v2tone",
            "loaded_at",
            (F.col("n_news_rows") + F.coalesce("count", F.lit(0))).alias("n_versions"),
            outcome.alias("outcome"),
        )
    )


def merge_news(news: DataFrame, folder: str) -> None:
    """Merge unprocessed news rows into the current records, quarantining those with no record time.

    The job fails if new rows appear before their load's high-water mark.
    """
    spark = news.sparkSession
    target = CURRENT_RECORDS.at(spark, folder)
    quarantine = UNMERGED_NEWS.at(spark, folder)
    state = target.state()
    processed_loads = state.get("loads", {})
    updated_loads = find_updated_loads(news, processed_loads)
    versions = news.filter(
        in_load_increment(processed_loads, updated_loads)
    ).withColumns(
        {
            "line_id": F.lit(None).cast("bigint"),
            "n_news_rows": F.lit(1).cast("bigint"),
            "record_day": F.to_date(records.record_time("gkgrecordid")),
        }
    )
    has_date = F.col("record_day").isNotNull()
    if not state:
        run_concurrently(
            spark,
            lambda: quarantine.replace(versions.filter(~has_date)),
            lambda: target.replace(deduplicate_versions(versions.filter(has_date))),
        )
        target.record_state({"loads": updated_loads})
    elif updated_loads:
        quarantine.append_new(versions.filter(~has_date), ["loaded_at"])
        _merge_versions(
            target,
            versions.filter(has_date),
            {"loads": processed_loads | updated_loads},
        )


def deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each id. Only duplicate ids are sorted or aggregated."""
    duplicate_ids = versions.groupBy("gkgrecordid").count().filter(F.col("count") > 1)
    duplicates, unique = split_by_keys(
        versions, materialize(duplicate_ids), "gkgrecordid"
    )
    latest = _aggregate_latest_versions(duplicates)
    return unique.select(latest.columns).union(latest)


def upsert_records(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``existing``. Unaffected records are not sorted or aggregated."""
    matched, unmatched = split_by_keys(existing, changes, "gkgrecordid")
    return unmatched.unionByName(
        _aggregate_latest_versions(matched.unionByName(changes))
    )


def merge_lines(lines: DataFrame, folder: str) -> None:
    """Merge one batch into the current records, rewriting only partitions with inserts or updates.

    The merge is idempotent and does not depend on how lines are batched or ordered.
    """
    spark = lines.sparkSession
    parsed = feed.parse_lines(lines)
    versions = parsed.filter(feed.is_record()).withColumns(
        {"n_news_rows": F.lit(0), "record_day": F.col("partition_date")}
    )
    rejected = parsed.filter(~feed.is_record())
    run_concurrently(
        spark,
        lambda: _merge_versions(CURRENT_RECORDS.at(spark, folder), versions),
        lambda: MERGED_LINES.at(spark, folder).append_new(versions, ["line_id"]),
        lambda: UNMERGED_LINES.at(spark, folder).append_new(rejected, ["line_id"]),
    )


def _merge_versions(
    target: Table, versions: DataFrame, state: dict | None = None
) -> None:
    """Rewrite the partitions that have a new id, a newer version or a news row to count."""
    target.recover()
    incoming = materialize(_aggregate_latest_versions(versions))
    existing = target.read_partitions_of(incoming).select(
        "gkgrecordid", _version_sort_key().alias("held")
    )
    is_newer = F.col("held").isNull() | (_version_sort_key() > F.col("held"))
    changes = incoming.join(existing, "gkgrecordid", "left").filter(
        is_newer | (F.col("n_news_rows") > 0)
    )
    changes = materialize(changes.drop("held"))
    target.commit(
        upsert_records(target.read_partitions_of(changes), changes), state=state
    )


def _version_sort_key() -> Column:
    """Order versions by arrival time, then line id. On a tie, feed lines supersede news rows."""
    return F.struct("loaded_at", "line_id")


def _aggregate_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per id. Partial aggregation reduces skewed ids before the shuffle."""
    other_fields = [
        field for field in RECORD_FIELDS if field not in ("gkgrecordid", "v2tone")
    ]
    return (
        versions.groupBy("record_day", "gkgrecordid")
        .agg(
            F.max(F.struct("loaded_at", "line_id", "v2tone", *other_fields)).alias(
                "latest"
            ),
            F.sum("n_news_rows").alias("n_news_rows"),
        )
        .select("record_day", "gkgrecordid", "latest.*", "n_news_rows")
    )
