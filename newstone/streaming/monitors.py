"""Monitor on-time articles for negative tone, outlet campaigns and pickups by foreign outlets."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newstone.corpus import Corpus
from newstone.operators.ranking import company_tones, has_min_articles
from newstone.operators.runs import HOUR
from newstone.session import materialize
from newstone.settings import DOMESTIC_SCOPE
from newstone.sources.inputs import DataDir
from newstone.sources.tables import TableSpec
from newstone.streaming.arrivals import (
    WATERMARK_DELAY_SECONDS,
    ArrivalClock,
    checkpoint_location,
    for_each_batch,
    replay,
)

ALERT_OPEN_THRESHOLD = -3
ALERT_CLEAR_THRESHOLD = -1
PICKUP_WINDOW_SECONDS = 6 * HOUR

# Open alerts share one partition. A cleared alert moves to the partition for the month it cleared.
OPEN = "open"
ALERTS = TableSpec(
    "alerts",
    "label string, opened_hour timestamp, cleared_hour timestamp, n_hours bigint, "
    "worst_tone double, cleared_in string",
    partition_by=("cleared_in",),
)
PICKUPS = TableSpec(
    "foreign_pickups",
    "title string, home_time timestamp, n_outlets bigint, first_pickup timestamp, "
    "first_outlet string, batch bigint",
    partition_by=("batch",),
)
CAMPAIGNS = TableSpec(
    "outlet_campaigns",
    "outlet string, label string, first_time timestamp, last_time timestamp, n_articles bigint, "
    "avg_tone double",
)


def start_alerts(
    news: DataFrame,
    corpus: Corpus,
    folder: str,
    *,
    disorder_seconds: int = WATERMARK_DELAY_SECONDS,
) -> StreamingQuery:
    """Open an alert when a company's hourly tone drops to the threshold, and clear it on recovery.

    Hourly windows are aggregated in parallel and emitted once finalized; those with a single hit
    are ignored. The open alerts in the table are the only state needed to evaluate new windows.
    """
    clock = ArrivalClock.punctual(news, corpus, disorder_seconds)
    hits_df = clock.closing_on(
        corpus.matcher(corpus.companies).hits(clock.articles), "record_time"
    )
    hourly_df = (
        company_tones(hits_df, [F.window("record_time", "1 hour")])
        .filter(has_min_articles())
        .select(
            "label",
            F.col("window.start").alias("first_hour"),
            F.lit(1).alias("n_hours"),
            F.col("avg_tone").alias("worst_tone"),
        )
    )

    def upsert_alerts(batch_df: DataFrame, batch_id: int) -> None:
        finalized_df = materialize(batch_df)
        table = ALERTS.at(batch_df.sparkSession, folder)
        if table.has_applied(str(batch_id)) or finalized_df.isEmpty():
            return
        existing_df = table.read()
        is_open = F.col("cleared_in") == OPEN
        open_df = existing_df.filter(is_open).withColumnRenamed(
            "opened_hour", "first_hour"
        )
        cleared_in = F.coalesce(F.date_format("cleared_hour", "yyyy-MM"), F.lit(OPEN))
        alerts_df = alerts(finalized_df.union(open_df.select(finalized_df.columns)))
        updates_df = materialize(alerts_df.withColumn("cleared_in", cleared_in))
        cleared_df = table.read_partitions_of(updates_df).filter(~is_open)
        table.commit(
            cleared_df.unionByName(updates_df), [str(batch_id)], covering=[OPEN]
        )

    return for_each_batch(hourly_df, folder, ALERTS.name, upsert_alerts)


def start_pickups(
    news: DataFrame,
    corpus: Corpus,
    folder: str,
    *,
    disorder_seconds: int = WATERMARK_DELAY_SECONDS,
) -> StreamingQuery:
    """Report for each domestic company story whether foreign outlets ran its title within 6 hours.

    The state store holds distinct title occurrences per story hour. The key also includes outlet
    and time to avoid skew from common titles. Occurrences are matched and evicted once the pickup
    window has closed.
    """
    clock = ArrivalClock.punctual(news, corpus, disorder_seconds)
    hits_df = corpus.matcher(corpus.companies).hits(
        clock.articles.dropna(subset="title")
    )
    window_end = F.timestamp_add("SECOND", F.lit(PICKUP_WINDOW_SECONDS), "hour_end")
    occurrences_df = clock.closing_on(
        explode_story_hours(hits_df).withColumn("closes", window_end), "closes"
    )

    def write_pickups(batch_df: DataFrame, batch_id: int) -> None:
        pickups_df = find_foreign_pickups(batch_df).withColumn("batch", F.lit(batch_id))
        PICKUPS.at(batch_df.sparkSession, folder).replace_partitions(pickups_df)

    finalized_df = occurrences_df.groupBy(occurrences_df.columns).count()
    return for_each_batch(finalized_df, folder, PICKUPS.name, write_pickups)


def start_campaigns(
    news: DataFrame,
    corpus: Corpus,
    folder: str,
    *,
    max_gap_hours: int = 3,
    disorder_seconds: int = WATERMARK_DELAY_SECONDS,
) -> StreamingQuery:
    """Sessionize articles by outlet and company, and write closed sessions of two or more hits."""
    clock = ArrivalClock.punctual(news, corpus, disorder_seconds)
    hits_df = clock.closing_on(
        corpus.matcher(corpus.companies).hits(clock.articles), "record_time"
    )
    # Record times are whole seconds, so the extra millisecond makes the maximum gap inclusive.
    session = F.session_window("record_time", f"{max_gap_hours} hours 1 millisecond")
    campaigns_df = hits_df.groupBy("outlet", "label", session).agg(
        F.min("record_time").alias("first_time"),
        F.max("record_time").alias("last_time"),
        F.count("*").alias("n_articles"),
        F.avg("tone").alias("avg_tone"),
    )
    return (
        campaigns_df.filter(F.col("n_articles") > 1)
        .drop("session_window")
        .writeStream.start(
            CAMPAIGNS.at(corpus.spark, folder).path.claim(),
            format="parquet",
            checkpointLocation=checkpoint_location(folder, CAMPAIGNS.name),
        )
    )


def bad_news_alert_stream(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    delivery_hours: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the news through the alert job, and return all open and cleared alerts."""
    corpus = Corpus(spark, data_dir)
    return replay(start_alerts, corpus, ALERTS, output_dir, delivery_hours).drop(
        "cleared_in"
    )


def foreign_pickup_stream(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    delivery_hours: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the news through the pickup job, and return every domestic company story."""
    corpus = Corpus(spark, data_dir)
    return replay(start_pickups, corpus, PICKUPS, output_dir, delivery_hours).drop(
        "batch"
    )


def outlet_campaign_stream(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    delivery_hours: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Replay the news through the campaign job, and return every session of two or more hits."""
    return replay(
        start_campaigns, Corpus(spark, data_dir), CAMPAIGNS, output_dir, delivery_hours
    )


def alerts(
    intervals_df: DataFrame,
    open_threshold: float = ALERT_OPEN_THRESHOLD,
    clear_threshold: float = ALERT_CLEAR_THRESHOLD,
) -> DataFrame:
    """Compute each company's alerts from time intervals and their ``worst_tone``.

    Each interval has ``label``, ``first_hour`` and ``n_hours``, and represents a single hour or an
    open alert. A company's history is split into segments after each hour with a tone above
    ``clear_threshold``. An alert opens at a segment's first interval at or below ``open_threshold``.
    """
    tone = F.col("worst_tone")
    hour = F.col("first_hour")
    company_window = Window.partitionBy("label").orderBy(hour)
    is_recovered = tone > clear_threshold
    segment_id = F.count_if(is_recovered).over(company_window) - is_recovered.cast(
        "int"
    )
    opened_hour = F.min(F.when(tone <= open_threshold, hour)).over(
        Window.partitionBy("label", "spell")
    )
    return (
        intervals_df.withColumn("spell", segment_id)
        .withColumn("opened_hour", opened_hour)
        .filter(hour >= F.col("opened_hour"))
        .groupBy("label", "opened_hour")
        .agg(
            F.max(F.when(is_recovered, hour)).alias("cleared_hour"),
            F.sum(F.when(~is_recovered, F.col("n_hours"))).alias("n_hours"),
            F.min(tone).alias("worst_tone"),
        )
    )


def explode_story_hours(
    articles_df: DataFrame, window_seconds: int = PICKUP_WINDOW_SECONDS
) -> DataFrame:
    """Explode articles into hourly buckets, keyed by ``hour_end``, for pickup matching.

    A domestic article is assigned to its own hour, with a null outlet. A foreign article is
    assigned to every hour that could contain a domestic story it picks up.
    """
    is_domestic = F.col("scope") == DOMESTIC_SCOPE
    epoch_seconds = F.unix_seconds("record_time")
    range_start = F.when(is_domestic, epoch_seconds).otherwise(
        epoch_seconds - window_seconds
    )
    hour_buckets = F.sequence(
        F.floor(range_start / HOUR), F.floor(epoch_seconds / HOUR)
    )
    return articles_df.withColumn("hour", F.explode(hour_buckets)).select(
        "title",
        F.timestamp_seconds((F.col("hour") + 1) * HOUR).alias("hour_end"),
        F.when(~is_domestic, F.col("outlet")).alias("outlet"),
        epoch_seconds.alias("second"),
    )


def find_foreign_pickups(
    occurrences_df: DataFrame, window_seconds: int = PICKUP_WINDOW_SECONDS
) -> DataFrame:
    """Return each domestic story's foreign outlet count and first pickup within the time window.

    ``occurrences_df`` holds the distinct rows of ``explode_story_hours``. Joining stories to
    pickups would be quadratic for common titles, so this uses a sweep line instead. Each foreign
    article emits +1 and -1 events around the range of story times for which it is its outlet's
    first pickup. A running sum per title and hour then gives the number of outlets.
    """
    story_keys = ["title", "hour_end"]
    second = F.col("second")
    outlet = F.col("outlet")

    def make_event(event_time: Column, delta: int, event_outlet: Column) -> Column:
        return F.struct(
            event_time.alias("second"),
            F.lit(delta).alias("change"),
            event_outlet.alias("outlet"),
        )

    null_outlet = F.lit(None).cast("string")
    range_start = F.greatest(second - window_seconds, F.col("previous") + 1)
    events = F.when(
        outlet.isNull(), F.array(make_event(second, 0, null_outlet))
    ).otherwise(
        F.array(
            make_event(range_start, 1, null_outlet),
            make_event(second, 0, outlet),
            make_event(second + 1, -1, null_outlet),
        )
    )
    asc_window = Window.partitionBy(*story_keys).orderBy(second)
    desc_window = Window.partitionBy(*story_keys).orderBy(second.desc())
    next_pickup = F.min(F.when(outlet.isNotNull(), F.struct(second, outlet))).over(
        desc_window
    )
    first_pickup = F.when(F.col("n_outlets") > 0, F.col("following"))
    return (
        occurrences_df.withColumn(
            "previous",
            F.lag(second).over(Window.partitionBy(*story_keys, outlet).orderBy(second)),
        )
        .select(*story_keys, outlet.isNull().alias("is_story"), F.inline(events))
        .groupBy(*story_keys, second)
        .agg(
            F.sum("change").alias("change"),
            F.min(outlet).alias("outlet"),
            F.bool_or("is_story").alias("is_story"),
        )
        .withColumns(
            {"n_outlets": F.sum("change").over(asc_window), "following": next_pickup}
        )
        .filter(F.col("is_story"))
        .select(
            "title",
            F.timestamp_seconds(second).alias("home_time"),
            "n_outlets",
            F.timestamp_seconds(first_pickup["second"]).alias("first_pickup"),
            first_pickup["outlet"].alias("first_outlet"),
        )
    )
