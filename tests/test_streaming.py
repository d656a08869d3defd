"""Tests that streaming jobs publish on time regardless of restarts and micro-batch boundaries."""

from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.operators.runs import Days
from newstone.plans.outbox import scheduled_posts
from newstone.streaming import live_tables, monitors, publishing
from newstone.streaming.arrivals import (
    checkpoint_location,
    read_input_stream,
    report_dropped_rows,
)
from tests.support import (
    article,
    at,
    make_feed_line,
    rows,
    write_table,
)

# Maps each replay query to its streaming job and output table.
JOBS = {
    publishing.gauge_stream: (publishing.start_gauges, publishing.LIVE_GAUGES),
    publishing.ranking_stream: (publishing.start_rankings, publishing.LIVE_RANKINGS),
    monitors.bad_news_alert_stream: (monitors.start_alerts, monitors.ALERTS),
    monitors.foreign_pickup_stream: (monitors.start_pickups, monitors.PICKUPS),
    monitors.outlet_campaign_stream: (monitors.start_campaigns, monitors.CAMPAIGNS),
    live_tables.feed_hit_stream: (live_tables.start_feed_hits, live_tables.FEED_HITS),
    live_tables.company_board_stream: (live_tables.start_board, live_tables.BOARD),
    live_tables.live_dictionary_stream: (
        live_tables.start_daily_tone,
        live_tables.LIVE_DAILY_TONE,
    ),
}


class StreamJobHarness:
    """Test harness that restarts a streaming job from its checkpoint for each input batch."""

    def __init__(self, job, spec, corpus: Corpus, output_dir: str):
        self.job = job
        self.spec = spec
        self.corpus = corpus
        self.folder = output_dir
        self.table = "feed_lines" if spec is live_tables.FEED_HITS else "news"
        self.inbox = Path(output_dir, "inbox")
        self.inbox.mkdir(parents=True)
        self.progress = None

    def start(self):
        stream_df = read_input_stream(self.corpus.spark, str(self.inbox), self.table)
        return self.job(stream_df, self.corpus, self.folder)

    def land(self, *records) -> None:
        staging_path = self.inbox / ".landing"
        write_table(staging_path, self.table, list(records))
        staging_path.rename(self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet")

    def deliver(self, *records):
        if records:
            self.land(*records)
        query = self.start()
        try:
            query.processAllAvailable()
            self.progress = query.lastProgress
        finally:
            query.stop()
        return self.spec.at(self.corpus.spark, self.folder).read()

    def forget_last_commit(self) -> None:
        """Delete the last commit to simulate a crash after writing output and force a batch replay."""
        commits_dir = Path(checkpoint_location(self.folder, self.spec.name), "commits")
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def heartbeat(time: str) -> dict:
    return {"loaded_at": at(time)}


def test_gauge_is_published_after_watermark_passes_and_never_updated(
    spark, inputs, output_dir
):
    job = partial(
        publishing.start_gauges, days=Days(date(2024, 1, 2), date(2024, 1, 3))
    )
    harness = StreamJobHarness(
        job, publishing.LIVE_GAUGES, Corpus(spark, inputs()), output_dir
    )

    def deliver_and_get_counts(*records):
        published_df = harness.deliver(*records).filter(F.col("scope") == "TR")
        return [
            n_articles for _, n_articles in rows(published_df, "as_of", "n_articles")
        ]

    make_early_article = partial(article, time="2024-01-02 06:00")
    article_at_cutoff = make_early_article(loaded_at=at("2024-01-02 07:00"))
    assert deliver_and_get_counts(article_at_cutoff) == []
    assert deliver_and_get_counts(
        article_at_cutoff, make_early_article(loaded_at=at("2024-01-02 07:01"))
    ) == [2]
    assert deliver_and_get_counts(
        article("Nobody", time="2024-01-03 08:30", v2themes="SPORT")
    ) == [2, 3, 0]
    assert harness.progress.stateOperators[0].numRowsTotal == 0


def test_alert_is_stored_while_open_and_updated_when_cleared(spark, inputs, output_dir):
    harness = StreamJobHarness(
        monitors.start_alerts, monitors.ALERTS, Corpus(spark, inputs()), output_dir
    )

    def make_hourly_news(hour: int, tone: float, n_hits: int = 2) -> list[dict]:
        return [article(tone=tone, time=f"2024-01-02 {hour:02}:10")] * n_hits

    after_grace_period = "2024-01-02 10:31"
    opened_df = harness.deliver(
        *make_hourly_news(8, -2.5),
        *make_hourly_news(9, -3),
        *make_hourly_news(10, -9),
        heartbeat(after_grace_period),
    )
    assert rows(opened_df) == [("Alpar", at("2024-01-02 09:00"), None, 1, -3, "open")]
    cleared_df = harness.deliver(
        *make_hourly_news(11, 9, 1),
        *make_hourly_news(12, -1),
        *make_hourly_news(13, -0.5),
        heartbeat("2024-01-03"),
    )
    assert rows(cleared_df) == [
        ("Alpar", at("2024-01-02 09:00"), at("2024-01-02 13:00"), 3, -9, "2024-01")
    ]


def test_board_recovers_from_crash_during_write(
    spark, inputs, output_dir, stop_while_publishing
):
    harness = StreamJobHarness(
        live_tables.start_board, live_tables.BOARD, Corpus(spark, inputs()), output_dir
    )
    harness.deliver(
        article(tone=1, time="2024-01-01 08:59:59"),
        article(tone=2, time="2024-01-01 09:00"),
    )
    with stop_while_publishing, pytest.raises(StreamingQueryException):
        harness.deliver(article(tone=6))
    board_df = harness.deliver().drop("sums")
    assert rows(board_df) == [("TR", "Alpar", 3, 3, at("2024-01-02 09:00"), 2, 4)]


def test_dictionary_edits_apply_without_restart(spark, inputs, output_dir):
    input_dir = inputs()
    corpus = Corpus(spark, input_dir)
    harness = StreamJobHarness(
        live_tables.start_daily_tone, live_tables.LIVE_DAILY_TONE, corpus, output_dir
    )
    harness.land(article(tone=1))
    query = harness.start()
    try:
        query.processAllAvailable()
        edit = (1, at("2024-01-02 11:05"), "put", "ALPX", "Alpar Grubu", "alpar", False)
        write_table(Path(input_dir, "entity_edits.parquet"), "entity_edits", [edit])
        harness.land(
            article(tone=2, time="2024-01-02 10:59:59"),
            article(tone=4, time="2024-01-02 11:00"),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    totals_df = live_tables.LIVE_DAILY_TONE.at(spark, output_dir).read()
    assert rows(totals_df, "label", "tone_sum") == [("Alpar", 3), ("Alpar Grubu", 4)]


def test_drops_duplicates_even_when_first_record_is_invalid(spark, inputs, output_dir):
    corpus = Corpus(spark, inputs())
    harness = StreamJobHarness(
        live_tables.start_feed_hits, live_tables.FEED_HITS, corpus, output_dir
    )
    invalid_article = article(tone="n/a")
    harness.deliver(
        make_feed_line(1, invalid_article),
        (2, invalid_article["loaded_at"], "cut line"),
    )
    late_overrides = {"v2tone": "1", "loaded_at": at("2025-01-01")}
    hits_df = harness.deliver(
        make_feed_line(3, invalid_article | late_overrides),
        make_feed_line(4, article() | late_overrides),
    )
    assert rows(hits_df, "line_id") == [(4,)]
    quarantine_df = live_tables.STREAM_QUARANTINE.at(spark, output_dir).read()
    assert rows(quarantine_df, "status") == [("field_count",)]


@pytest.mark.parametrize(("disorder_seconds", "n_counted"), [(1, 1), (4 * 3600, 2)])
def test_backlog_is_read_per_file_and_late_rows_are_counted_or_reported(
    spark, inputs, output_dir, caplog, disorder_seconds, n_counted
):
    corpus = Corpus(spark, inputs())
    day = date(2024, 1, 2)
    harness = StreamJobHarness(None, publishing.LIVE_GAUGES, corpus, output_dir)
    for time in ("06:00", "08:00", "08:10", "06:30", "12:00"):
        harness.land(article(time=f"2024-01-02 {time}"))
    stream_df = read_input_stream(spark, str(harness.inbox), max_batch_bytes=1)
    query = publishing.start_gauges(
        stream_df,
        corpus,
        output_dir,
        days=Days(day, day),
        disorder_seconds=disorder_seconds,
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert max(progress.numInputRows for progress in query.recentProgress) <= 2
    report_dropped_rows(query)
    assert ("after their window had closed" in caplog.text) == (n_counted == 1)
    published_df = publishing.LIVE_GAUGES.at(spark, output_dir).read()
    assert rows(published_df, "scope", "n_articles") == [("G20", 0), ("TR", n_counted)]
