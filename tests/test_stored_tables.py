"""Tests for idempotency, incremental runs and crash recovery in jobs that write tables."""

from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from newstone.operators.groups import split_by_keys
from newstone.operators.runs import Days
from newstone.plans import facts, ingest, lookups, stages
from newstone.settings import Settings
from newstone.sources.catalog import ARTICLES
from newstone.sources.inputs import Locations
from newstone.sources.loads import LoadModifiedError
from tests.awkward import generate_edge_case_tables
from tests.support import (
    DEFAULT_TABLES,
    SimulatedCrash,
    article,
    at,
    list_data_files,
    make_feed_line,
    rows,
)


def test_outlet_refresh_reads_columns_by_name_and_overwrites_lookup(
    spark, tmp_path, output_dir
):
    csv_path = tmp_path / "outlets.csv"
    locations = Locations(str(tmp_path), {"outlets": str(csv_path)})
    csv_path.write_text("domain,countrycode,cnt\ngone.example,US,1\n")
    lookups.outlet_lookup_refresh(spark, locations, output_dir=output_dir)
    csv_path.write_text(
        'cnt,note,countrycode,domain\n9,x,,a\n4,"y, ""z""",NA,a\n,,"", b\n1,,US,\n'
    )
    refreshed_df = lookups.outlet_lookup_refresh(
        spark, locations, output_dir=output_dir
    )
    assert rows(refreshed_df) == [(" b", None, None), ("a", "NA", 9)]


def test_does_not_overwrite_unmanaged_directory(spark, inputs, tmp_path):
    unmanaged_file = tmp_path / "outlet_lookup" / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("keep me")
    with pytest.raises(FileExistsError):
        lookups.outlet_lookup_refresh(spark, inputs(), output_dir=str(tmp_path))
    assert unmanaged_file.exists()


def test_history_merge_handles_duplicate_and_out_of_order_batches(
    spark, inputs, awkward_dir, output_dir
):
    tables = generate_edge_case_tables()
    edits = tables["entity_edits"]
    for batch in (edits[5:], edits[:9], edits[:9]):
        input_dir = inputs(entities=tables["entities"], entity_edits=batch)
        history_df = lookups.dictionary_history_merge(
            spark, input_dir, output_dir=output_dir
        )
    assert rows(history_df) == rows(
        lookups.dictionary_history_merge(spark, awkward_dir)
    )
    assert rows(lookups.REJECTED_EDITS.at(spark, output_dir).read(), "edit_id") == [
        (8,),
        (11,),
    ]


def test_repeated_ingest_appends_only_new_lines(spark, inputs, output_dir):
    row, loaded_at = article(), at("2024-01-02 10:00")
    lines = [
        make_feed_line(1, row),
        (2, loaded_at, "cut\tline"),
        make_feed_line(3, row),
        (4, loaded_at, None),
    ]
    for batch in (lines[:2], lines, lines):
        status_df = ingest.feed_ingest(
            spark, inputs(feed_lines=batch), output_dir=output_dir
        )
    assert rows(status_df, "line_id", "status") == [
        (1, "loaded"),
        (2, "field_count"),
        (3, "loaded"),
        (4, "blank"),
    ]
    quarantine_df = ingest.FEED_QUARANTINE.at(spark, output_dir).read()
    assert rows(quarantine_df, "raw_line") == [(None,), ("cut\tline",)]


def test_upsert_recovers_from_crash_and_skips_unchanged_partitions(
    spark, inputs, output_dir, stop_while_publishing
):
    unchanged_row = article(tone=1, time="2024-01-01 09:00")
    row_to_update = article(tone=2)
    same_day_row = article(tone=3)
    new_row = article(tone=4)

    def make_version(row: dict, offset_hours: int, tone: str) -> dict:
        return row | {
            "loaded_at": row["loaded_at"] + timedelta(hours=offset_hours),
            "v2tone": tone,
        }

    news = [unchanged_row, row_to_update, same_day_row, article(gkgrecordid="no time")]
    newer_dir = inputs(
        news=news,
        feed_lines=[
            make_feed_line(1, make_version(row_to_update, 2, "20")),
            make_feed_line(2, new_row),
        ],
    )
    older_dir = inputs(
        news=news,
        feed_lines=[
            make_feed_line(3, make_version(row_to_update, 1, "10")),
            make_feed_line(4, make_version(unchanged_row, -1, "-10")),
        ],
    )
    ingest.news_upsert(spark, inputs(news=news), output_dir=output_dir)
    first_day_files = {
        path
        for path in list_data_files(output_dir, "current_records")
        if "01-01" in path
    }
    with stop_while_publishing, pytest.raises(SimulatedCrash):
        ingest.news_upsert(spark, newer_dir, output_dir=output_dir)
    ingest.news_upsert(spark, newer_dir, output_dir=output_dir)
    merged_df = ingest.news_upsert(spark, older_dir, output_dir=output_dir)

    assert rows(merged_df, "v2tone", "n_versions", "outcome") == [
        ("1,2,3", 2, "kept"),
        ("20", 3, "updated"),
        ("3,2,3", 1, "kept"),
        ("4,2,3", 1, "inserted"),
    ]
    assert first_day_files and first_day_files < list_data_files(
        output_dir, "current_records"
    )
    assert rows(ingest.UNMERGED_NEWS.at(spark, output_dir).read(), "gkgrecordid") == [
        ("no time",)
    ]


@pytest.mark.parametrize("job", [facts.article_table_build, facts.hit_table_build])
def test_rebuild_overwrites_or_clears_only_selected_partitions(
    spark, inputs, output_dir, job
):
    def write_news(tone: int, days: list[int]) -> str:
        return inputs(
            news=[article("Eges", tone, f"2024-01-0{day} 09:00") for day in days]
        )

    job(spark, write_news(1, [1, 2, 3]), output_dir=output_dir)
    days = Days(date(2024, 1, 2), date(2024, 1, 3))
    rebuilt_df = job(spark, write_news(2, [1, 2]), days=days, output_dir=output_dir)
    tones = [(time.day, tone) for time, tone in rows(rebuilt_df, "record_time", "tone")]
    assert tones == [(1, 1), (2, 2)]
    assert rows(job(spark, write_news(3, [4]), output_dir=output_dir), "tone") == [
        (1,),
        (2,),
        (3,),
    ]


def test_strict_mode_fails_on_malformed_tone_and_preserves_table(
    spark, inputs, output_dir
):
    valid_dir = inputs(news=[article(tone=None)])
    facts.article_table_build(spark, valid_dir, strict=True, output_dir=output_dir)
    malformed_dir = inputs(news=[article(), article(tone="n/a")])
    with pytest.raises(PySparkException, match="Malformed tone 'n/a"):
        facts.article_table_build(
            spark, malformed_dir, strict=True, output_dir=output_dir
        )
    assert rows(ARTICLES.at(spark, output_dir).read(), "tone") == [(None,)]


def test_downstream_jobs_require_only_prebuilt_tables(
    spark, inputs, awkward_dir, output_dir
):
    lookups.dictionary_build(spark, awkward_dir, output_dir=output_dir)
    facts.article_table_build(spark, awkward_dir, output_dir=output_dir)
    prebuilt_only = Locations(inputs(entities=[], market_terms=[]), prebuilt=output_dir)
    all_days = Days(date(2023, 12, 1), date(2024, 1, 31))
    facts.hit_table_build(spark, prebuilt_only, days=all_days, output_dir=output_dir)
    for query in (stages.company_hits, stages.keyword_hits):
        result_df = query(spark, prebuilt_only)
        assert all("/hits/" in path for path in result_df.inputFiles())
        assert rows(result_df) == rows(query(spark, awkward_dir))


def test_each_load_is_aggregated_exactly_once_despite_crash(
    spark, inputs, output_dir, stop_while_publishing
):
    late_article = article(tone=5, loaded_at=at("2024-01-04 00:00"))
    facts.daily_tone_incremental(
        spark, inputs(news=[article(tone=1)]), output_dir=output_dir
    )
    # Change the tone in the first load so that reprocessing it would alter the result.
    extended_dir = inputs(
        news=[article(tone=-9), late_article, article(tone=7, time="2024-01-05 09:00")]
    )
    with stop_while_publishing, pytest.raises(SimulatedCrash):
        facts.daily_tone_incremental(
            spark, extended_dir, loads_per_commit=1, output_dir=output_dir
        )
    for _ in range(2):
        assert rows(
            facts.daily_tone_incremental(spark, extended_dir, output_dir=output_dir)
        ) == [
            (date(2024, 1, 2), "TR", "Alpar", 2, 3.0, 1.0, 5.0, 2, date(2024, 1, 4)),
            (date(2024, 1, 5), "TR", "Alpar", 1, 7.0, 7.0, 7.0, 1, date(2024, 1, 5)),
        ]


def test_rematch_recovers_from_crash_and_rewrites_only_changed_tickers(
    spark, inputs, output_dir, stop_while_publishing
):
    edited_at = at("2024-01-01")
    input_dir = inputs(
        news=[
            article(name)
            for name in ("Alpar", "BERX", "Cevra", "Doruk", "DORX", "Yenix")
        ],
        entity_edits=[
            (1, edited_at, "drop", "BERX", None, None, None),
            (2, edited_at, "put", "CEVX", "Cevra Grubu", r"\bcevra\b", False),
            (3, edited_at, "put", "DORX", "Doruk", "doruk", False),
            (4, edited_at, "put", "YENX", "Yenix", "yenix", False),
        ],
    )
    with stop_while_publishing, pytest.raises(SimulatedCrash):
        facts.hit_table_rematch(spark, input_dir, output_dir=output_dir)
    unaffected_files = {
        path for path in list_data_files(output_dir, "hits_by_ticker") if "ALPX" in path
    }
    report = rows(facts.hit_table_rematch(spark, input_dir, output_dir=output_dir))
    files = list_data_files(output_dir, "hits_by_ticker")

    assert [row[:5] for row in report] == [
        ("BERX", "removed", 0, 0, 1),
        ("CEVX", "label", 1, 0, 0),
        ("DORX", "rule", 0, 1, 1),
        ("YENX", "added", 0, 1, 0),
    ]
    assert rows(facts.HITS_BY_TICKER.at(spark, output_dir).read(), "label") == [
        ("Alpar",),
        ("Cevra Grubu",),
        ("Doruk",),
        ("Yenix",),
    ]
    assert unaffected_files and unaffected_files < files
    assert (
        rows(facts.hit_table_rematch(spark, input_dir, output_dir=output_dir)) == report
    )
    assert list_data_files(output_dir, "hits_by_ticker") == files


def test_preserves_newline_in_quoted_csv_field(spark, tmp_path):
    (tmp_path / "outlets.csv").write_text(
        'domain,countrycode,cnt\n"a\nb.example",DE,3\n'
    )
    locations = Locations(str(tmp_path), {"outlets": str(tmp_path / "outlets.csv")})
    assert rows(lookups.outlet_lookup_refresh(spark, locations)) == [
        ("a\nb.example", "DE", 3)
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (facts.daily_tone_incremental, facts.DAILY_TONE),
        (facts.hit_table_rematch, facts.HITS_BY_TICKER),
        (ingest.news_upsert, ingest.UNMERGED_NEWS),
    ],
)
def test_incremental_run_matches_full_rebuild(spark, inputs, output_dir, job, table):
    edits = [(1, at("2024-01-01"), "put", "CEVX", "Cevra", "cevra|cevx", False)]
    initial_rows = [
        article("Cevra", 1),
        article("Alpar", 2),
        article(gkgrecordid="no time"),
    ]
    same_load_time = at("2024-01-02 15:00")
    next_load_time = at("2024-01-03 01:00")
    new_rows = [
        article(name, 9, loaded_at=same_load_time)
        for name in ("Cevra", "Alpar", "CEVX")
    ]
    new_rows += [
        initial_rows[1] | {"loaded_at": next_load_time},
        initial_rows[2] | {"loaded_at": same_load_time},
    ]
    job(spark, inputs(news=initial_rows, entity_edits=edits), output_dir=output_dir)

    extended_dir = inputs(news=initial_rows + new_rows, entity_edits=edits)
    rebuild_dir = f"{output_dir}-fresh"
    results = [
        rows(job(spark, extended_dir, output_dir=path))
        for path in (output_dir, rebuild_dir)
    ]
    stored_rows = [
        rows(table.at(spark, path).read().drop("loads"))
        for path in (output_dir, rebuild_dir)
    ]
    assert results[0] == results[1] and stored_rows[0] == stored_rows[1]


def test_rows_added_to_processed_load_are_not_silently_dropped(
    spark, inputs, output_dir
):
    edits = [(1, at("2024-01-01"), "drop", "ALPX", None, None, None)]
    original_dir, modified_dir = (
        inputs(news=[article()] * n, entity_edits=edits) for n in (1, 2)
    )
    for job in (facts.daily_tone_incremental, ingest.news_upsert):
        job(spark, original_dir, output_dir=output_dir)
        with pytest.raises(LoadModifiedError, match="2024-01-02 had 1 rows"):
            job(spark, modified_dir, output_dir=output_dir)
    facts.hit_table_rematch(spark, original_dir, output_dir=output_dir)
    assert rows(
        facts.hit_table_rematch(spark, modified_dir, output_dir=output_dir), "n_lost"
    ) == [(2,)]


def test_stored_hits_are_used_only_for_days_that_are_up_to_date(
    spark, inputs, output_dir
):
    news = [article("Alpar;Yenix", day, f"2024-01-0{day} 09:00") for day in (1, 2, 3)]
    lookups.dictionary_build(spark, inputs(), output_dir=output_dir)
    facts.hit_table_build(spark, inputs(news=news[:2]), output_dir=output_dir)

    def collect_tones(settings: Settings = Settings(), **tables) -> list[float]:
        locations = Locations(inputs(**tables), prebuilt=output_dir, settings=settings)
        return [tone for (tone,) in rows(stages.company_hits(spark, locations), "tone")]

    # Change the tone on the first day so that reprocessing it would alter the result.
    assert collect_tones(
        news=[news[0] | {"v2tone": "-9"}, news[1], news[1], news[2]]
    ) == [1, 2, 2, 3]
    assert collect_tones(Settings(tone_limit=1), news=news) == [1]
    updated_entities = [*DEFAULT_TABLES["entities"], ("YENX", "Yenix", "yenix", False)]
    assert collect_tones(news=news[:2], entities=updated_entities) == [1, 1, 2, 2]
    with pytest.raises(ValueError, match="no longer there"):
        collect_tones(news=news[1:], entities=updated_entities)


@pytest.mark.parametrize("max_bytes", [0, 1_000], ids=["shuffled", "broadcast"])
def test_unchanged_records_are_not_sorted_or_aggregated(spark, max_bytes):
    records_df = spark.range(100).select(
        F.col("id").cast("string").alias("gkgrecordid"), F.lit("text").alias("extras")
    )
    matched_df, unmatched_df = split_by_keys(
        records_df, records_df.limit(3), "gkgrecordid", max_bytes
    )
    assert (matched_df.count(), unmatched_df.count()) == (3, 97)
    plan = unmatched_df._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Aggregate" not in plan
    assert ("hashpartitioning" in plan) == (max_bytes == 0)
