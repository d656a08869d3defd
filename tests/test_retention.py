"""Tests that retention archives all required rows and records dropped rows in the ledger."""

from datetime import date
from pathlib import Path

import pytest

from newstone.plans import stages
from newstone.plans.retention import NEWS_ARCHIVE, RETENTION_LEDGER, news_retention
from newstone.sources.inputs import RECORD_FIELDS, Locations
from tests.support import SimulatedCrash, article, at, list_data_files, rows

MATCHED_ARTICLE = article("Alpar;Cevra", 1, "2024-01-01 09:00")
REVIEWED_ARTICLE = article("Doruk", 2, "2024-01-01 10:00")
UNUSABLE_ARTICLE = MATCHED_ARTICLE | {"v2tone": "99"}
UNMATCHED_ARTICLE = article("Hiç kimse", 4, "2024-01-02 09:00")
RECENT_ARTICLE = article("Nobody", 5, "2024-01-03 09:00")
NEWS = [
    MATCHED_ARTICLE,
    MATCHED_ARTICLE,
    REVIEWED_ARTICLE,
    UNUSABLE_ARTICLE,
    UNMATCHED_ARTICLE,
    RECENT_ARTICLE,
]
REVIEWS = [(number, REVIEWED_ARTICLE["gkgrecordid"], "DORX", None) for number in (1, 2)]
EXPECTED_RETAINED = [
    ("1,2,3", "evidence"),
    ("1,2,3", "evidence"),
    ("2,2,3", "reviewed"),
    ("5,2,3", "recent"),
]


def size(*news: dict) -> tuple[int, int]:
    return len(news), sum(
        len((row[name] or "").encode()) for row in news for name in RECORD_FIELDS
    )


EXPECTED_LEDGER = [
    (
        date(2024, 1, 1),
        *size(MATCHED_ARTICLE, MATCHED_ARTICLE, REVIEWED_ARTICLE),
        *size(UNUSABLE_ARTICLE),
    ),
    (date(2024, 1, 2), *size(), *size(UNMATCHED_ARTICLE)),
]


def run_retention(spark, input_dir: str, output_dir: str, day: int = 3) -> list[tuple]:
    retained_df = news_retention(
        spark, input_dir, cutoff=date(2024, 1, day), output_dir=output_dir
    )
    return rows(retained_df, "v2tone", "kept_as")


def read_ledger(spark, output_dir: str) -> list[tuple]:
    return rows(RETENTION_LEDGER.at(spark, output_dir).read())


def test_retention_is_incremental_and_idempotent_and_keeps_recent_days(
    spark, inputs, output_dir
):
    input_dir = inputs(news=NEWS, mention_reviews=REVIEWS)
    assert ("4,2,3", "recent") in run_retention(spark, input_dir, output_dir, day=2)
    unaffected_files = {
        path
        for path in list_data_files(output_dir, "news_archive")
        if "01-02" not in path
    }
    for _ in range(2):
        assert (
            run_retention(spark, input_dir, output_dir) == EXPECTED_RETAINED
            and read_ledger(spark, output_dir) == EXPECTED_LEDGER
        )
    assert len(unaffected_files) == 2 and unaffected_files <= list_data_files(
        output_dir, "news_archive"
    )


def test_dry_run_returns_ledger_without_writing(spark, inputs, output_dir):
    input_dir = inputs(news=NEWS, mention_reviews=REVIEWS)
    cutoff = date(2024, 1, 3)
    report_df = news_retention(
        spark, input_dir, cutoff=cutoff, dry_run=True, output_dir=output_dir
    )
    assert rows(report_df) == EXPECTED_LEDGER and not Path(output_dir).exists()
    with pytest.raises(ValueError, match="needs a cutoff"):
        news_retention(spark, input_dir, output_dir=output_dir)


def test_processes_late_arriving_rows_for_archived_day(spark, inputs, output_dir):
    run_retention(spark, inputs(news=NEWS, mention_reviews=REVIEWS), output_dir)
    late_news = [
        article(name, 3, loaded_at=at("2024-01-09")) for name in ("Cevra", "Nobody")
    ]
    retained = run_retention(
        spark, inputs(news=NEWS + late_news, mention_reviews=REVIEWS), output_dir
    )
    assert retained == sorted([*EXPECTED_RETAINED, ("3,2,3", "evidence")])
    second_day_entry = (
        date(2024, 1, 2),
        *size(late_news[0]),
        *size(UNMATCHED_ARTICLE, late_news[1]),
    )
    assert read_ledger(spark, output_dir) == [EXPECTED_LEDGER[0], second_day_entry]


def test_retry_after_crash_preserves_retained_rows(
    spark, inputs, output_dir, stop_while_publishing
):
    input_dir = inputs(news=NEWS, mention_reviews=REVIEWS)
    with stop_while_publishing, pytest.raises(SimulatedCrash):
        run_retention(spark, input_dir, output_dir)
    assert (
        run_retention(spark, input_dir, output_dir) == EXPECTED_RETAINED
        and read_ledger(spark, output_dir) == EXPECTED_LEDGER
    )


def test_archive_preserves_hits_per_run(spark, awkward_dir, output_dir):
    run_retention(spark, awkward_dir, output_dir, day=5)
    archive = Locations(
        awkward_dir, {"news": str(NEWS_ARCHIVE.at(spark, output_dir).path)}
    )
    before, after = (
        rows(stages.hits_per_run(spark, source)) for source in (awkward_dir, archive)
    )
    assert before == after
