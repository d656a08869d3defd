"""Tests for recap threads and window-dependent post text, using small synthetic news datasets."""

import re

import pytest

from newstone.plans.rankings import ranking_post_text
from newstone.plans.recaps import RECAP_OUTBOX, recap_thread_publishing
from newstone.settings import Settings
from newstone.sources.inputs import Locations
from tests.support import article, at, list_data_files, rows

AS_OF = at("2024-01-02 12:00")


def run_recap(spark, input_dir: str, output_dir: str, *window_hours: int):
    options = {"as_of": AS_OF, "window_hours": window_hours, "output_dir": output_dir}
    return recap_thread_publishing(spark, input_dir, **options)


def market(inputs, labels: list[str]) -> str:
    """Write inputs with two articles per company, so the label tie-breaker determines rank."""
    entities = [
        (f"T{n}", label, rf"\bfirm{n}\b", False) for n, label in enumerate(labels)
    ]
    return inputs(
        entities=entities, news=[article(f"Firm{n}") for n in range(len(labels))] * 2
    )


def test_ranking_post_includes_window_length(spark, inputs):
    input_dir = inputs(news=[article(name) for name in ("Alpar", "Cevra", "BERX") * 2])
    posts_df = ranking_post_text(
        spark, Locations(input_dir, settings=Settings(window_hours=72))
    )
    [(text, headline)] = rows(posts_df, "post_text", "headline")
    assert "10:00 UTC (72sa)\n" in text and "Alpar, son 72 saatte en" in headline


def test_recap_compares_tone_with_previous_period(spark, inputs, output_dir):
    # The 06:00 article falls on the inclusive window boundary, so it belongs to both periods.
    alpar_tones = {
        "2024-01-01 23:59:59": 9,
        "2024-01-02 00": -4,
        "2024-01-02 06": 1,
        "2024-01-02 12": 2,
    }
    news = [article("Alpar", tone, time) for time, tone in alpar_tones.items()]
    news += [article("Cevra", -0.125)] * 3 + [
        article("Cevra", 5, "2024-01-02 01"),
        article("BERX"),
    ]
    expected_text = (
        "VARX100 Haber Özeti (TÜRKİYE)\n02.01.2024 12:00 UTC (6sa), son 6 saatte:\n\n"
        "1. Cevra: -0.12 (3 haber)\n2. Alpar: +1.50 (2 haber), önceki -1.50\n\n"
        "Yatırım tavsiyesi değildir."
    )
    assert rows(run_recap(spark, inputs(news=news), output_dir, 6, 6)) == [
        (6, "TR", 1, "Cevra", 3, -0.125, None, 1, expected_text),
        (6, "TR", 2, "Alpar", 2, 1.5, -1.5, 1, expected_text),
    ]
    assert rows(
        RECAP_OUTBOX.at(spark, output_dir).read(), "thread", "skipped", "post_text"
    ) == [
        ("20240102_1200_6h_G20", True, None),
        ("20240102_1200_6h_TR", False, expected_text),
    ]


def test_posts_are_packed_and_threaded_and_only_oversized_lines_truncated(
    spark, inputs, output_dir
):
    labels = [f"{n:03}{'😀' * (300 if n in (0, 40) else n % 23)}" for n in range(90)]
    result_df = run_recap(spark, market(inputs, labels), output_dir, 48)
    lines = {}
    for rank, label, post_no in rows(result_df, "rank", "label", "post_no"):
        lines.setdefault(post_no, []).append(f"{rank}. {label}: +1.00 (2 haber)")
    outbox_df = RECAP_OUTBOX.at(spark, output_dir).read().filter("NOT skipped")
    numbers, ids, parent_ids, texts = zip(
        *rows(outbox_df, "post_no", "post_id", "reply_to", "post_text")
    )
    assert list(numbers) == list(lines) == list(range(1, len(lines) + 1))
    assert parent_ids == (None, *ids[:-1]) and sum(map(len, lines.values())) == 90
    for number, text in zip(numbers, texts):
        body = "\n".join(lines[number])
        assert len(text) <= 280 and set(re.findall(r"(\d+) ?sa", text)) == {"48"}
        assert body in text if len(body) < 300 else len(text) == 280 and "😀..." in text
        assert all(
            len(text) + 1 + len(line) > 280 for line in lines.get(number + 1, [])[:1]
        )


def test_rerun_fully_overwrites_only_its_own_thread(spark, inputs, output_dir):
    run_recap(
        spark, market(inputs, [f"Company {n}" for n in range(30)]), output_dir, 6, 48
    )
    files_48h = {
        path for path in list_data_files(output_dir, "recap_outbox") if "_48h_" in path
    }
    assert rows(run_recap(spark, market(inputs, ["Only"]), output_dir, 6), "label") == [
        ("Only",)
    ]
    assert files_48h and files_48h < list_data_files(output_dir, "recap_outbox")


def test_recap_requires_as_of_and_positive_window(spark, inputs, output_dir):
    with pytest.raises(ValueError, match="needs as_of"):
        recap_thread_publishing(spark, inputs(), output_dir=output_dir)
    with pytest.raises(ValueError, match="an hour or more"):
        run_recap(spark, inputs(), output_dir, 0)
