import random
from hashlib import sha256
from os.path import commonprefix

import pyarrow as pa
import pytest

from newstone.llm.arrays import flat_bytes
from newstone.llm.repeats import (
    RunLengthIndex,
    anchor_runs,
    find_repeats,
    remove_repeats,
    repeated_passages,
)
from newstone.operators.groups import ROWS_PER_SALT
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    reference_repeated_spans,
    read_sample_texts,
)


def find_repeated_spans(
    spark, texts: list[str], **options
) -> list[list[tuple[int, int]]]:
    rows = find_repeats(
        make_documents_df(spark, list(enumerate(texts))), **options
    ).collect()
    return [list(map(tuple, row.repeats)) for row in sorted(rows)]


@pytest.mark.parametrize("seed", range(8))
def test_matching_statistics_match_naive_suffix_array(seed):
    rng = random.Random(seed)
    pieces = [
        bytes(rng.choices(b"\0\0\0a\xff", k=rng.randrange(40))) for _ in range(8)
    ] * 2
    index = RunLengthIndex(*flat_bytes(pa.array(pieces)))
    suffixes = sorted(
        (piece[offset:], start + offset)
        for piece, start in zip(pieces, index.starts)
        for offset in range(len(piece) + 1)
    )
    statistics = [
        item for step in index.matching_statistics(cap=20) for item in zip(*step)
    ]
    assert len(statistics) == sum(map(len, pieces))
    for position, row, source, length in statistics:
        (prev_suffix, prev_start), (suffix, suffix_start) = suffixes[row - 1 : row + 1]
        assert (position, length) == (
            suffix_start,
            min(len(commonprefix([prev_suffix, suffix])), 20),
        )
        assert length == 0 or source == prev_start


def test_duplicate_texts_add_only_terminator_runs():
    single_index, duplicated_index = (
        RunLengthIndex(*flat_bytes(pa.array([generate_text(0, 50)] * n)))
        for n in (1, 101)
    )
    assert duplicated_index.n_runs == single_index.n_runs + 100


@pytest.mark.parametrize(("window", "anchor_bytes"), [(100, 32), (9, 3), (20, 20)])
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    window, anchor_bytes
):
    texts = [
        t.encode()
        for t in (
            "",
            generate_text(0, 3000),
            "x",
            "ab" * 400,
            f"y{generate_text(0, 3000)}",
            "",
        )
    ]
    anchors, covered = {}, []
    runs = anchor_runs(*flat_bytes(pa.array(texts)), window, anchor_bytes)
    for text_index, anchor, start, n_windows in zip(*runs):
        for offset in range(start, start + n_windows):
            assert (
                anchors.setdefault(texts[text_index][offset : offset + window], anchor)
                == anchor
            )
            covered.append((text_index, offset))
    assert covered == [
        (n, offset)
        for n, t in enumerate(texts)
        for offset in range(len(t) - window + 1)
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    expected = []
    for (doc_id, text), spans in zip(
        texts.items(), reference_repeated_spans(list(texts.values()), 100)
    ):
        data = text.encode()
        boundaries = [0, *(boundary for span in spans for boundary in span), len(data)]
        deduplicated = b"".join(
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        digest = sha256(deduplicated).hexdigest()
        expected.append(
            (doc_id, len(data), len(data) - len(deduplicated), len(spans), digest)
        )
    assert sorted(repeated_passages(spark, sample_dir).collect()) == expected


def test_repeat_detection_boundary_cases(spark):
    texts = [
        "abcde",
        "vwxyz",
        "abcd",
        "cdevw",
        "-abcdevwxyz-",
        "abcde+vwxyz",
        "qqqqqqq",
    ]
    expected = [[], [], [], [], [(1, 11)], [(0, 5), (6, 11)], [(1, 7)]]
    assert (
        find_repeated_spans(spark, texts, min_bytes=5)
        == expected
        == reference_repeated_spans(texts, 5)
    )


def test_splitting_skewed_anchors_preserves_results(spark):
    texts = [
        f"{generate_text(n % 150, 20)} {generate_text(999, 30)} {generate_text(n % 90 + 200, 20)}"
        for n in range(200)
    ]
    assert find_repeated_spans(
        spark, texts, max_anchor_pieces=2
    ) == reference_repeated_spans(texts, 100)


def test_salting_skewed_anchors_preserves_results(spark):
    texts = [f"{n} all rights reserved {n % 7}" for n in range(2 * ROWS_PER_SALT)]
    assert find_repeated_spans(spark, texts, min_bytes=16) == reference_repeated_spans(
        texts, 16
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_rows(spark):
    rows = [(1, "éabcdeé"), (2, "©abcdeè"), (3, "abcde"), (4, ""), (5, None)]
    result = remove_repeats(make_documents_df(spark, rows, clashing=True), min_bytes=5)
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    actual = sorted(result.select("doc_id", "text").collect())
    assert actual == [(1, "éabcdeé"), (2, "©è"), (4, ""), (5, None)]


def test_edge_case_rows(spark):
    rows = find_repeats(
        make_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    repeats = {row.doc_id: list(map(tuple, row.repeats)) for row in rows if row.repeats}
    assert repeats == {
        9: [(2, 40_000)],
        2**62 + 1: [(0, len(generate_text(1, 60).encode()))],
    }


def test_empty_input(spark):
    assert find_repeats(make_documents_df(spark, [])).collect() == []
