import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from newstone.llm.arrays import lengths_to_offsets
from newstone.llm.near_duplicates import (
    SimilaritySettings,
    _rare_shingle_stars,
    band_keys,
    expected_register_collisions,
    drop_near_duplicates,
    find_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
    sketch,
)
from newstone.llm.workspace import Workspace, configure_session
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_near_duplicate_groups,
    generate_text,
    read_sample_texts,
)


def generate_sketch_pairs(
    n_pairs: int, n_shared: int, n_unique: int
) -> list[np.ndarray]:
    """Generate random pairs of sets and return the sketch registers for each side."""
    hashes = np.random.default_rng(0).integers(
        0, 2**64, (n_pairs, n_shared + 2 * n_unique), np.uint64
    )
    offsets = lengths_to_offsets(np.full(n_pairs, n_shared + n_unique))
    sides = hashes[:, : n_shared + n_unique], hashes[:, n_unique:]
    return [sketch(np.sort(side).ravel(), offsets) for side in sides]


def assert_groups(rows, texts: dict[int, str]) -> None:
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in rows
    } == reference_near_duplicate_groups(texts)
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)


def test_register_encodes_leading_zeros_and_mantissa():
    min_hash = 3 << 56 | 0b0001_1010000011 << 42
    [registers] = sketch(
        np.array([min_hash, min_hash * 2], np.uint64), np.array([0, 2])
    )
    assert registers[3] == 4 << 10 | 0b1010000011 and np.count_nonzero(registers) == 2


@pytest.mark.parametrize("size", [100, 3000])
def test_disjoint_sets_collide_at_expected_rate(size):
    left, right = generate_sketch_pairs(3000, 0, size)
    [expected] = expected_register_collisions(np.array([size]), np.array([size]))
    assert ((left == right) & (left > 0)).sum() == pytest.approx(
        3000 * expected, 0.15, 15
    )


@pytest.mark.parametrize("n_own", [1, 10, 200])
def test_pairs_at_threshold_share_lsh_band_and_pass_similarity_filter(n_own):
    left, right = generate_sketch_pairs(400, 6 * n_own, n_own)
    settings = SimilaritySettings()
    sizes = np.full(400, 7 * n_own)
    bands = [band_keys(side, settings.band_size) for side in (left, right)]
    assert (bands[0] == bands[1]).any(axis=1).all()
    min_estimate = settings.least_estimate
    left_idx, right_idx, estimates = similar_pairs(
        left, right, sizes, sizes, min_estimate
    )
    assert left_idx.tolist() == right_idx.tolist() == list(range(400))
    assert estimates.mean() == pytest.approx(0.75, abs=0.01)


def test_sample_matches_all_pairs_reference(spark, sample_dir):
    rows = near_duplicate_groups(spark, sample_dir).collect()
    assert_groups(rows, read_sample_texts(sample_dir))


def test_small_block_size_does_not_drop_edges(spark):
    rng = random.Random(0)
    words = generate_text(0, 400).split()
    sliding_windows = [" ".join(words[i : i + 74]) for i in range(0, 320, 10)]
    variants = []
    for variant_idx in range(150):
        edited = generate_text(1, 100).split()
        for i in rng.sample(range(0, 100, 9), rng.randrange(1, 5)):
            edited[i] = f"edit{variant_idx % 3}"
        variants.append(" ".join(edited))
    at_threshold = [
        generate_text(2, 7),
        generate_text(2, 8),
        generate_text(3, 78),
        generate_text(3, 103),
    ]
    short_texts = ["One  two", "one\tTWO ", "two one", "É", "é"]
    texts = (
        sliding_windows + variants + at_threshold + short_texts + [variants[0]] * 100
    )
    texts = dict(enumerate(rng.sample(texts, len(texts))))
    rows = find_near_duplicates(
        make_documents_df(spark, list(texts.items())), block_nodes=8
    ).collect()
    assert_groups(rows, texts)


def test_templated_pages_match_all_pairs_reference(spark):
    template = generate_text(0, 140)
    pages = [f"{template} {generate_text(seed, 40)}" for seed in range(1, 300)]
    # Pages sharing 15 non-template words just meet the similarity threshold; 14 falls just short.
    for n in range(1, 41):
        pages.append(
            f"{template} {generate_text(n, 13 + n % 4)} {generate_text(1000 + n, 27 - n % 4)}"
        )
    # For a second template, pairs with 45 non-template words in total match; those with 46 do not.
    pages += [
        f"{generate_text(2000, 140)} {generate_text(2001 + n, 19 + n % 15)}"
        for n in range(120)
    ]
    # These truncate the template, so they become leaders without an edge to the smallest page.
    pages += [
        f"{generate_text(2000, 133)} {generate_text(3000 + n, 10 + n % 10)}"
        for n in range(30)
    ]
    texts = dict(enumerate(random.Random(0).sample(pages, len(pages))))
    rows = find_near_duplicates(
        make_documents_df(spark, list(texts.items())), block_nodes=16
    ).collect()
    assert_groups(rows, texts)
    assert 300 < sum(row.kept for row in rows) < len(pages) - 50


def test_pages_that_share_only_a_template_are_never_compared(spark):
    pages = [
        f"{generate_text(0, 140)} {generate_text(seed, 40)}" for seed in range(1, 2000)
    ]
    pages.append(f"{generate_text(0, 140)} {generate_text(1, 39)} end")
    nodes = make_documents_df(spark, list(enumerate(pages))).toDF("node", "text")
    nodes = nodes.withColumns({"component": F.col("node"), "n_shingles": F.lit(176)})
    with Workspace(configure_session(spark)) as workspace:
        stars = _rare_shingle_stars(nodes, SimilaritySettings(), workspace)
        assert sorted(stars.select("hub", "node").collect()) == [(0, 0), (0, 1999)]


def test_null_or_duplicate_ids_do_not_merge_unrelated_texts(spark):
    text_a, text_b, text_c = (generate_text(seed, 30) for seed in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_b),
        (9, text_b),
        (None, text_c),
        (None, text_c),
        (None, None),
    ]
    actual = (
        find_near_duplicates(make_documents_df(spark, rows))
        .drop("n_shingles")
        .collect()
    )
    expected = [
        (None, 5, False),
        (9, 5, False),
        *[(5, 5, True)] * 2,
        *[(None, None, True)] * 3,
    ]
    assert sorted(map(tuple, actual), key=str) == sorted(expected, key=str)


def test_groups_match_reference_when_merges_exceed_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr("newstone.llm.near_duplicates.MAX_BROADCAST_KEYS", 0)
    texts = {n: f"{generate_text(n % 3, 60)} end{n}" for n in range(12)}
    assert_groups(
        find_near_duplicates(make_documents_df(spark, list(texts.items()))).collect(),
        texts,
    )


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    result = drop_near_duplicates(
        make_documents_df(spark, EDGE_CASE_ROWS, clashing=True)
    )
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    deduped = [row[:2] for row in result.collect()]
    assert len(deduped) == len(set(deduped)) and set(EDGE_CASE_ROWS) - set(deduped) == {
        (2**62 + 1, generate_text(1, 60))
    }


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []
