import struct
from base64 import b64encode
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from newstone.llm.syncmers import (
    CHARACTERS,
    Syncmers,
    aligned_similarity,
    fingerprint_to_base64,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_texts,
    reference_xxhash64,
    uses_python_udf,
)


def compute_fingerprints(
    spark, syncmers: Syncmers, texts: list[str]
) -> list[list[tuple[int, int]]]:
    df = make_documents_df(spark, list(enumerate(texts))).select(
        "doc_id", syncmers.fingerprint("text")
    )
    return [list(map(tuple, anchors)) for _, anchors in sorted(df.collect())]


def plain_anchors(text: str) -> list[tuple[int, int]]:
    """Return the (position, hash) of each word-level closed syncmer, with k=7 and s=2."""
    words = text.encode().split()
    smer_hashes = [
        reference_xxhash64(*words[pos : pos + 2]) for pos in range(len(words) - 1)
    ]
    anchors = [
        (
            pos,
            reference_xxhash64(
                *[
                    struct.pack("<q", smer_hashes[pos + offset])
                    for offset in (0, 2, 4, 5)
                ]
            ),
        )
        for pos in range(len(words) - 6)
        if min(smer_hashes[pos : pos + 6]) in (smer_hashes[pos], smer_hashes[pos + 5])
    ]
    return anchors or [(0, reference_xxhash64(*words))] * bool(words)


def reference_comparison(text: str, edited_text: str, next_text: str) -> tuple:
    def jaccard(first: set, second: set) -> float:
        return len(first & second) / len(first | second) if first or second else 1.0

    def to_base64(anchors: list[tuple[int, int]]) -> str:
        pairs = zip([(0, 0), *anchors], anchors)
        parts = [
            bytes([pos - prev_pos]) + (kmer_hash % 2**40).to_bytes(5)
            for (prev_pos, _), (pos, kmer_hash) in pairs
        ]
        return b64encode(b"".join(parts)).decode()

    def align_anchors(pivot_hash: int, anchors: list[tuple[int, int]]) -> set:
        origin = next(pos for pos, kmer_hash in anchors if kmer_hash == pivot_hash)
        return {(pos - origin, kmer_hash) for pos, kmer_hash in anchors}

    original, edited, _ = fingerprints = list(
        map(plain_anchors, (text, edited_text, next_text))
    )
    hash_sets = [{kmer_hash for _, kmer_hash in anchors} for anchors in fingerprints]
    shared = list(
        dict.fromkeys(
            kmer_hash for _, kmer_hash in original if kmer_hash in hash_sets[1]
        )
    )
    aligned_jaccard = edited_jaccard = jaccard(hash_sets[0], hash_sets[1])
    if shared:
        aligned_jaccard = jaccard(
            *[
                align_anchors(shared[len(shared) // 2], side)
                for side in (original, edited)
            ]
        )
    digest = sha256(edited_text.encode()).hexdigest()
    next_jaccard = jaccard(hash_sets[0], hash_sets[2])
    return (
        len(text),
        digest,
        to_base64(original),
        to_base64(edited),
        edited_jaccard,
        next_jaccard,
        aligned_jaccard,
    )


@pytest.mark.parametrize("syncmers", [Syncmers(), Syncmers(12, 4, CHARACTERS)])
def test_anchors_are_closed_syncmers(spark, syncmers):
    text = f"{generate_text(0, 80)} {'ha ' * 12}{generate_text(1, 10)}"
    symbols = list(text) if syncmers.symbol == CHARACTERS else text.split()
    k, s = syncmers.k, syncmers.s
    smers = spark.createDataFrame(
        [symbols[pos : pos + s] for pos in range(len(symbols) - s + 1)]
    )
    hashes = [value for (value,) in smers.select(F.xxhash64("*")).collect()]
    windows = [hashes[pos : pos + k - s + 1] for pos in range(len(symbols) - k + 1)]
    expected = [
        pos
        for pos, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]

    [anchors] = compute_fingerprints(spark, syncmers, [text])
    assert [position for position, _ in anchors] == expected
    assert max(b - a for a, b in zip(expected, expected[1:])) <= k - s
    kmers = {tuple(symbols[pos : pos + k]) for pos in expected}
    assert len({kmer_hash for _, kmer_hash in anchors}) == len(kmers)


def test_passage_anchors_are_independent_of_context(spark):
    passage = generate_text(0, 50)
    standalone, embedded = compute_fingerprints(
        spark, Syncmers(), [passage, f"{generate_text(1, 13)} {passage} x y"]
    )
    assert [
        (pos - 13, kmer_hash) for pos, kmer_hash in embedded if 13 <= pos <= 13 + 50 - 7
    ] == standalone


def test_shared_passages_are_located_in_both_texts(spark):
    first = generate_text(0, 40)
    second = generate_text(1, 30)
    texts = [
        (
            1,
            f"{first} {generate_text(2, 20)} {second}",
            f"{second} {generate_text(3, 5)} {first}",
        )
    ]
    texts += [texts[0], (2, first, None), (None, first, first)]
    syncmers = Syncmers()
    pairs = spark.createDataFrame(texts, "pair int, left string, right string")
    pairs = pairs.withColumns(
        {side: syncmers.fingerprint(side) for side in ("left", "right")}
    )
    first_match, second_match = sorted(syncmers.shared_passages(pairs).collect())
    assert (
        first_match.right_start - first_match.left_start == 35
        and 32 <= first_match.length <= 40
    )
    assert (
        second_match.right_start - second_match.left_start == -60
        and 22 <= second_match.length <= 30
    )


def test_similarity_reflects_text_overlap(spark):
    text = generate_text(0, 2000)
    variants = [
        text,
        f"{generate_text(0, 1500)} {generate_text(1, 500)}",
        generate_text(2, 2000),
        None,
    ]
    fingerprint = Syncmers().fingerprint
    df = make_documents_df(spark, list(enumerate(variants)))
    rows = sorted(
        df.select(
            "doc_id",
            fingerprint_similarity(fingerprint(F.lit(text)), fingerprint("text")),
        ).collect()
    )
    assert [similarity for _, similarity in rows] == [
        1,
        pytest.approx(0.6, abs=0.03),
        0,
        0,
    ]


def test_edge_case_rows_have_self_similarity_of_one(spark):
    fingerprint = Syncmers().fingerprint("text")
    columns = (
        "text",
        F.size(fingerprint),
        fingerprint_similarity(fingerprint, fingerprint),
        fingerprint_to_base64(fingerprint),
    )
    result = make_documents_df(spark, EDGE_CASE_ROWS, clashing=True).select(*columns)
    assert not uses_python_udf(result)
    for text, n_anchors, self_similarity, encoded in result.collect():
        assert self_similarity == 1 and (n_anchors > 0) == bool(text and text.strip())
        assert n_anchors or encoded == ""
    assert make_documents_df(spark, []).select(*columns).collect() == []


def test_sample_comparisons_match_reference(spark, sample_dir):
    syncmers = Syncmers()
    texts = read_sample_texts(sample_dir)
    documents = syncmers.with_next(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    edit = F.expr("left(text, 300) || left(next_text, 200) || substring(text, 401)")
    result = syncmers.compare_edits(documents.withColumn("edited_text", edit))
    assert not uses_python_udf(result)
    rows = sorted(result.collect())
    originals = list(texts.values())
    assert rows == [
        (
            doc_id,
            *reference_comparison(
                text, text[:300] + next_text[:200] + text[400:], next_text
            ),
        )
        for doc_id, text, next_text in zip(
            texts, originals, originals[1:] + originals[:1]
        )
    ]
    assert sum(len(row.fingerprint) for row in rows) < 0.6 * sum(
        row.n_chars for row in rows
    )


def test_aligned_similarity_tolerates_prefix_but_not_reordering(spark):
    parts = [generate_text(seed, 200) for seed in range(4)]
    variants = [" ".join([generate_text(9, 10), *parts]), " ".join(reversed(parts))]
    fingerprint = Syncmers().fingerprint
    fingerprint_pair = fingerprint(F.lit(" ".join(parts))), fingerprint("text")
    columns = (
        "doc_id",
        fingerprint_similarity(*fingerprint_pair),
        aligned_similarity(*fingerprint_pair),
    )
    prefixed, reordered = sorted(
        make_documents_df(spark, list(enumerate(variants))).select(*columns).collect()
    )
    assert (
        prefixed[1] == prefixed[2] > 0.95 and reordered[1] > 0.9 and reordered[2] < 0.2
    )


@pytest.mark.parametrize("n_rows", [0, 1, len(EDGE_CASE_ROWS)])
def test_with_next_wraps_around_for_edge_case_rows(spark, n_rows):
    rows = (
        Syncmers()
        .with_next(make_documents_df(spark, EDGE_CASE_ROWS[:n_rows], clashing=True))
        .collect()
    )
    texts = sorted(text or "" for _, text in EDGE_CASE_ROWS[:n_rows])
    assert (
        sorted(row.text for row in rows)
        == sorted(row.next_text for row in rows)
        == texts
    )
