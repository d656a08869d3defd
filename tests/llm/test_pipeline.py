from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from newstone.llm.workspace import store
from newstone.session import get_shared_folder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    reference_near_duplicate_groups,
    generate_text,
    reference_repeated_spans,
    read_sample_texts,
    seed_spans,
)


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    input_dtypes = docs.dtypes
    snapshots = [read_sample_texts(sample_dir)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = store(stage(spark, docs, sample_dir))
        rows = sorted(docs.collect())
        assert docs.dtypes == input_dtypes and all(
            row.n_chars == len(row.text) for row in rows
        )
        snapshots.append({row.doc_id: row.text for row in rows})
    raw, non_toxic, deduplicated, without_repeats, redacted = snapshots

    labels = spark.read.parquet(f"{sample_dir}/labels.parquet").collect()
    assert non_toxic.items() < raw.items()
    dropped_labels = [row.toxic for row in labels if row.doc_id not in non_toxic]
    assert sum(dropped_labels) > max(
        0.9 * len(dropped_labels), 0.7 * sum(row.toxic for row in labels)
    )

    assert set(deduplicated) == {
        group for _, group in reference_near_duplicate_groups(non_toxic).values()
    }

    for (doc_id, text), spans in zip(
        deduplicated.items(), reference_repeated_spans(list(deduplicated.values()), 100)
    ):
        n_removed_bytes = len(text.encode()) - len(
            without_repeats.get(doc_id, "").encode()
        )
        assert (
            0
            <= sum(end - start for start, end in spans) - n_removed_bytes
            <= 6 * len(spans)
        )

    assert list(redacted) == list(without_repeats) and not any(
        map(seed_spans, redacted.values())
    )
    assert all(
        (redacted[n] != text) == bool(seed_spans(text))
        for n, text in without_repeats.items()
    )

    pieces = corpus_pipeline.pack_sequences(spark, docs, sample_dir).collect()
    assert sorted(row.doc_id for row in pieces if row.piece == 0) == list(redacted)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "none"])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, output_dir, rows):
    documents = make_documents_df(spark, rows, clashing=True).withColumn(
        "n_chars", F.lit(None).cast("long")
    )
    documents.write.parquet(f"{output_dir}/documents.parquet")
    labels = documents.select("doc_id", F.lit(0).alias("toxic"))
    labels.write.parquet(f"{output_dir}/labels.parquet")
    packed_doc_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, output_dir).collect()
    }
    assert packed_doc_ids == {doc_id for doc_id, _ in rows} - {2**62 + 1}


def test_each_stage_handles_edge_case_rows(spark, output_dir):
    # The email address is synthetic test data.
    input_counts = Counter([*EDGE_CASE_ROWS, (10, "to a@b.example")])
    duplicate_text_row = (2**62 + 1, generate_text(1, 60))
    duplicate_id_row = (4, generate_text(1, 60))
    docs = make_documents_df(spark, list(input_counts.elements()), clashing=True)
    docs.write.parquet(f"{output_dir}/documents.parquet")
    docs.select("doc_id", F.lit(0).alias("toxic")).write.parquet(
        f"{output_dir}/labels.parquet"
    )
    expected = [
        input_counts,
        input_counts - Counter([duplicate_text_row, duplicate_id_row]),
        input_counts
        - Counter([duplicate_text_row, (9, "ab" * 20_000)])
        + Counter([(9, "ab")]),
        input_counts
        - Counter([(10, "to a@b.example")])
        + Counter([(10, "to <EMAIL>")]),
    ]
    passthrough_values = {row.doc_id: row[2:] for row in docs.collect()}
    for (name, stage), expected_counts in zip(corpus_pipeline.STAGES, expected):
        result = stage(spark, docs, output_dir)
        rows = result.collect()
        assert (
            result.dtypes == docs.dtypes
            and Counter(row[:2] for row in rows) == expected_counts
        ), name
        assert all(row[2:] == passthrough_values[row.doc_id] for row in rows), name
    first_pieces = (
        corpus_pipeline.pack_sequences(spark, docs, output_dir)
        .filter("piece = 0")
        .collect()
    )
    assert Counter(row.doc_id for row in first_pieces) == Counter(
        n for n, _ in input_counts.elements()
    )
    assert [row.length for row in first_pieces if row.doc_id in (1, 2)] == [1, 1]


def test_run_cleans_up_intermediate_tables(spark, tmp_path):
    docs = make_documents_df(
        spark, [(1, generate_text(1, 60)), (2, generate_text(2, 60))]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.lit(0).alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_paths = set(shared_dir.iterdir())
    result = corpus_pipeline.run(spark, str(tmp_path))
    [result_dir] = [
        path for path in set(shared_dir.iterdir()) - existing_paths if path.is_dir()
    ]
    assert (
        all(result_dir.name in file for file in result.inputFiles())
        and result.count() == 2
    )
