import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newstone.llm.neighbours import (
    Graph,
    GraphSettings,
    _assign_query_waves,
    build_index,
    nearest_embeddings,
    search,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(rows, vectors: np.ndarray, query_stride: int) -> float:
    """Validate ranks and scores, then return mean recall@10 against the exact neighbours."""
    recalls = []
    for query_id in range(0, len(vectors), query_stride):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        ground_truth = [
            i for i in np.argsort(distances, kind="stable")[:11] if i != query_id
        ][:10]
        neighbours = sorted(row for row in rows if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, 11))
        assert neighbours == sorted(neighbours, key=lambda row: (row.score, row.vec_id))
        assert all(
            row.score == pytest.approx(distances[row.vec_id], abs=1e-12)
            for row in neighbours
        )
        recalls.append(len({row.vec_id for row in neighbours} & set(ground_truth)) / 10)
    return np.mean(recalls)


def test_recall_on_sample_queries(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").sort_by("vec_id")
    rows = nearest_embeddings(spark, sample_dir).collect()
    assert recall(rows, np.array(table["embedding"].to_pylist()), 100) >= 0.98


@pytest.mark.parametrize("copies", [slice(0), slice(0, None, 3)])
def test_recall_on_unclustered_vectors_in_full_shards(spark, copies):
    vectors = np.random.default_rng(0).normal(size=(8000, 64))
    vectors[copies] = vectors[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(8000), "embedding": list(vectors)})
    )
    neighbours = search(build_index(df), df.filter(F.col("vec_id") % 20 == 0)).collect()
    assert recall(neighbours, vectors, 20) >= 0.97


def test_pruning_keeps_diverse_edges_and_relaxation_keeps_more():
    points = np.arange(200, dtype=np.float32)[:, None]
    strict, relaxed = (
        Graph.build(points, 16, 32, relaxation) for relaxation in (1.0, 1.5)
    )
    n_strict, n_relaxed = ((graph.edges != points).sum() for graph in (strict, relaxed))
    assert n_strict < n_relaxed < 200 * 16
    assert strict.search(np.array([[77.2]], np.float32), 8)[0, :3].tolist() == [
        77,
        78,
        76,
    ]


def test_narrow_beam_search_reaches_distant_clusters():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(0, 3, (20, 64)), 100, axis=0) + rng.normal(
        size=(2000, 64)
    )
    graph = Graph.build(points.astype(np.float32), 32, 64, 1.2)
    assert (
        np.mean(graph.search(graph.points[::10], 32)[:, 0] == np.arange(0, 2000, 10))
        >= 0.97
    )


def test_every_point_is_reachable_in_low_degree_graph():
    points = np.random.default_rng(0).normal(size=(300, 8)).astype(np.float32)
    assert sorted(Graph.build(points, 2, 4, 1.2).search(points[:1], 300)[0]) == list(
        range(300)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    nan, inf = float("nan"), float("inf")
    valid_rows = [
        (0, [1.0, 1.0]),
        (3, [1.0, 2.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [9.0, 9.0]),
    ]
    valid_rows += [
        (4, [1.0, 1.0]),
        (5, [1e100, 1.0]),
        (6, [1.0, 1.0, 1.0]),
        (0, [1.0, 1.0]),
    ]
    invalid_vectors = [None, [], [0.0, 0.0], [nan, 1.0], [-inf, 1.0], [None, 1.0]]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 1.0])],
        VECTOR_SCHEMA,
    )
    df = df.withColumns({name: F.lit("x") for name in ("shard", "dimension", "score")})
    index = build_index(df, GraphSettings(shard_rows=3))
    neighbours = search(
        index, df.filter((F.col("vec_id") == 0) | (F.col("vec_id") >= 6))
    ).collect()
    assert sorted(neighbours) == [
        (0, 1, 4, 0.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 1.0),
        (0, 4, 5, 1e100),
    ]
    assert search(index, df.limit(0)).collect() == []
    assert search(build_index(df.limit(0)), df).collect() == []


def test_query_batching_does_not_change_neighbours(spark):
    vectors = np.random.default_rng(0).normal(size=(900, 7))
    df = spark.createDataFrame(
        pa.table({"vec_id": range(900), "embedding": list(vectors)})
    )
    queries = df.filter(F.col("vec_id") % 10 == 0)
    max_batch_bytes = 30 * 64
    batch_sizes = (
        _assign_query_waves(queries, max_batch_bytes).groupBy("wave").count().collect()
    )
    assert len(batch_sizes) > 3 and max(size for _, size in batch_sizes) <= 30
    index = build_index(df, GraphSettings(shard_rows=100))
    assert (
        recall(
            search(index, queries, max_wave_bytes=max_batch_bytes).collect(),
            vectors,
            10,
        )
        == 1
    )
