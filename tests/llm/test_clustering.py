import math
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newstone.llm.clustering import (
    BLOCK_VECTORS,
    ClusteringSettings,
    CodedBlock,
    embedding_clusters,
    fit,
)
from newstone.plain_sql import get_statement_path
from tests.support import assert_same_table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def reference_k_means(
    rows: list[tuple], settings: ClusteringSettings
) -> tuple[list[list[int]], list[tuple]]:
    """Return the centroids and each row's (id, cluster, squared distance), by brute force."""
    points = np.array(
        [[math.floor(settings.scale * x) for x in vector] for _, vector in rows]
    )
    hashes = [
        sha256(f"{settings.seed}:{vec_id}".encode()).hexdigest() for vec_id, _ in rows
    ]
    order = sorted(
        range(len(rows)), key=lambda i: (rows[i][0] is None, hashes[i], rows[i][1])
    )
    centroids = points[order[: settings.n_clusters]]
    for _ in range(settings.n_rounds):
        nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for cluster in set(nearest):
            cluster_points = points[nearest == cluster]
            centroids[cluster] = cluster_points.sum(axis=0) // len(cluster_points)
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assignments = [
        (vec_id, dists.argmin(), dists.min())
        for (vec_id, _), dists in zip(rows, distances)
    ]
    return centroids.tolist(), [
        (vec_id, int(cluster_id), int(distance))
        for vec_id, cluster_id, distance in assignments
    ]


def test_lookup_table_returns_squared_distances():
    rng = np.random.default_rng(0)
    points = rng.integers(-3, 3, (500, 7))
    centroids = rng.integers(-4, 4, (40, 7))
    points[0, 0] = 10**8
    block = CodedBlock.from_row(CodedBlock.of(points).as_row().to_pylist()[0])
    expected = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert block.table(centroids).shape == (7 * 6 + 1, 40)
    assert (block.distances(centroids) == expected).all()
    assert (block.nearest(centroids)[0] == expected.argmin(axis=1)).all()


def test_sample_matches_reference_k_means_and_sql(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    rows = list(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    result = embedding_clusters(spark, sample_dir)
    _, assignments = reference_k_means(rows, ClusteringSettings())
    assert sorted(row[:3] for row in result.collect()) == sorted(assignments)
    with duckdb.connect() as conn:
        conn.register("embeddings", table)
        expected = conn.sql(
            get_statement_path(embedding_clusters).read_text()
        ).to_arrow_table()
    assert_same_table(result.toArrow(), expected)


def test_multiple_blocks_with_duplicates_match_reference_k_means(spark):
    vectors = np.random.default_rng(1).normal(size=(5 * BLOCK_VECTORS, 5))
    vectors[::3] = vectors[0]
    settings = ClusteringSettings(
        dimension=5, scale=4, n_clusters=20, n_rounds=2, seed=7
    )
    table = pa.table({"vec_id": range(len(vectors)), "embedding": list(vectors)})
    df = spark.createDataFrame(table).repartition(2)
    centroids, assignments = reference_k_means(
        list(enumerate(vectors.tolist())), settings
    )
    model = fit(df, settings)
    assert model.centroids.tolist() == centroids
    assert sorted(model.assign(df).drop("embedding").collect()) == assignments
    assert sum(model.sizes) == len(vectors)
    assert sum(model.inertias) == sum(distance for *_, distance in assignments)


def test_ignores_invalid_vectors_and_keeps_empty_cluster_centroid(spark):
    valid_rows = [(1, [0.0, 0.0]), (1, [0.0, 0.0]), (2, [-0.5, 1e6]), (2, [-1.5, 1e6])]
    valid_rows.append((None, [3.0, 0.0]))
    invalid_vectors = [
        None,
        [],
        [1.0],
        [math.nan, 1.0],
        [1.0, math.inf],
        [-math.inf, 1.0],
        [None, 1.0],
    ]
    df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, 10)], VECTOR_SCHEMA
    )
    df = df.withColumns(
        {name: F.lit("x") for name in ("cluster", "distance", "cell", "a.b")}
    )
    for n_clusters in (2, 16):
        settings = ClusteringSettings(dimension=2, scale=1, n_clusters=n_clusters)
        centroids, assignments = reference_k_means(valid_rows, settings)
        model = fit(df, settings)
        actual = model.assign(df).select("vec_id", "cluster", "distance").collect()
        assert model.centroids.tolist() == centroids
        assert sorted(map(tuple, actual), key=str) == sorted(assignments, key=str)
    assert sorted(model.sizes) == [0, 1, 1, 1, 2]


def test_empty_input_returns_no_rows(spark, output_dir):
    spark.createDataFrame([], VECTOR_SCHEMA).write.parquet(
        f"{output_dir}/embeddings.parquet"
    )
    assert embedding_clusters(spark, output_dir).collect() == []


def test_raises_when_distance_overflows_int64():
    with pytest.raises(ValueError, match="smaller scale"):
        ClusteringSettings(dimension=1).on_grid(pa.array([[1e30]]))
