"""K-means on integer-quantized vectors, with distances computed from scalar lookup tables.

After quantization, each dimension has only a few distinct values (levels). Each iteration
precomputes the squared difference between every level and every centroid, so a vector's distances
are the sum of one lookup table row per dimension. All arithmetic is exact, so the result is
independent of partitioning and task completion order.

Vectors are dictionary-encoded into blocks once and are never shuffled. Each iteration shuffles only
one partial sum per task, cluster and dimension.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from math import inf, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.functions.literals import array_literal
from newstone.llm.arrays import lengths_to_offsets
from newstone.llm.documents import result_column, expand_results, unused_column_name
from newstone.llm.workspace import Workspace, configure_session

# A dimension has at most as many levels as a block has vectors, so its codes fit into 16 bits.
BLOCK_VECTORS = 4096
# Process centroids in batches to bound the lookup table size regardless of the cluster count.
_CENTROID_BATCH_SIZE = 16
_BLOCK_SCHEMA = "levels binary, n_levels binary, codes binary"


@dataclass(frozen=True)
class ClusteringSettings:
    """Settings for vector validation, quantization and k-means training.

    A component x is quantized to floor(``scale`` * x). The initial centroids are the vectors with
    the smallest SHA-256 of ``<seed>:<vec_id>``, in hash order.
    """

    dimension: int = 64
    scale: int = 64
    n_clusters: int = 16
    n_rounds: int = 3
    seed: int = 1

    def __post_init__(self):
        if min(self.dimension, self.scale, self.n_clusters) < 1 or self.n_rounds < 0:
            raise ValueError(
                "Dimension, scale and clusters must be positive, rounds not negative"
            )

    def is_usable(self) -> Column:
        """Check that ``embedding`` has the expected length and no null or non-finite components."""
        vector = _vector()
        # array_contains returns null if a component is null, and Spark orders NaN above infinity.
        is_finite = ~F.array_contains(vector, -inf) & (F.array_max(vector) < inf)
        return (F.size(vector) == self.dimension) & is_finite

    def on_grid(self, vectors: pa.Array) -> np.ndarray:
        """Quantize valid vectors into an integer matrix with one row per vector."""
        points = np.floor(vectors.flatten().to_numpy() * self.scale)
        if np.abs(points).max(initial=0) > isqrt((2**63 - 1) // self.dimension) // 2:
            raise ValueError(
                "Squared distances would exceed 64 bits; use a smaller scale"
            )
        return points.astype(np.int64).reshape(-1, self.dimension)

    def blocks(self, vectors: pa.Array) -> Iterator["CodedBlock"]:
        """Quantize and encode valid vectors into blocks of bounded size, preserving order."""
        for offset in range(0, len(vectors), BLOCK_VECTORS):
            yield CodedBlock.of(self.on_grid(vectors.slice(offset, BLOCK_VECTORS)))


@dataclass(frozen=True, eq=False)
class ClusteringResult:
    """The final ``centroids``, and the ``sizes`` and ``inertias`` of their clusters."""

    settings: ClusteringSettings
    centroids: np.ndarray
    sizes: list[int]
    inertias: list[int]

    def assign(self, vectors: DataFrame) -> DataFrame:
        """Return the valid rows with their nearest ``cluster`` and the squared ``distance`` to it.

        Ties go to the lowest cluster index. Duplicate rows and other columns of any type are
        preserved; existing ``cluster`` and ``distance`` columns are overwritten. The result is
        empty if there are no centroids.
        """
        configure_session(vectors.sparkSession)

        @F.arrow_udf("cluster int, distance long")
        def find_nearest_centroid(batch: pa.Array) -> pa.Array:
            assignments = [
                block.nearest(self.centroids) for block in self.settings.blocks(batch)
            ]
            columns = [np.concatenate(chunks) for chunks in zip(*assignments)]
            return pa.StructArray.from_arrays(columns, ["cluster", "distance"])

        valid_df = vectors.filter(
            self.settings.is_usable() & F.lit(len(self.centroids) > 0)
        )
        assigned_df = valid_df.withColumn(
            unused_column_name(valid_df), find_nearest_centroid(_vector())
        )
        assignment = result_column(assigned_df)
        return expand_results(
            assigned_df, cluster=assignment["cluster"], distance=assignment["distance"]
        )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters, with inertia metrics and its centroid's hash."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    model = fit(embeddings)
    serialized_centroids = [
        ",".join(map(str, centroid)) for centroid in model.centroids.tolist()
    ]
    digests = [sha256(text.encode()).hexdigest() for text in serialized_centroids]
    cluster_inertia = array_literal(model.inertias, "array<decimal(38,0)>")[
        F.col("cluster")
    ]
    return model.assign(embeddings).select(
        "vec_id",
        "cluster",
        "distance",
        cluster_inertia.try_cast("long").alias("cluster_inertia"),
        F.lit(str(sum(model.inertias))).try_cast("long").alias("inertia"),
        array_literal(digests, "array<string>")[F.col("cluster")].alias(
            "centroid_sha256"
        ),
    )


def fit(
    vectors: DataFrame, settings: ClusteringSettings = ClusteringSettings()
) -> ClusteringResult:
    """Fit k-means centroids to a DataFrame with ``vec_id`` and ``embedding`` columns.

    Each iteration assigns every vector to its nearest centroid, then updates each centroid to the
    floor of its cluster mean. Empty clusters keep their centroid. Vectors that are null, have the
    wrong length or contain a null or non-finite component are skipped. Rows are not deduplicated,
    and other columns are ignored.

    Initialization picks rows with a null id last and breaks ties on id by the vector. There are
    never more centroids than valid rows, so empty input produces none. The job fails if a component
    is large enough that a squared distance could overflow 64 bits.
    """
    valid_df = vectors.filter(settings.is_usable()).select(
        "vec_id", _vector().alias("embedding")
    )
    sample_hash = F.sha2(
        F.concat(F.lit(f"{settings.seed}:"), F.col("vec_id").cast("string")), 256
    )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (block.as_row() for block in settings.blocks(batch["embedding"]))

    with Workspace(configure_session(vectors.sparkSession)) as workspace:
        initial_df = valid_df.orderBy(sample_hash.asc_nulls_last(), "embedding").limit(
            settings.n_clusters
        )
        centroids = settings.on_grid(initial_df.toArrow()["embedding"].combine_chunks())
        blocks = workspace.store(
            valid_df.select("embedding").mapInArrow(encode_blocks, _BLOCK_SCHEMA)
        )
        sums, sizes, inertias = _cluster_totals(blocks, centroids)
        for _ in range(settings.n_rounds):
            new_centroids, is_nonempty = centroids.copy(), sizes > 0
            new_centroids[is_nonempty] = sums[is_nonempty] // sizes[is_nonempty, None]
            if np.array_equal(new_centroids, centroids):
                break
            centroids = new_centroids
            sums, sizes, inertias = _cluster_totals(blocks, centroids)
    return ClusteringResult(settings, centroids, sizes.tolist(), inertias.tolist())


def _vector() -> Column:
    return F.col("embedding").cast("array<double>")


def _cluster_totals(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute the exact vector sum, size and inertia of each cluster."""
    shape = len(centroids), centroids.shape[1] + 2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for batch in batches:
            for row in batch.to_pylist():
                totals += CodedBlock.from_row(row).totals(centroids)
        flat_indices = np.flatnonzero(totals)
        values = pa.array(totals.ravel()[flat_indices].tolist(), pa.decimal128(38))
        yield pa.record_batch({"cell": flat_indices, "total": values})

    partial_totals = blocks.mapInArrow(
        aggregate_partition, "cell long, total decimal(38,0)"
    )
    totals = np.zeros(shape, object)
    for flat_index, total in partial_totals.groupBy("cell").sum("total").collect():
        totals.flat[flat_index] = int(total)
    return totals[:, :-2], totals[:, -2], totals[:, -1]


@dataclass(frozen=True, eq=False)
class CodedBlock:
    """A block of quantized vectors, dictionary-encoded per dimension.

    ``levels`` concatenates the distinct values of each dimension, ``n_levels`` holds their count
    per dimension, and ``codes`` has one row of dictionary indices per dimension.
    """

    levels: np.ndarray
    n_levels: np.ndarray
    codes: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "CodedBlock":
        levels, codes = zip(
            *[np.unique(values, return_inverse=True) for values in points.T]
        )
        n_levels = np.array([len(dim_levels) for dim_levels in levels], "<i8")
        return cls(
            np.concatenate(levels).astype("<i8"), n_levels, np.array(codes, "<u2")
        )

    @classmethod
    def from_row(cls, row: dict[str, bytes]) -> "CodedBlock":
        levels, n_levels = (
            np.frombuffer(row[name], "<i8") for name in ("levels", "n_levels")
        )
        return cls(
            levels,
            n_levels,
            np.frombuffer(row["codes"], "<u2").reshape(len(n_levels), -1),
        )

    def as_row(self) -> pa.RecordBatch:
        return pa.record_batch(
            {name: [values.tobytes()] for name, values in vars(self).items()}
        )

    def table(self, centroids: np.ndarray) -> np.ndarray:
        """Build the lookup table of squared level-to-centroid differences in each dimension."""
        return np.square(
            self.levels[:, None] - np.repeat(centroids.T, self.n_levels, axis=0)
        )

    def distances(self, centroids: np.ndarray) -> np.ndarray:
        """Compute all squared point-to-centroid distances by summing lookup table rows."""
        lookup_table = self.table(centroids)
        distances = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for level_indices in self._places():
            distances += lookup_table.take(level_indices, axis=0)
        return distances

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid (lowest index on ties) and squared distance."""
        cluster = np.zeros(self.codes.shape[1], np.int32)
        min_distance = np.full(len(cluster), np.iinfo(np.int64).max)
        for offset in range(0, len(centroids), _CENTROID_BATCH_SIZE):
            distances = self.distances(
                centroids[offset : offset + _CENTROID_BATCH_SIZE]
            )
            batch_min = distances.min(axis=1)
            np.copyto(
                cluster,
                offset + distances.argmin(axis=1),
                where=batch_min < min_distance,
            )
            min_distance = np.minimum(min_distance, batch_min)
        return cluster, min_distance

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return one row per cluster with its vector sum, size and inertia within this block."""
        cluster, distance = self.nearest(centroids)
        sums = np.zeros_like(centroids)
        inertias = np.zeros(len(centroids), object)
        for dim_sums, level_indices in zip(sums.T, self._places()):
            np.add.at(dim_sums, cluster, self.levels[level_indices])
        np.add.at(inertias, cluster, distance.astype(object))
        return np.column_stack(
            [sums, np.bincount(cluster, minlength=len(centroids)), inertias]
        )

    def _places(self) -> np.ndarray:
        """Return the index into ``levels`` for each dimension and point."""
        return self.codes + lengths_to_offsets(self.n_levels)[:-1, None]
