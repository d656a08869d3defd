"""Approximate nearest neighbour search by Euclidean distance, using a sharded graph index.

Rows are hash-partitioned on id and vector into bounded-size shards, so a large group of identical
vectors is spread across all shards. The stored index is never shuffled: queries are broadcast in
bounded-size batches (waves), and each shard's top candidates are merged by exact distance.

Each shard's graph is built as in Vamana (Subramanya et al., "DiskANN", 2019). Points are inserted
in batches of increasing size so that search and pruning can be vectorised.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstone.functions.literals import array_literal
from newstone.llm.arrays import (
    lengths_to_offsets,
    changes,
    distinct,
    list_column,
    owners,
    concat_ranges,
)
from newstone.llm.workspace import (
    CheckpointFn,
    Workspace,
    configure_session,
    get_shuffle_partitions,
    store,
)

MAX_WAVE_BYTES = 32 * 1024 * 1024
_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_SHARD_SCHEMA = (
    "dimension int, shard int, vectors binary, ids array<array<long>>, edges binary, "
    "entries array<int>"
)

_BATCH_ROWS = 256


@dataclass(frozen=True)
class GraphSettings:
    """Shard size and graph construction parameters.

    Each point keeps at most ``degree`` of the ``beam`` candidates found by greedy search. A
    candidate is pruned if it is ``relaxation`` times closer to a kept neighbour than to the point.
    """

    shard_rows: int = 16_384
    degree: int = 32
    beam: int = 64
    relaxation: float = 1.2


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    queries = embeddings.filter(F.col("vec_id") % 100 == 0)
    with Workspace(spark) as workspace:
        return search(build_index(embeddings, keep=workspace.store), queries, k=10)


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    keep: CheckpointFn = store,
) -> DataFrame:
    """Build a materialised index over ``vec_id, embedding``, with one row per shard.

    Rows are skipped if the id is null or the vector is null, empty, all zeros or contains a null or
    non-finite value. Identical vectors in a shard share one point. Other columns are ignored.
    """
    spark = configure_session(vectors.sparkSession)

    def build_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        dimension, shard = key
        matrix = _to_matrix(table["embedding"].combine_chunks(), dimension.as_py())
        unique_vectors, point_idx = np.unique(matrix, axis=0, return_inverse=True)
        ids = table["vec_id"].to_numpy()
        order = np.lexsort([ids, point_idx])
        order = order[changes(point_idx[order], ids[order])]
        id_lists = list_column(
            ids[order], lengths_to_offsets(np.bincount(point_idx[order]))
        )
        points = _normalise_to_shard(unique_vectors, unique_vectors)
        graph = Graph.build(points, settings.degree, settings.beam, settings.relaxation)
        return pa.table(
            {
                "dimension": [dimension],
                "shard": [shard],
                "vectors": [unique_vectors.astype("<f8").tobytes()],
                "ids": list_column(id_lists, [0, len(unique_vectors)]),
                "edges": [graph.edges.astype("<i4").tobytes()],
                "entries": [graph.entries],
            }
        )

    # Pin the partition count, or Spark would coalesce these small but compute-heavy partitions.
    sharded = _assign_partitions(vectors, F.lit(settings.shard_rows), "shard")
    key = ["dimension", "shard"]
    shards = sharded.repartition(get_shuffle_partitions(spark), *key).groupBy(key)
    return keep(shards.applyInArrow(build_shard, _SHARD_SCHEMA))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    beam: int = 160,
    max_wave_bytes: int = MAX_WAVE_BYTES,
    keep: CheckpointFn = store,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's approximate ``k`` nearest neighbours.

    Queries use the same schema and validity filter as indexed rows. Self-matches are excluded. The
    score is the exact double-precision distance, with ties broken by the smaller id. Only vectors
    of the same dimension are compared. Rows are deduplicated by id, keeping the minimum distance,
    so duplicate rows do not affect the result. Empty queries or an empty index return no rows.

    The index is scanned once per ``max_wave_bytes`` of queries. Only each task's top ``k`` results
    per query are shuffled.
    """
    spark = configure_session(index.sparkSession)

    def search_waves(waves: DataFrame) -> Iterator[DataFrame]:
        for dimension, wave in waves.select("dimension", "wave").distinct().collect():
            same_dimension = F.col("dimension") == dimension
            table = waves.filter(same_dimension & (F.col("wave") == wave)).toArrow()
            matrix = _to_matrix(table["embedding"].combine_chunks(), dimension)
            broadcast_queries = spark.sparkContext.broadcast(
                (table["vec_id"].to_numpy(), matrix)
            )
            candidates = index.filter(same_dimension).mapInArrow(
                partial(_search_shards, broadcast_queries, k, beam),
                _SEARCH_RESULT_SCHEMA,
            )
            yield _rank_top_k(candidates, k).drop("rank")
            broadcast_queries.destroy()

    with Workspace(spark) as workspace:
        waves = workspace.store(_assign_query_waves(queries, max_wave_bytes))
        return keep(
            _rank_top_k(
                workspace.store_all(search_waves(waves), _SEARCH_RESULT_SCHEMA), k
            )
        )


def _assign_query_waves(queries: DataFrame, max_bytes: int) -> DataFrame:
    """Deduplicate valid queries and assign each to a bounded-size ``wave`` for its dimension."""
    capacity = F.greatest(F.floor(max_bytes / 8 / (F.col("dimension") + 1)), F.lit(1))
    # Size partitions slightly below capacity so that hash skew rarely forces a second wave.
    partitioned = _assign_partitions(queries, capacity * 0.9, "part").distinct()
    row_idx = (
        F.row_number().over(Window.partitionBy("dimension", "part").orderBy("vec_id"))
        - 1
    )
    return partitioned.withColumn(
        "wave", F.xxhash64("part", F.floor(row_idx / capacity))
    ).drop("part")


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _assign_partitions(
    vectors: DataFrame, rows_per_partition: Column, output_column: str
) -> DataFrame:
    """Drop invalid rows and assign hash partitions, sized by the row count of each ``dimension``."""
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(embedding, lambda x: x != 0)
    ).select(
        F.col("vec_id").cast("long"),
        embedding.alias("embedding"),
        F.size(embedding).alias("dimension"),
    )
    n_partitions = _aggregate_by_dimension(
        valid_vectors, F.ceil(F.count("*") / rows_per_partition)
    )
    return valid_vectors.withColumn(
        output_column,
        F.pmod(F.xxhash64("vec_id", "embedding"), n_partitions).cast("int"),
    )


def _aggregate_by_dimension(df: DataFrame, aggregate: Column) -> Column:
    """Collect one aggregate per vector dimension to the driver and return a lookup expression."""
    lookup = dict(df.groupBy("dimension").agg(aggregate).collect())
    keys, values = (
        array_literal(list(items), "array<int>") for items in (lookup, lookup.values())
    )
    return F.try_element_at(F.map_from_arrays(keys, values), F.col("dimension"))


def _search_shards(
    wave: Broadcast, k: int, beam: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` results for each query in a wave, across all shards in a task."""
    top_k: list[list[np.ndarray]] = []
    for batch in batches:
        for i in range(len(batch)):
            shard = {name: batch[name][i] for name in batch.column_names}
            candidates = [*top_k, *_search_single_shard(shard, *wave.value, k, beam)]
            top_k = [_top_k_per_query(*map(np.concatenate, zip(*candidates)), k)]
    yield from (
        pa.record_batch(columns, ["query_id", "vec_id", "score"]) for columns in top_k
    )


def _search_single_shard(
    shard: dict[str, pa.Scalar],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    beam: int,
) -> Iterator[list[np.ndarray]]:
    """Search one shard in query batches and re-rank the candidates by exact distance."""
    vectors = np.frombuffer(shard["vectors"].as_buffer(), "<f8").reshape(
        -1, queries.shape[1]
    )
    edges = np.frombuffer(shard["edges"].as_buffer(), "<i4").reshape(len(vectors), -1)
    graph = Graph(
        _normalise_to_shard(vectors, vectors), edges, shard["entries"].values.to_numpy()
    )
    id_lists = shard["ids"].values
    normalised_queries = _normalise_to_shard(queries, vectors)
    ids = id_lists.flatten().to_numpy()
    n_ids = id_lists.value_lengths().to_numpy()
    id_offsets = lengths_to_offsets(n_ids)
    # Ids that share a point tie on distance, so only the first k + 1 can reach the top k.
    n_ids = np.minimum(n_ids, k + 1)
    for start in range(0, len(queries), _BATCH_ROWS):
        beams = graph.search(
            normalised_queries[start : start + _BATCH_ROWS], max(beam, k + 1)
        )
        query_idx = start + np.nonzero(beams >= 0)[0]
        point_idx = beams[beams >= 0]
        scores = np.repeat(
            np.linalg.norm(vectors[point_idx] - queries[query_idx], axis=1),
            n_ids[point_idx],
        )
        repeated_query_ids = np.repeat(query_ids[query_idx], n_ids[point_idx])
        candidate_ids = ids[concat_ranges(id_offsets[point_idx], n_ids[point_idx])]
        is_not_self = repeated_query_ids != candidate_ids
        yield _top_k_per_query(
            repeated_query_ids[is_not_self],
            candidate_ids[is_not_self],
            scores[is_not_self],
            k,
        )


def _top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Filter the columns to each query's ``k`` nearest distinct ids, at their minimum distance."""
    order = np.lexsort([scores, ids, query_ids])
    order = order[changes(query_ids[order], ids[order])]
    order = order[np.lexsort([scores[order], query_ids[order]])]
    starts = np.flatnonzero(changes(query_ids[order]))
    order = order[
        concat_ranges(starts, np.minimum(np.diff(starts, append=len(order)), k))
    ]
    return [query_ids[order], ids[order], scores[order]]


def _to_matrix(embeddings: pa.Array, dimension: int) -> np.ndarray:
    return embeddings.flatten().to_numpy().reshape(-1, dimension)


def _normalise_to_shard(vectors: np.ndarray, shard_vectors: np.ndarray) -> np.ndarray:
    """Return float32 vectors, centred and scaled so the shard's typical magnitude is about 1."""
    centre = np.median(shard_vectors, axis=0)
    scale = np.median(np.abs(shard_vectors - centre).max(axis=1)) or 1.0
    return np.clip((vectors - centre) / scale, -1e15, 1e15).astype(np.float32)


@dataclass(frozen=True)
class Graph:
    """Directed proximity graph over ``points``. Unused slots in ``edges`` hold self-loops."""

    points: np.ndarray
    edges: np.ndarray
    entries: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, degree: int, beam: int, relaxation: float
    ) -> "Graph":
        """Build a graph over distinct points, with every point reachable from ``entries``."""
        medoid = _squared_norms(points - points.mean(axis=0)).argmin()
        self_loops = np.repeat(
            np.arange(len(points), dtype=np.int32)[:, None], degree, axis=1
        )
        graph = cls(points, self_loops, np.array([medoid]))
        pending = np.random.default_rng(0).permutation(
            np.delete(np.arange(len(points)), medoid)
        )
        n_inserted = 1
        while len(pending):
            batch, pending = np.split(pending, [min(n_inserted, _BATCH_ROWS)])
            graph._prune(batch, graph.search(points[batch], beam), relaxation)
            graph._link_back(batch, relaxation)
            n_inserted += len(batch)
        return cls(points, graph.edges, graph._entries_reaching_all())

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the ``beam`` nearest points found per query, nearest first and padded with -1.

        Beam search repeatedly expands the nearest unexpanded point until none remain in the beam.
        """
        results = np.full((len(queries), beam), -1, np.int32)
        visited = np.zeros((len(queries), len(self.points)), bool)
        # Pack distance, point index and a low "expanded" bit together so one sort orders the beam.
        sentinel = np.iinfo(np.int64).max
        beams = np.full((len(queries), beam), sentinel)
        active = np.arange(len(queries))
        candidates = np.broadcast_to(self.entries, (len(queries), len(self.entries)))
        while len(active):
            row, column = np.nonzero(~visited[active[:, None], candidates])
            query_idx = active[row]
            point_idx = candidates[row, column].astype(np.int64)
            visited[query_idx, point_idx] = True
            distances = _squared_norms(
                self.points[point_idx] - queries[query_idx]
            ).astype(np.float32)
            packed = np.full(candidates.shape, sentinel)
            packed[row, column] = (
                distances.view(np.int32).astype(np.int64) << 32 | point_idx << 1
            )
            beams = np.sort(np.hstack([beams, packed]), axis=1)[:, :beam]
            nearest = (beams & 1).argmin(axis=1)
            is_done = beams[np.arange(len(active)), nearest] & 1 == 1
            finished = beams[is_done]
            results[active[is_done]] = np.where(
                finished == sentinel, -1, (finished & 0xFFFFFFFF) >> 1
            )
            active = active[~is_done]
            beams = beams[~is_done]
            nearest = nearest[~is_done]
            expanded = np.arange(len(active)), nearest
            beams[expanded] |= 1
            candidates = self.edges[(beams[expanded] & 0xFFFFFFFF) >> 1]
        return results

    def _prune(
        self, nodes: np.ndarray, candidates: np.ndarray, relaxation: float
    ) -> None:
        """Connect nodes to their nearest candidates, pruning any much closer to a kept neighbour.

        Candidates that pass the strict rule are selected first, so nearby points cannot displace
        long-range edges between clusters. The relaxed rule then fills the remaining slots.
        """
        rows = np.arange(len(nodes))
        deltas = self.points[candidates] - self.points[nodes, None]
        sq_dists = _squared_norms(deltas)
        dot_products = deltas @ deltas.transpose(0, 2, 1)
        relaxed_dists = np.where(
            (candidates < 0) | (candidates == nodes[:, None]), np.inf, sq_dists
        )
        strict_dists = relaxed_dists.copy()
        for slot in range(self.edges.shape[1]):
            best = strict_dists.argmin(axis=1)
            best = np.where(
                strict_dists[rows, best] < np.inf, best, relaxed_dists.argmin(axis=1)
            )
            has_candidate = np.isfinite(relaxed_dists[rows, best])
            self.edges[nodes, slot] = np.where(
                has_candidate, candidates[rows, best], nodes
            )
            sq_dists_to_best = (
                sq_dists + sq_dists[rows, best, None] - 2 * dot_products[rows, best]
            )
            relaxed_dists[relaxation**2 * sq_dists_to_best <= sq_dists] = np.inf
            strict_dists[sq_dists_to_best <= sq_dists] = np.inf
            relaxed_dists[rows, best] = strict_dists[rows, best] = np.inf

    def _link_back(self, batch: np.ndarray, relaxation: float) -> None:
        """Add reverse edges for a batch, pruning any target that exceeds the maximum degree."""
        degree = self.edges.shape[1]
        sources = np.repeat(batch, degree)
        targets = self.edges[batch].ravel()
        order = np.flatnonzero(sources != targets)
        order = order[np.argsort(targets[order], kind="stable")]
        sources, targets = sources[order], targets[order]
        while len(targets):
            starts = np.flatnonzero(changes(targets))
            nodes = targets[starts]
            counts = np.diff(starts, append=len(targets))
            row = owners(counts)
            column = concat_ranges(0, counts)
            in_round = column <= degree // 2
            reverse_edges = np.repeat(
                nodes[:, None], column[in_round].max() + 1, axis=1
            )
            reverse_edges[row[in_round], column[in_round]] = sources[in_round]
            candidates = np.hstack([self.edges[nodes], reverse_edges])
            is_self_loop = candidates == nodes[:, None]
            candidates = np.take_along_axis(
                candidates, is_self_loop.argsort(1, kind="stable"), 1
            )
            self.edges[nodes] = candidates[:, :degree]
            to_prune = np.flatnonzero((~is_self_loop).sum(axis=1) > degree)
            for start in range(0, len(to_prune), _BATCH_ROWS):
                chunk = to_prune[start : start + _BATCH_ROWS]
                self._prune(nodes[chunk], candidates[chunk], relaxation)
            sources = sources[~in_round]
            targets = targets[~in_round]

    def _entries_reaching_all(self) -> np.ndarray:
        """Return entry points that cover the graph, since pruning can leave points unreachable."""
        visited = np.zeros(len(self.points), bool)
        entries, frontier = [], self.entries
        while len(frontier):
            entries.extend(frontier)
            while len(frontier):
                visited[frontier] = True
                frontier = distinct(self.edges[frontier].ravel())
                frontier = frontier[~visited[frontier]]
            frontier = np.flatnonzero(~visited)[:1]
        return np.array(entries, np.int32)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", vectors, vectors)
