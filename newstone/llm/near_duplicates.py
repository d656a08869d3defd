"""Near-duplicate document detection using HyperMinHash sketches and LSH.

1. Documents with identical shingle sets are collapsed into one node.
2. Nodes that share an LSH band form a star, with the smallest node id as its hub.
3. Each node is compared with up to two of its hubs, which connects duplicates in linear time.
4. Many nodes can share a band without being duplicates, e.g. pages built from one template. These
   are regrouped by prefix filtering: any matching pair must share one of its rarest shingles.
5. Stars that still span several components are split into bounded-size tiles, in which only nodes
   from different components are compared. This loses no connections and avoids shuffling pairs.

Candidate pairs are first filtered on the collision-corrected Jaccard estimate. Texts are joined in
only for nodes that pass, and every edge is verified against the full shingle sets.

In a sketch (Yu and Weber, "HyperMinHash", 2017), the leading bits of a shingle's hash select a
bucket. Each bucket stores its minimum hash as a 16-bit register: the leading-zero count plus one,
followed by the ten bits after the first set bit. An empty bucket holds 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from math import sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstone.llm.arrays import (
    GOLDEN_GAMMA,
    binary_column,
    changes,
    flat_bytes,
    list_column,
    owners,
    concat_ranges,
    splitmix64_mix,
    span_hashes,
    true_runs,
    rebatch_by_key,
)
from newstone.llm.documents import (
    DOCUMENT_KEY,
    attach_results,
    result_column,
    expand_results,
    key_columns,
    key_values,
    keyed_texts,
    row_hash,
    text_or_empty,
)
from newstone.llm.workspace import CheckpointFn, Workspace, configure_session, store
from newstone.operators.components import connected_components, salt
from newstone.operators.groups import MAX_BROADCAST_KEYS, salted_join

BLOCK_NODES = 256
# Regroup a star if more than this many of its nodes would have to be compared with all others.
MAX_OPEN_NODES = 16
# Shingles per unit of node weight, so that long documents count more towards the block size.
_SHINGLES_PER_NODE = 2048
_MISS_PROBABILITY = 2e-6
_ESTIMATE_DEVIATIONS = 5
_TILE_BATCH_ROWS = 256
_DOCUMENTS_PER_FILE = 500_000
_LEFT, _RIGHT = 1, 2
_TILE_COLUMNS = ["tile", "side", "node", "component", "n_shingles"]
# Two members of a star only need to be compared if ``leads`` is true for at least one of them.
_MEMBER_COLUMNS = ["hub", "node", "weight", "component", "leads"]

BUCKET_BITS = 8
N_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
_VALUE_BITS = 52


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents match if the Jaccard similarity of their word shingles is at least ``threshold``."""

    threshold: float = 0.75
    shingle_words: int = 5

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be above 0 and at most 1, and shingles need words"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact comparisons."""
        return Fraction(str(self.threshold)).as_integer_ratio()

    @property
    def band_size(self) -> int:
        """The largest LSH band size that meets ``_MISS_PROBABILITY`` at the threshold, or 1."""
        sizes = range(1, N_BUCKETS + 1)
        miss_rates = {
            size: (1 - self.threshold**size) ** (N_BUCKETS // size) for size in sizes
        }
        return max(
            (size for size in sizes if miss_rates[size] <= _MISS_PROBABILITY), default=1
        )

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to go on to exact verification."""
        stddev = sqrt(self.threshold * (1 - self.threshold) / N_BUCKETS)
        return self.threshold - _ESTIMATE_DEVIATIONS * stddev - 1 / N_BUCKETS


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_near_duplicates(documents)


def find_near_duplicates(
    documents: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    block_nodes: int = BLOCK_NODES,
    keep: CheckpointFn = store,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id, n_shingles, component_id, kept`` per input row.

    ``component_id`` is the smallest id in the connected component, and only that document is
    ``kept``. A text with too few words yields one shingle. A null or blank text yields none and
    matches nothing. Null ids sort last, and ties on id are broken by a hash of the text. Rows with
    the same id and text get the same result. Other columns are ignored. Empty input returns no rows.

    LSH banding and estimation miss a pair right at the threshold a few times in a million, and more
    similar pairs far less often. ``block_nodes`` bounds the work per tile without affecting results.
    """
    groups = _find_duplicate_groups(documents, settings, block_nodes, keep)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    documents: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    keep: CheckpointFn = store,
) -> DataFrame:
    """Return one representative row per near-duplicate group, preserving the input columns."""
    representatives = _find_duplicate_groups(
        documents, settings, BLOCK_NODES, keep
    ).filter(F.col("kept"))
    matched = attach_results(
        documents, representatives.select(*DOCUMENT_KEY).distinct(), "inner"
    )
    dedup_window = Window.partitionBy(*key_values()).orderBy(row_hash(documents))
    ranked = matched.withColumn(matched.columns[-1], F.row_number().over(dedup_window))
    return expand_results(ranked.filter(result_column(ranked) == 1))


def _find_duplicate_groups(
    documents: DataFrame,
    settings: SimilaritySettings,
    block_nodes: int,
    keep: CheckpointFn,
) -> DataFrame:
    spark = configure_session(documents.sparkSession)
    texts = keyed_texts(documents)
    n_files = max(
        spark.sparkContext.defaultParallelism, documents.count() // _DOCUMENTS_PER_FILE
    )
    with Workspace(spark) as sketch_workspace, Workspace(spark, n_files) as workspace:
        sketches = sketch_workspace.store(_build_sketches(documents, settings))
        # Node ids are stable once materialised. The smallest represents each distinct shingle set.
        assignments = _with_group_aggregates(
            sketches.drop("registers"), "digest", component=F.min("node")
        )
        assignments = workspace.store(assignments.drop("digest"))
        duplicates = assignments.filter(F.col("node") != F.col("component"))
        stars = _lsh_stars(
            sketches.join(duplicates, "node", "left_anti"), settings, workspace
        )
        hub_edges = _find_edges(
            _hub_tiles(stars, block_nodes, workspace), sketches, texts, settings
        )
        hub_components = connected_components(hub_edges, workspace.store)

        unresolved_stars = _multi_component_stars(
            _relabel(stars, hub_components), workspace
        )
        unresolved_nodes = sketches.join(unresolved_stars, "node", "left_semi")
        unresolved_nodes = sketch_workspace.store(
            texts.join(unresolved_nodes, DOCUMENT_KEY).dropDuplicates(DOCUMENT_KEY)
        )
        for components in [
            hub_components,
            *_merges(
                unresolved_stars, unresolved_nodes, settings, block_nodes, workspace
            ),
        ]:
            assignments = workspace.store(_relabel(assignments, components))
        return keep(_label_by_first_document(assignments))


def _merges(
    stars: DataFrame,
    nodes: DataFrame,
    settings: SimilaritySettings,
    block_nodes: int,
    workspace: Workspace,
) -> Iterator[DataFrame]:
    """Yield up to two successive component mappings from edges within multi-component stars."""
    is_oversized = F.col("n_open") > MAX_OPEN_NODES
    to_regroup = workspace.store(
        stars.filter(is_oversized).select("node", "component").distinct()
    )
    if not to_regroup.isEmpty():
        prefix_stars = _rare_shingle_stars(
            nodes.join(to_regroup, "node"), settings, workspace
        )
        hub_tiles = _hub_tiles(prefix_stars, block_nodes, workspace).join(nodes, "node")
        yield (
            hub_components := connected_components(
                _find_edges_from_text(hub_tiles, settings), workspace.store
            )
        )
        # A node can be the hub of both an LSH star and a prefix star, so keep their keys distinct.
        prefix_members = prefix_stars.withColumn("hub", F.bitwise_not("hub")).select(
            _MEMBER_COLUMNS
        )
        # Prefix stars cover all matches between regrouped nodes, so other stars can skip those pairs.
        lsh_members = stars.filter(~is_oversized).join(
            to_regroup.toDF("node", "regrouped"), "node", "left"
        )
        lsh_members = lsh_members.withColumn(
            "leads", F.col("regrouped").isNull()
        ).select(_MEMBER_COLUMNS)
        stars = _multi_component_stars(
            _relabel(lsh_members.union(prefix_members), hub_components), workspace
        )
    if not stars.isEmpty():
        tiles = _multi_component_tiles(stars, block_nodes)
        texts = nodes.select(*DOCUMENT_KEY, "text")
        yield connected_components(
            _find_edges(tiles, nodes.drop("text"), texts, settings), workspace.store
        )


def _build_sketches(documents: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Compute a unique ``node`` id, shingle count, set ``digest`` and ``registers`` for each row."""

    @F.arrow_udf("n_shingles long, digest binary, registers binary")
    def sketch_texts(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(texts, settings.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end])
            for start, end in zip(offsets, offsets[1:])
        ]
        registers = sketch(hashes, offsets).ravel()
        registers = binary_column(registers, np.arange(len(offsets)) * N_BUCKETS)
        return pa.StructArray.from_arrays(
            [
                np.diff(offsets),
                pa.array(digests, pa.binary()),
                registers.cast(pa.binary()),
            ],
            ["n_shingles", "digest", "registers"],
        )

    # Texts without words must not match each other, so derive their digest from the document key.
    fallback_digest = F.concat_ws(
        ":", F.lit("document without words"), *DOCUMENT_KEY
    ).cast("binary")
    return (
        documents.select(
            *key_columns(), "doc_id", sketch_texts(text_or_empty()).alias("sketch")
        )
        .select(*DOCUMENT_KEY, "doc_id", "sketch.*")
        .withColumn(
            "digest",
            F.when(F.col("n_shingles") > 0, F.col("digest")).otherwise(fallback_digest),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _lsh_stars(
    nodes: DataFrame, settings: SimilaritySettings, workspace: Workspace
) -> DataFrame:
    """Pair each ``node`` with the ``hub`` of each shared LSH band, including the hub with itself."""

    @F.arrow_udf("array<long>")
    def hash_bands(registers: pa.Array) -> pa.Array:
        keys = band_keys(decode_registers(registers), settings.band_size)
        return list_column(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])

    band = F.explode(hash_bands("registers")).alias("band")
    with Workspace(nodes.sparkSession) as band_workspace:
        bands = band_workspace.store(
            nodes.filter(F.col("n_shingles") > 0).select("node", _node_weight(), band)
        )
        bands = _with_group_aggregates(
            bands, "band", hub=F.min("node"), n_nodes=F.count("*")
        )
        members = bands.filter(F.col("n_nodes") > 1).groupBy("hub", "node", "weight")
        stars = workspace.store(members.agg(F.count("*").alias("n_shared")))
    initial_columns = {
        "component": F.col("node"),
        "hub_component": F.col("hub"),
        "leads": F.lit(True),
    }
    return stars.withColumns(initial_columns)


def _rare_shingle_stars(
    nodes: DataFrame, settings: SimilaritySettings, workspace: Workspace
) -> DataFrame:
    """Use prefix filtering to build stars that cover every matching pair of nodes.

    With shingles ordered rarest first, the overlap of two sets is bounded by the suffix of either
    from their first common shingle. That shingle must therefore be in the larger set's probing
    prefix and in the smaller set's shorter indexing prefix, flagged by ``leads`` (Xiao et al.,
    "Efficient similarity joins", 2008). The hub is the smallest set with that flag. Pages built
    from one template have page-specific shingles in their prefixes, so they share no star.
    """

    @F.arrow_udf("array<long>")
    def hash_shingles(texts: pa.Array) -> pa.Array:
        hashes, offsets = shingle_sets(texts, settings.shingle_words)
        return list_column(hashes.view(np.int64), offsets)

    def can_reach_threshold(other_size: Column) -> Column:
        numerator, denominator = settings.ratio
        return F.col("remaining") * (numerator + denominator) >= numerator * (
            F.col("n_shingles") + other_size
        )

    frequency_window = Window.partitionBy("node").orderBy(F.desc("n_nodes"), "shingle")
    smallest = F.min(
        F.when(F.col("leads"), F.struct("n_shingles", "node", "component"))
    )
    shingle = F.explode(hash_shingles("text")).alias("shingle")
    with Workspace(nodes.sparkSession) as shingle_workspace:
        shingles = shingle_workspace.store(
            nodes.select("node", "component", "n_shingles", shingle)
        )
        prefix_shingles = workspace.store(
            _with_group_aggregates(shingles, "shingle", n_nodes=F.count("*"))
            .filter(F.col("n_nodes") > 1)
            .withColumn("remaining", F.row_number().over(frequency_window).cast("long"))
            .filter(can_reach_threshold(F.col("remaining")))
            .withColumn("leads", can_reach_threshold(F.col("n_shingles")))
        )
        return workspace.store(
            _with_group_aggregates(prefix_shingles, "shingle", smallest=smallest)
            .filter(can_reach_threshold(F.col("smallest.n_shingles")))
            .withColumn("hub", F.col("smallest.node"))
            .withColumn("hub_component", F.col("smallest.component"))
            .groupBy("hub", "hub_component", "node", _node_weight(), "component")
            .agg(F.count("*").alias("n_shared"), F.bool_or("leads").alias("leads"))
        )


def _node_weight() -> Column:
    return F.ceil(F.col("n_shingles") / _SHINGLES_PER_NODE).alias("weight")


def _hub_tiles(stars: DataFrame, block_nodes: int, workspace: Workspace) -> DataFrame:
    """Build tiles comparing each node with its lowest-id hub and its highest-overlap hub."""
    hub = F.struct("hub", "hub_component")
    closest_hub = F.max_by(hub, F.struct("n_shared", -F.col("hub")))
    node_hubs = (
        stars.filter(F.col("component") != F.col("hub_component"))
        .groupBy("node", "weight", "component")
        .agg(F.array_distinct(F.array(F.min(hub), closest_hub)).alias("hubs"))
        .select("node", "weight", "component", F.inline("hubs"))
    )
    members = _with_group_aggregates(
        node_hubs, "hub", n_blocks=F.ceil(F.sum("weight") / block_nodes)
    )
    members = workspace.store(
        members.withColumn("tile", F.xxhash64("hub", _block(F.col("n_blocks"))))
    )
    hubs = members.select("tile", "hub", "hub_component", F.lit(_LEFT)).distinct()
    return members.select(
        "tile", "node", "component", F.lit(_RIGHT).alias("side")
    ).union(hubs)


def _multi_component_stars(stars: DataFrame, workspace: Workspace) -> DataFrame:
    """Return the members of multi-component stars, split into open and closed subsets.

    The closed subset needs no internal comparisons. It is either the star's largest component or
    the nodes with ``leads`` false, whichever is larger. All other nodes are flagged ``is_open``.
    """

    def build_stats(n_nodes: Column, weight: Column, component: Column) -> Column:
        return F.struct(n_nodes, weight, component).cast(
            "struct<n:long,weight:long,largest:long>"
        )

    stars = workspace.store(stars.select(_MEMBER_COLUMNS))
    is_probe_only = ~F.col("leads")
    n_nodes, weight, component = map(F.col, ("n_nodes", "weight", "component"))
    closed_stats = F.greatest(
        F.max(build_stats(n_nodes, weight, component)),
        build_stats(F.sum("n_following"), F.sum("following_weight"), F.lit(None)),
    )
    star_stats = (
        stars.groupBy("hub", component)
        .agg(
            F.count("*").alias("n_nodes"),
            F.sum(weight).alias("weight"),
            F.count_if(is_probe_only).alias("n_following"),
            F.sum(F.when(is_probe_only, weight)).alias("following_weight"),
        )
        .groupBy("hub")
        .agg(
            F.count("*").alias("n_components"),
            (F.sum(n_nodes) - closed_stats["n"]).alias("n_open"),
            (F.sum(weight) - closed_stats["weight"]).alias("open_weight"),
            closed_stats.alias("closed"),
        )
        .filter((F.col("n_components") > 1) & (F.col("n_open") > 0))
    )
    members = salted_join(stars, star_stats, ["hub"], spread_by="node")
    is_open = F.coalesce(component != F.col("closed.largest"), "leads")
    return workspace.store(members.withColumn("is_open", is_open))


def _multi_component_tiles(stars: DataFrame, block_nodes: int) -> DataFrame:
    """Build tiles that compare every open node with every other node in its star.

    A star's nodes are hash-partitioned into blocks, with closed nodes in the last blocks. Each pair
    of blocks, including a block paired with itself, forms a tile unless both blocks are closed.
    """
    is_open, block, other = map(F.col, ("is_open", "block", "other"))
    n_open_blocks, n_closed_blocks = (
        F.ceil(F.col(c) / block_nodes) for c in ("open_weight", "closed.weight")
    )
    block_id = F.when(is_open, _block(n_open_blocks)).otherwise(
        n_open_blocks + _block(n_closed_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_open, n_open_blocks + n_closed_blocks).otherwise(n_open_blocks) - 1,
    )
    side = (
        F.when(block < other, _LEFT)
        .when(block > other, _RIGHT)
        .otherwise(_LEFT | _RIGHT)
    )
    tile = F.xxhash64("hub", F.least(block, other), F.greatest(block, other))
    return (
        stars.withColumn("block", block_id)
        .withColumn("other", F.explode(paired_blocks))
        .select(tile.alias("tile"), "node", "component", side.alias("side"))
    )


def _block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _find_edges(
    tiles: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    settings: SimilaritySettings,
) -> DataFrame:
    """Return enough verified edges ``(a, b)`` to connect the matching components in each tile."""
    with_sketches = _partition_by_tile(
        tiles.join(sketches.drop("doc_id", "digest"), "node")
    )
    candidates = with_sketches.mapInArrow(
        lambda batches: _filter_candidate_rows(batches, settings), with_sketches.schema
    )
    # Collect each document's tiles first so that duplicate input rows cannot multiply them.
    document_tiles = candidates.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct(*_TILE_COLUMNS)).alias("places")
    )
    with_texts = texts.join(document_tiles, DOCUMENT_KEY).dropDuplicates(DOCUMENT_KEY)
    return _find_edges_from_text(
        with_texts.select("text", F.inline("places")), settings
    )


def _find_edges_from_text(tiles: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Like ``_find_edges``, for tiles that already have a ``text`` column."""
    partitioned = _partition_by_tile(tiles.select(*_TILE_COLUMNS, "text"))
    return partitioned.mapInArrow(
        lambda batches: _verify_candidates(batches, settings), "a long, b long"
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    """Repartition by tile and sort deterministically, so that task retries find the same edges."""
    return df.repartition("tile").sortWithinPartitions("tile", "node")


def _candidate_pairs(
    batch: pa.RecordBatch, registers: np.ndarray, settings: SimilaritySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's cross-component candidate pairs, by descending estimated similarity."""
    tile, side, component, sizes = (
        batch[name].to_numpy() for name in ("tile", "side", "component", "n_shingles")
    )
    offsets = np.append(np.flatnonzero(changes(tile)), len(tile)).tolist()
    for start, end in zip(offsets, offsets[1:]):
        if end - start < 2:
            continue
        left, right = (
            start + np.flatnonzero(side[start:end] & bit) for bit in (_LEFT, _RIGHT)
        )
        a, b, estimates = similar_pairs(
            registers[left],
            registers[right],
            sizes[left],
            sizes[right],
            settings.least_estimate,
        )
        order = np.argsort(-estimates, kind="stable")
        a, b = left[a[order]], right[b[order]]
        smaller = np.minimum(sizes[a], sizes[b])
        larger = np.maximum(sizes[a], sizes[b])
        is_candidate = (component[a] != component[b]) & ((side[a] != side[b]) | (a < b))
        is_candidate &= smaller + 1 > settings.threshold * larger
        yield a[is_candidate], b[is_candidate]


def _filter_candidate_rows(
    batches: Iterator[pa.RecordBatch], settings: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Keep rows that belong to at least one candidate pair in their tile."""
    for batch in rebatch_by_key(batches, "tile", _TILE_BATCH_ROWS):
        has_candidate = np.zeros(len(batch), bool)
        for a, b in _candidate_pairs(
            batch, decode_registers(batch["registers"]), settings
        ):
            has_candidate[a] = has_candidate[b] = True
        yield batch.filter(has_candidate)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], settings: SimilaritySettings
) -> Iterator[pa.RecordBatch]:
    """Verify candidates by exact Jaccard similarity, skipping pairs that are already connected."""
    numerator, denominator = settings.ratio
    for batch in rebatch_by_key(batches, "tile", _TILE_BATCH_ROWS):
        hashes, offsets = shingle_sets(batch["text"], settings.shingle_words)
        sets = np.split(hashes, offsets[1:-1])
        component = batch["component"].to_numpy().copy()
        edges = []
        for left, right in _candidate_pairs(batch, sketch(hashes, offsets), settings):
            for a, b in zip(left.tolist(), right.tolist()):
                if component[a] == component[b]:
                    continue
                nearest = sets[b].take(sets[b].searchsorted(sets[a]), mode="clip")
                overlap = int(np.count_nonzero(nearest == sets[a]))
                if (
                    overlap * denominator
                    >= (len(sets[a]) + len(sets[b]) - overlap) * numerator
                ):
                    edges.append((component[a], component[b]))
                    component[component == max(edges[-1])] = min(edges[-1])
        sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
        yield pa.record_batch({"a": sources, "b": targets})


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    """Update merged ``component`` labels. Small mappings are broadcast to avoid a shuffle."""
    merges = components.toDF("component", "merged")
    merges = merges.filter(F.col("component") != F.col("merged"))
    if merges.count() <= MAX_BROADCAST_KEYS:
        joined = df.join(F.broadcast(merges), "component", "left")
    else:
        joined = salted_join(df, merges, ["component"], spread_by="node", how="left")
    return joined.withColumn("component", F.coalesce("merged", "component")).drop(
        "merged"
    )


def _with_group_aggregates(df: DataFrame, key: str, **aggregates: Column) -> DataFrame:
    """Add per-key aggregates to each row, salting the join to spread skewed keys across tasks."""
    df = df.withColumn("salt", salt("node"))
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated = df.groupBy(key).agg(*agg_exprs, F.collect_set("salt").alias("salt"))
    return df.join(
        aggregated.withColumn("salt", F.explode("salt")), [key, "salt"]
    ).drop("salt")


def _label_by_first_document(df: DataFrame) -> DataFrame:
    """Label each component with its first document's id, and flag that document as ``kept``."""
    return _with_group_aggregates(
        df, "component", first=F.min(F.struct(*DOCUMENT_KEY, "doc_id"))
    ).select(
        *DOCUMENT_KEY,
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.struct(*DOCUMENT_KEY) == F.col("first").dropFields("doc_id")).alias("kept"),
    )


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as a flat array and offsets.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``n_words`` words yields one shingle, and a text without words yields none.
    """
    data, offsets = flat_bytes(pc.ascii_lower(texts))
    starts, lengths = true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets
    )
    word_offsets = np.searchsorted(starts, offsets)
    word_counts = np.diff(word_offsets)
    # Zero-pad each text so that short texts still produce a full shingle.
    padded_starts = word_offsets[:-1] + np.arange(len(word_counts)) * (n_words - 1)
    word_hashes = np.zeros(
        len(starts) + (len(word_counts) + 1) * (n_words - 1), np.uint64
    )
    word_hashes[concat_ranges(padded_starts, word_counts)] = span_hashes(
        data, starts, lengths
    )
    hashes = np.zeros(len(word_hashes) - n_words + 1, np.uint64)
    for offset in range(n_words):
        hashes = splitmix64_mix(hashes + word_hashes[offset : offset + len(hashes)])

    sizes = np.maximum(word_counts - n_words + 1, word_counts > 0)
    for start, size in zip(padded_starts.tolist(), sizes.tolist()):
        hashes[start : start + size].sort()
    hashes = hashes[concat_ranges(padded_starts, sizes)]
    text_idx = owners(sizes)
    is_first = changes(hashes, text_idx)
    return hashes[is_first], np.searchsorted(
        text_idx[is_first], np.arange(len(sizes) + 1)
    )


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of HyperMinHash registers for each sorted set of hashes."""
    buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    register_idx = owners(np.diff(offsets)) * N_BUCKETS + buckets
    is_min = changes(register_idx)
    values = hashes[is_min] << np.uint64(BUCKET_BITS) >> np.uint64(64 - _VALUE_BITS)
    fraction, n_bits = np.frexp(np.maximum(values, 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1) * N_BUCKETS, "<u2")
    registers[register_idx[is_min]] = (
        _VALUE_BITS - n_bits + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, N_BUCKETS)


def decode_registers(column: pa.Array) -> np.ndarray:
    """Decode a binary column into a register matrix with one row per sketch."""
    return flat_bytes(column)[0].view("<u2").reshape(-1, N_BUCKETS)


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of registers. The sketches must come from non-empty sets.

    Each empty bucket copies the first non-empty one in its own random probe order (Shrivastava,
    "Optimal densification", 2017), so collision rates reflect similarity even for short texts.
    """
    densified = registers.astype(np.uint64)
    row, bucket = np.nonzero(registers == 0)
    for probes in _densification_order():
        if not len(row):
            break
        source_bucket = probes[bucket]
        value = registers[row, source_bucket]
        densified[row, bucket] = value + ((source_bucket + 1) << 16)
        row, bucket = row[value == 0], bucket[value == 0]
    n_bands = N_BUCKETS // band_size
    keys = np.arange(n_bands, dtype=np.uint64) * GOLDEN_GAMMA
    for offset in range(band_size):
        keys = splitmix64_mix(
            keys + densified[:, offset * n_bands : (offset + 1) * n_bands]
        )
    return keys.view(np.int64)


def similar_pairs(
    left: np.ndarray,
    right: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
    min_similarity: float,
) -> tuple[np.ndarray, ...]:
    """Return left indices, right indices and Jaccard estimates of pairs reaching ``min_similarity``.

    The estimate is the fraction of equal registers among buckets that are non-empty in either
    sketch, corrected for the chance collisions expected between disjoint sets of these sizes.
    """
    left_empty = (left == 0).astype(np.float32)
    right_empty = (right == 0).astype(np.float32)
    n_unused = left_empty @ right_empty.T
    n_equal = _count_true(left[:, None] == right[None]) - n_unused
    n_used = np.maximum(N_BUCKETS - n_unused, 1)
    a, b = np.nonzero(n_equal >= min_similarity * n_used)
    estimates = (
        n_equal[a, b] - expected_register_collisions(left_sizes[a], right_sizes[b])
    ) / n_used[a, b]
    estimates = np.maximum(estimates, 0)
    is_similar = estimates >= min_similarity
    return a[is_similar], b[is_similar], estimates[is_similar]


def expected_register_collisions(
    left_sizes: np.ndarray, right_sizes: np.ndarray
) -> np.ndarray:
    """Return the expected number of equal non-empty registers for two disjoint sets.

    A bucket's minimum is approximately exponentially distributed. Each leading-zero count covers a
    power-of-two interval that the mantissa splits into equal bins. Minima in the same bin collide.
    """
    left_rate = left_sizes / N_BUCKETS
    right_rate = right_sizes / N_BUCKETS
    total_rate = np.maximum(left_rate + right_rate, 1 / N_BUCKETS)
    interval_bounds = 0.5 ** np.arange(32)
    interval_probs = np.diff(np.exp(-total_rate[:, None] * interval_bounds))
    bin_widths = interval_bounds[1:] / (1 << MANTISSA_BITS)
    return (
        N_BUCKETS * left_rate * right_rate / total_rate * (interval_probs @ bin_widths)
    )


def _count_true(flags: np.ndarray) -> np.ndarray:
    """Sum the last axis eight flags at a time; no byte of the partial sums exceeds 32."""
    sums = np.add.reduce(flags.view(np.uint64), axis=-1, keepdims=True)
    return sums.view(np.uint8).sum(axis=-1, dtype=np.int16)


@cache
def _densification_order() -> np.ndarray:
    """Return a matrix whose column b is the probe order for empty bucket b."""
    random_keys = splitmix64_mix(
        np.arange(1, N_BUCKETS**2 + 1, dtype=np.uint64) * GOLDEN_GAMMA
    )
    return np.argsort(random_keys.reshape(N_BUCKETS, N_BUCKETS), axis=0)
