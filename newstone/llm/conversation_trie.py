"""Build a trie of shared conversation prefixes from sorted shards and a broadcast skeleton trie.

Each conversation is encoded as a path with one fixed-size step per turn, so no text is shuffled.
Paths are range-partitioned into shards, and the trie of the shard boundaries (the skeleton) is
broadcast. A node's conversations are contiguous in path order, so a non-skeleton node belongs to
one shard, which computes it in a single pass. For a skeleton node, identified by ``joint``, each
shard emits partial aggregates that are then summed. Anything that must be counted only once is
counted by the shard holding the node's last conversations.

Shard boundaries include the conversation id to handle skew: a prefix or a whole conversation
shared by a third of the corpus is spread over a third of the shards.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newstone.llm.documents import text_or_empty
from newstone.llm.workspace import (
    CheckpointFn,
    Workspace,
    configure_session,
    get_shuffle_partitions,
    store,
)

CONVERSATIONS_PER_SHARD = 500_000
MAX_SHARDS = 16_384
# Boundary paths are truncated to keep the broadcast skeleton within this size.
MAX_SKELETON_NODES = 1 << 20
_SAMPLES_PER_SHARD = 32

# A step is a truncated SHA-256 of the role and text, followed by the text's word count.
_DIGEST_BYTES = 16
STEP_BYTES = _DIGEST_BYTES + 4
_WORD = r"[^\x20\x09-\x0D]+"
_MIN_ID_SENTINEL = -(2**63)
_BATCH_ROWS = 4096

_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", *_COUNT_COLUMNS, "ends_sha256")
# Shard output: complete nodes, partial skeleton nodes, and chunks of ids ending at a skeleton node.
_REPORT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("joint", "parent_joint", *NODE_COLUMNS[:-1])]
    + [("ends_sha256", pa.string()), ("ends", pa.string())]
)
_DIGEST_SCHEMA = pa.schema([("joint", pa.int64()), ("ends_sha256", pa.string())])
_EMPTY_SHA256 = sha256().hexdigest()


def prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    n_shards: int | None = None,
    max_skeleton_nodes: int = MAX_SKELETON_NODES,
    checkpoint: CheckpointFn = store,
) -> DataFrame:
    """Return one row per distinct conversation prefix in ``conv_id, turn, role, text``.

    A node is identified by its smallest ``conv_id`` and its ``depth``; the root has depth 0 and a
    null ``parent_conv_id``. ``n_convs`` and ``n_children`` count its conversations and children.
    ``n_leaves`` counts the leaves in its subtree, and ``saved_tokens`` the words saved in that
    subtree by deduplicating shared turns. ``ends_sha256`` is the hash of the ascending,
    comma-separated ids of the conversations that end at the node.

    Turns are ordered by ``turn``, nulls first, with ties broken by a hash of role and text. A null
    role or text is treated as empty, and duplicate rows are separate turns. Rows with a null
    ``conv_id`` and any other columns are ignored. ``conv_ids`` may list additional conversations
    with no turns. The result is empty if there are no conversations. Texts may be of any length;
    a conversation uses ``STEP_BYTES`` of a single task's memory per turn. ``n_shards`` and
    ``max_skeleton_nodes`` do not affect the result.
    """
    spark = configure_session(turns.sparkSession)
    with Workspace(spark) as workspace:
        paths = workspace.store(_conversation_paths(turns, conv_ids))
        skeleton = Skeleton.of(
            _sample_shard_boundaries(paths, n_shards, max_skeleton_nodes)
        )
        reports = workspace.store(_shard_reports(paths, skeleton))
        skeleton_nodes = workspace.store(
            _merge_partial_nodes(reports.where(F.col("joint").isNotNull()))
        )
        local_nodes = reports.where(F.col("joint").isNull()).select(
            skeleton_nodes.columns
        )
        parents = skeleton_nodes.select("joint", "conv_id").toDF(
            "parent_joint", "joint_conv_id"
        )
        return checkpoint(
            local_nodes.union(skeleton_nodes)
            .join(F.broadcast(parents), "parent_joint", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "joint_conv_id"))
            .select(*NODE_COLUMNS)
        )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn; both are null for the root.

    The result represents every conversation, with each shared prefix stored only once.
    """
    depth = F.row_number().over(
        Window.partitionBy("conv_id").orderBy("turn", _encode_turn())
    )
    text_columns = [text_or_empty(name).alias(name) for name in ("role", "text")]
    numbered_turns = turns.dropna(subset="conv_id").select(
        "conv_id", depth.alias("depth"), *text_columns
    )
    return nodes.join(numbered_turns, ["conv_id", "depth"], "left")


def _encode_turn() -> Column:
    """Encode a turn as a fixed-size path step, in hexadecimal."""
    role = text_or_empty("role")
    text = text_or_empty()
    digest = F.sha2(F.concat_ws(":", F.length(role), role, text), 256)
    n_words_hex = F.hex(F.regexp_count(text, F.lit(_WORD)))
    return F.concat(
        F.substring(digest, 1, 2 * _DIGEST_BYTES), F.lpad(n_words_hex, 8, "0")
    )


def _conversation_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Concatenate each conversation's encoded turns into a binary ``path``."""
    conv_id = F.col("conv_id").cast("long")
    steps = turns.select(
        conv_id, F.struct("turn", _encode_turn().alias("step")).alias("turn")
    )
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select(conv_id), allowMissingColumns=True)
    path = F.unhex(F.array_join(F.sort_array(F.collect_list("turn"))["step"], ""))
    return steps.dropna(subset="conv_id").groupBy("conv_id").agg(path.alias("path"))


def _sample_shard_boundaries(
    paths: DataFrame, n_shards: int | None, max_skeleton_nodes: int
) -> list[tuple[bytes, int]]:
    """Pick a (path, id) lower bound for every shard but the first, using a bounded sample.

    A truncated boundary sorts before all paths that start with it, so every shard contains the
    conversation its boundary was sampled from.
    """
    n_paths = paths.count()
    default_n_shards = max(
        get_shuffle_partitions(paths.sparkSession),
        ceil(n_paths / CONVERSATIONS_PER_SHARD),
    )
    n_shards = min(n_shards or default_n_shards, MAX_SHARDS)
    n_samples = n_shards * _SAMPLES_PER_SHARD
    max_bytes = max_skeleton_nodes // n_shards * STEP_BYTES
    is_sampled = F.pmod(F.xxhash64("conv_id"), F.lit(max(n_paths // n_samples, 1))) == 0
    conv_id = F.when(F.length("path") < max_bytes, F.col("conv_id")).otherwise(
        _MIN_ID_SENTINEL
    )
    boundary = F.struct(F.substring("path", 1, max_bytes), conv_id).alias("splitter")
    lower_bounds = (
        paths.where(is_sampled)
        .select(boundary)
        .limit(4 * n_samples)
        .withColumn("shard", F.ntile(n_shards).over(Window.orderBy("splitter")))
        .where(F.col("shard") > 1)
        .groupBy("shard")
        .agg(F.min("splitter"))
    )
    return [(bytes(path), first_id) for _, (path, first_id) in lower_bounds.collect()]


@dataclass(frozen=True, eq=False)
class Skeleton:
    """The trie of shard boundaries.

    ``starts`` holds each shard's lower bound, and ``joints`` the node ids along that bound's path.
    """

    starts: list[tuple[bytes, int]]
    joints: list[np.ndarray]

    @classmethod
    def of(cls, boundaries: Iterable[tuple[bytes, int]]) -> "Skeleton":
        """Build the skeleton, assigning node ids in path order starting with 0 for the root."""
        starts = sorted({(b"", _MIN_ID_SENTINEL), *boundaries})
        node_ids, n_nodes = [np.zeros(1, np.int64)], 1
        for (prev_path, _), (path, _) in zip(starts, starts[1:]):
            prefix_length = _common_prefix_length(prev_path, path)
            new_ids = n_nodes + np.arange(len(path) // STEP_BYTES - prefix_length)
            node_ids.append(
                np.concatenate([node_ids[-1][: prefix_length + 1], new_ids])
            )
            n_nodes += len(new_ids)
        return cls(starts, node_ids)

    def shard_of(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self.starts, (path, conv_id)) - 1

    def joints_on(self, path: bytes, shard: int) -> list[int]:
        """Return the ids of the nodes that a path shares with a shard's lower bound, root first.

        The list is empty if ``shard`` is one past the last shard.
        """
        if shard == len(self.starts):
            return []
        return self.joints[shard][
            : _common_prefix_length(path, self.starts[shard][0]) + 1
        ].tolist()


def _shard_reports(paths: DataFrame, skeleton: Skeleton) -> DataFrame:
    """Range-partition the paths, then sort and traverse each shard in its own task."""
    skeleton_broadcast = paths.sparkSession.sparkContext.broadcast(skeleton)

    @F.arrow_udf("int")
    def assign_shard(paths: pa.Array, conv_ids: pa.Array) -> pa.Array:
        shards = map(
            skeleton_broadcast.value.shard_of, paths.to_pylist(), conv_ids.to_pylist()
        )
        return pa.array(list(shards), pa.int32())

    def traverse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_iter_rows(batches), itemgetter(0)):
            yield from _to_record_batches(
                traverse_shard(
                    skeleton_broadcast.value, shard, (row[1:] for row in rows)
                ),
                _REPORT_SCHEMA,
            )

    return (
        paths.select(assign_shard("path", "conv_id").alias("shard"), "path", "conv_id")
        .repartitionById(len(skeleton.starts), "shard")
        .sortWithinPartitions("path", "conv_id")
        .mapInArrow(traverse_partition, from_arrow_schema(_REPORT_SCHEMA))
    )


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge the per-shard partial aggregates into one row per skeleton node."""
    # Partial SHA-256 hashes cannot be merged, so stream each node's id chunks through one task.
    digests = (
        partial_nodes.dropna(subset="ends")
        .repartition("joint")
        .sortWithinPartitions("joint", "conv_id")
        .select("joint", "ends")
        .mapInArrow(
            lambda batches: _to_record_batches(_digests(batches), _DIGEST_SCHEMA),
            from_arrow_schema(_DIGEST_SCHEMA),
        )
    )
    return (
        partial_nodes.drop("ends")
        .unionByName(digests, allowMissingColumns=True)
        .groupBy("joint")
        .agg(
            *[F.min(name).alias(name) for name in ("parent_joint", *NODE_COLUMNS[:3])],
            *[F.sum(name).alias(name) for name in _COUNT_COLUMNS],
            F.coalesce(F.max("ends_sha256"), F.lit(_EMPTY_SHA256)).alias("ends_sha256"),
        )
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for node_id, chunks in groupby(_iter_rows(batches), itemgetter(0)):
        digest = sha256()
        for index, (_, ending_ids) in enumerate(chunks):
            digest.update(f",{ending_ids}".encode() if index else ending_ids.encode())
        yield {"joint": node_id, "ends_sha256": digest.hexdigest()}


def traverse_shard(
    skeleton: Skeleton, shard: int, paths: Iterable[tuple[bytes, int]]
) -> Iterator[dict]:
    """Yield reports for a shard's sorted (path, id) pairs, keeping only one path's nodes open."""
    stack: list[_OpenNode] = []
    prev_path = b""
    for path, conv_id in paths:
        n_shared_nodes = _common_prefix_length(prev_path, path) + 1
        while len(stack) > n_shared_nodes:
            yield from stack.pop().close()
        # Nodes on the next shard's boundary path have more conversations in that shard.
        next_shard_node_ids = skeleton.joints_on(path, shard + 1)
        node_ids = max(skeleton.joints_on(path, shard), next_shard_node_ids, key=len)
        for depth in range(len(stack), len(path) // STEP_BYTES + 1):
            step = path[max(depth - 1, 0) * STEP_BYTES : depth * STEP_BYTES]
            node_args = (
                stack[-1] if stack else None,
                int.from_bytes(step[_DIGEST_BYTES:]),
                conv_id,
            )
            if depth < len(node_ids):
                stack.append(
                    _PartialSkeletonNode(
                        *node_args,
                        node_ids[depth],
                        ends_here=depth >= len(next_shard_node_ids),
                    )
                )
            else:
                stack.append(_OpenNode(*node_args))
        yield from stack[-1].end(conv_id)
        prev_path = path
    while stack:
        yield from stack.pop().close()


class _OpenNode:
    """Aggregation state for a shard-local node while its conversations are being read."""

    joint: int | None = None
    # Whether this shard holds the node's last conversations, and therefore counts the node itself.
    ends_here = True

    def __init__(self, parent: "_OpenNode | None", n_words: int, conv_id: int):
        self.parent = parent
        self.n_words = n_words
        self.conv_id = conv_id
        self.depth = parent.depth + 1 if parent else 0
        self.n_convs = self.n_children = self.n_leaves = self.saved_tokens = 0
        self._digest = sha256()
        self._children: list[dict] = []

    def end(self, conv_id: int) -> Iterable[dict]:
        """Record a conversation that ends at this node.

        These arrive in ascending id order, before any conversation that continues past the node.
        """
        self._digest.update(b",%d" % conv_id if self.n_convs else b"%d" % conv_id)
        self.n_convs += 1
        return ()

    def close(self) -> Iterator[dict]:
        """Roll this node's aggregates up into its parent and return the completed reports."""
        self.saved_tokens += (self.n_convs - self.ends_here) * self.n_words
        self.n_leaves += self.ends_here and not self.n_children
        if parent := self.parent:
            parent.conv_id = min(parent.conv_id, self.conv_id)
            parent.n_convs += self.n_convs
            parent.n_children += self.ends_here
            parent.n_leaves += self.n_leaves
            parent.saved_tokens += self.saved_tokens
        report = {
            name: getattr(self, name)
            for name in ("joint", "conv_id", "depth", *_COUNT_COLUMNS)
        }
        return self._reports(report | {"parent_joint": parent and parent.joint})

    def _reports(self, report: dict) -> Iterator[dict]:
        """Emit child reports and buffer this one until the parent's smallest ``conv_id`` is known.

        If the parent is a skeleton node, emit the report immediately; that id is joined in later.
        """
        for child in self._children:
            yield child | {"parent_conv_id": self.conv_id}
        report["ends_sha256"] = self._digest.hexdigest()
        if self.parent.joint is None:
            self.parent._children.append(report)
        else:
            yield report


class _PartialSkeletonNode(_OpenNode):
    """Partial aggregation state for a skeleton node within one shard."""

    def __init__(
        self,
        parent: _OpenNode | None,
        n_words: int,
        conv_id: int,
        joint: int,
        ends_here: bool,
    ):
        super().__init__(parent, n_words, conv_id)
        self.joint, self.ends_here = joint, ends_here
        self._ends: list[int] = []

    def end(self, conv_id: int) -> Iterable[dict]:
        self.n_convs += 1
        self._ends.append(conv_id)
        return [self._run()] if len(self._ends) == _BATCH_ROWS else ()

    def _reports(self, report: dict) -> Iterator[dict]:
        yield report
        if self._ends:
            yield self._run()

    def _run(self) -> dict:
        ending_ids, self._ends = self._ends, []
        return {
            "joint": self.joint,
            "conv_id": ending_ids[0],
            "ends": ",".join(map(str, ending_ids)),
        }


def _common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two paths, in steps."""
    n_bytes = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:n_bytes]) ^ int.from_bytes(right[:n_bytes])
    return (8 * n_bytes - diff_bits.bit_length()) // (8 * STEP_BYTES)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
