"""Co-mention graph of the organisations in financial articles.

The graph algorithms are implemented as joins and aggregations, checkpointed between iterations.
"""

import math
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.numbers import mean_tone, pooled_sums, tone_sums
from newstone.functions.text import list_names
from newstone.operators.articles import filter_financial, tone_within
from newstone.operators.groups import MAX_SALTS, salted_join
from newstone.session import materialize, ship_library
from newstone.sources.inputs import DataDir

STEPS_PER_CHECKPOINT = 4
WORD_BITS = 64
MODULARITY_TOLERANCE = 0.0005
MEMBERSHIPS_PER_BLOCK = 250_000
_CANDIDATE_COMMUNITY_SCHEMA = (
    "rank long, strength long, own long, offer long, volume long, links long"
)


def organisation_centrality(
    spark: SparkSession, data_dir: DataDir, *, tolerance: float = 0.01
) -> DataFrame:
    """Compute each organisation's weighted PageRank in the co-mention graph.

    ``n_links`` is its degree (distinct neighbours) and ``strength`` is its weighted degree (total
    co-mentions).
    """
    articles = filter_financial(Corpus(spark, data_dir).articles)
    with CoMentions(articles, list_names("v2organizations")) as graph:
        scores = graph.page_rank(tolerance=tolerance)
    centrality = scores.join(graph.neighbour_counts(), "node")
    return centrality.select(
        F.col("node").alias("organisation"), "n_links", "strength", "score"
    )


def organisation_communities(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    tolerance: float = MODULARITY_TOLERANCE,
    seed: int = 0,
) -> DataFrame:
    """Detect communities of frequently co-mentioned organisations and compute their mean tone.

    Returns one row per organisation with at least one co-mention. Each community is named after
    its highest-strength member, and its tone is the mean over all member mentions, excluding null
    and outlier tones. Iteration stops when modularity improves by less than ``tolerance``.
    """
    articles = filter_financial(Corpus(spark, data_dir).articles)
    names = list_names("v2organizations")
    mention_stats = (
        articles.select(
            F.when(tone_within(), F.col("tone")).alias("tone"), "v2organizations"
        )
        .withColumn("node", F.explode(names))
        .groupBy("node")
        .agg(F.count("*").alias("n_rows"), *tone_sums())
    )
    graph = CoMentions(articles, names)
    members = materialize(
        graph.communities(tolerance, seed).join(mention_stats, "node")
    )
    communities = (
        members.groupBy("community")
        .agg(
            F.min_by("node", F.struct(-F.col("strength"), "node")).alias("name"),
            F.count("*").alias("community_size"),
            F.sum("n_rows").alias("community_mentions"),
            *pooled_sums(),
        )
        .withColumn("community_tone", mean_tone())
        .drop("n_articles", "tone_sum")
    )
    return salted_join(members, communities, ["community"], spread_by="node").select(
        F.col("node").alias("organisation"),
        "n_rows",
        mean_tone().alias("avg_tone"),
        F.col("name").alias("community"),
        "community_size",
        "community_mentions",
        "community_tone",
    )


class CoMentions:
    """Undirected graph of names, with edges weighted by the number of rows that list both names.

    Edges are never materialized, because a list of k names produces O(k^2) of them. The graph is
    stored in bipartite form, as memberships of names in distinct lists, and values propagate from
    names to lists and back. Memberships are salted to avoid join skew, even for a name that appears
    in a third of all lists.

    When used as a context manager, it caches the memberships partitioned by join key, so that
    ``page_rank`` does not reshuffle them for the join on every iteration.
    """

    def __init__(self, df: DataFrame, names: Column):
        name_lists = (
            df.groupBy(F.array_sort(names).alias("names"))
            .agg(F.count("*").alias("weight"))
            .filter(F.size("names") > 1)
        )
        memberships = materialize(
            name_lists.withColumn("list_id", F.monotonically_increasing_id())
            .withColumn("salt", F.spark_partition_id() % MAX_SALTS)
            .withColumn("size", F.size("names"))
            .select(
                "list_id", "salt", "size", "weight", F.explode("names").alias("node")
            )
        )
        # Assign consecutive ids to nodes with the same longest list to keep the bitmaps dense.
        self.nodes = materialize(
            memberships.groupBy("node")
            .agg(
                F.collect_set("salt").alias("salts"),
                F.sum(F.col("weight") * (F.col("size") - 1)).alias("strength"),
                F.max(F.struct("size", "list_id")).alias("longest"),
                F.count("*").alias("n_lists"),
            )
            .repartition("longest")
            .sortWithinPartitions("longest")
            .withColumn("number", F.monotonically_increasing_id())
        )
        self.memberships = memberships.repartition("node", "salt")

    def __enter__(self) -> "CoMentions":
        self.memberships.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self.memberships.unpersist()

    def neighbour_counts(self) -> DataFrame:
        """Return the exact degree of each node as ``n_links``.

        Neighbours in a node's longest list are counted from the list size, and the rest from a
        bitmap union of its other lists. A long list is therefore only replicated to members that
        have a longer one, and that join is salted to distribute the work across tasks.
        """
        word = F.call_function("div", "number", F.lit(WORD_BITS))
        bit_offset = (F.col("number") % WORD_BITS).cast("int")
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
        members = materialize(self._on_memberships(self.nodes.drop("n_lists")))
        bitmaps = members.groupBy("list_id", word.alias("word")).agg(
            F.bit_or(mask).alias("bits")
        )
        other_memberships = members.filter(F.col("list_id") != F.col("longest.list_id"))
        neighbour_bitmaps = (
            salted_join(other_memberships, bitmaps, ["list_id"], spread_by="node")
            .groupBy("node", F.col("longest.list_id").alias("list_id"), "word")
            .agg(F.bit_or("bits").alias("reached"))
        )
        extra_neighbours = F.col("reached").bitwiseAND(
            F.bitwise_not(F.zeroifnull("bits"))
        )
        return (
            neighbour_bitmaps.join(bitmaps, ["list_id", "word"], "left")
            .select("node", F.bit_count(extra_neighbours).alias("n_links"))
            .union(self.nodes.select("node", F.col("longest.size") - 1))
            .groupBy("node")
            .agg(F.sum("n_links").alias("n_links"))
        )

    def page_rank(self, damping: float = 0.85, tolerance: float = 0.01) -> DataFrame:
        """Return each node's ``strength`` and weighted PageRank ``score``, scaled to a mean of 1.

        The graph is undirected, so Chebyshev acceleration applies and converges in a third of the
        steps of power iteration. Iteration stops when no node's residual exceeds
        ``tolerance * (1 - damping)``, which bounds each score's relative error by ``tolerance``.
        """
        reset_prob = 1 - damping
        score = F.col("score")
        previous = F.col("previous")
        updated = F.col("implied")
        (mean_strength,) = self.nodes.agg(F.avg("strength")).first()
        initial_score = reset_prob + damping * F.col("strength") / (mean_strength or 1)
        state = self.nodes.withColumns(
            {"score": initial_score, "previous": initial_score}
        )

        contribution = score / F.col("strength")
        neighbour_sum = (
            F.sum(contribution).over(Window.partitionBy("list_id")) - contribution
        )
        momentum = 1.0
        for step in count(1):
            state = (
                self._on_memberships(state)
                .withColumn("inflow", F.col("weight") * neighbour_sum)
                .groupBy("node", "strength", score, previous)
                .agg(
                    F.collect_set("salt").alias("salts"),
                    (reset_prob + damping * F.sum("inflow")).alias("implied"),
                )
                .withColumns(
                    {
                        "score": previous + momentum * (updated - previous),
                        "previous": score,
                    }
                )
            )
            momentum = 1 / (1 - damping**2 * (2 if step == 1 else momentum) / 4)
            if step % STEPS_PER_CHECKPOINT == 0:
                state = materialize(state)
                if state.filter(
                    F.abs(updated - previous) > tolerance * reset_prob
                ).isEmpty():
                    return state.select("node", "strength", updated.alias("score"))

    def communities(
        self,
        tolerance: float = MODULARITY_TOLERANCE,
        seed: int = 0,
        block_size: int = MEMBERSHIPS_PER_BLOCK,
    ) -> DataFrame:
        """Return each node's ``strength`` and ``community``, using label propagation over lists.

        Each list gives a member two candidates: its current community and the largest other
        community in the list. A node picks the candidate with the highest modularity gain (edge
        weight above that expected by chance), which stops hubs from merging the whole graph.
        Neighbours updated simultaneously would just swap labels, so in each step only half of the
        nodes may move to a community whose representative (``founder``) has a lower rank.
        Iteration stops when two consecutive steps improve modularity by less than ``tolerance``,
        and the best assignment is returned.

        Lists are grouped once into blocks of about ``block_size`` memberships, which does not
        affect the result. Each step sends a node's label once per block rather than once per list,
        and candidates are pre-aggregated per block.
        """
        ship_library(self.nodes.sparkSession)
        totals = self.nodes.agg(F.sum("strength"), F.sum("n_lists")).first()
        total_strength, n_memberships = (total or 1 for total in totals)
        # Rank by strength, then name, so representatives can be compared by a single number.
        ranked = materialize(
            self.nodes.select("node", "strength", "salts")
            .orderBy("strength", "node")
            .withColumn("rank", F.monotonically_increasing_id())
        )
        blocks = materialize(
            self._blocks(ranked, math.ceil(n_memberships / block_size))
        )
        nodes = materialize(
            blocks.select("block", F.explode(F.array_distinct("ranks")).alias("rank"))
            .groupBy("rank")
            .agg(F.collect_list("block").alias("blocks"))
            .join(ranked.drop("salts"), "rank")
        )

        strength, current, candidate, best = map(
            F.col, ("strength", "own", "offer", "best")
        )
        others_volume = F.col("volume") - F.when(
            candidate == current, strength
        ).otherwise(0)
        gain = F.col("links") - strength / total_strength * others_volume
        node_score = F.sum(
            F.when(candidate == current, gain - strength * strength / total_strength)
        )

        state = nodes.withColumn("founder", F.col("rank"))
        best_modularities = [-math.inf] * 2
        best_state = state
        try:
            for step in count():
                is_active = (
                    F.pmod(F.hash(F.lit(seed + step // 2), "node"), 2) == step % 2
                )
                can_move = (best > current) | (is_active & F.lit(step > 0))
                next_state = materialize(
                    _candidate_communities(blocks, state)
                    .groupBy("rank")
                    .agg(
                        F.max(F.struct(gain, candidate))["offer"].alias("best"),
                        F.first(current).alias("own"),
                        node_score.alias("fit"),
                    )
                    .join(nodes, "rank")
                    .withColumn("founder", F.when(can_move, best).otherwise(current))
                )
                # The state is read four times, and caching it gives the join planner its real size.
                state.unpersist()
                state = next_state.persist()
                # This is the modularity of the assignment at the start of the step.
                modularity = (state.agg(F.sum("fit")).first()[0] or 0) / total_strength
                if modularity > best_modularities[-1]:
                    best_state = state
                best_modularities.append(max(best_modularities[-1], modularity))
                if best_modularities[-1] - best_modularities[-3] <= tolerance:
                    break
        finally:
            state.unpersist()
        name_lookup = ranked.select(
            F.col("rank").alias("own"), F.col("node").alias("community")
        )
        assignments = salted_join(best_state, name_lookup, ["own"], spread_by="rank")
        return assignments.select("node", strength, "community")

    def _blocks(self, ranked: DataFrame, n_blocks: int) -> DataFrame:
        """Hash-partition lists into blocks, each one row of three parallel membership arrays."""
        return (
            self._join_memberships(ranked)
            .withColumn("block", F.pmod(F.xxhash64("list_id"), n_blocks))
            .repartition(n_blocks, "block")
            .groupBy("block")
            .agg(F.collect_list(F.struct("list_id", "weight", "rank")).alias("members"))
            .select(
                "block",
                F.col("members.list_id").alias("list_ids"),
                F.col("members.weight").alias("weights"),
                F.col("members.rank").alias("ranks"),
            )
        )

    def _on_memberships(self, node_values: DataFrame) -> DataFrame:
        """Join per-node values to their memberships and repartition by ``list_id``."""
        return self._join_memberships(node_values).repartition("list_id")

    def _join_memberships(self, node_values: DataFrame) -> DataFrame:
        salted = node_values.withColumn("salt", F.explode("salts")).drop("salts")
        return self.memberships.join(salted, ["node", "salt"])


def _candidate_communities(blocks: DataFrame, state: DataFrame) -> DataFrame:
    """Return each node's candidate communities with their ``volume`` and edge weight, ``links``."""
    volumes = state.groupBy("founder").agg(F.sum("strength").alias("volume"))
    labels = salted_join(state, volumes, ["founder"], spread_by="rank").select(
        F.explode("blocks").alias("block"), "rank", "strength", "founder", "volume"
    )
    return (
        blocks.groupBy("block")
        .cogroup(labels.groupBy("block"))
        .applyInArrow(_aggregate_block_candidates, _CANDIDATE_COMMUNITY_SCHEMA)
        .groupBy("rank", "strength", "own", "offer", "volume")
        .agg(F.sum("links").alias("links"))
    )


def _aggregate_block_candidates(block: pa.Table, labels: pa.Table) -> pa.Table:
    """Sum edge weights per node and candidate community within one block."""
    list_ids, weights, ranks = (
        pc.list_flatten(block[name]).to_numpy()
        for name in ("list_ids", "weights", "ranks")
    )
    labels = labels.sort_by("rank")
    rank, strength, label, volume = (
        labels[name].to_numpy() for name in ("rank", "strength", "founder", "volume")
    )
    node = np.searchsorted(rank, ranks)
    _, list_idx = np.unique(list_ids, return_inverse=True)
    unique_labels, first_idx, community = np.unique(
        label, return_index=True, return_inverse=True
    )
    n_communities = len(unique_labels)

    # Count members per (list, community) group, encoding each pair as a single integer key.
    group_keys, own, n = np.unique(
        list_idx * n_communities + community[node],
        return_inverse=True,
        return_counts=True,
    )
    group_list, group_community = np.divmod(group_keys, n_communities)
    sort_order = np.lexsort((group_community, n, group_list))
    groups_per_list = np.bincount(group_list)
    last_idx = groups_per_list.cumsum()[list_idx] - 1
    other = np.where(
        own == sort_order[last_idx], sort_order[last_idx - 1], sort_order[last_idx]
    )
    has_other = groups_per_list[list_idx] > 1

    candidates = group_community[np.append(own, other[has_other])]
    pairs, pair_idx = np.unique(
        np.append(node, node[has_other]) * n_communities + candidates,
        return_inverse=True,
    )
    links = np.zeros(len(pairs), np.int64)
    np.add.at(
        links,
        pair_idx,
        np.append(weights * (n[own] - 1), (weights * n[other])[has_other]),
    )
    node_idx, candidate_idx = np.divmod(pairs, n_communities)
    return pa.table(
        {
            "rank": rank[node_idx],
            "strength": strength[node_idx],
            "own": label[node_idx],
            "offer": unique_labels[candidate_idx],
            "volume": volume[first_idx[candidate_idx]],
            "links": links,
        }
    )
