"""Test graph jobs against brute-force reference implementations that enumerate every edge."""

import random
from collections import Counter, defaultdict
from itertools import combinations, count, permutations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newstone.analytics.organisations import (
    MEMBERSHIPS_PER_BLOCK,
    MODULARITY_TOLERANCE,
    CoMentions,
    organisation_centrality,
    organisation_communities,
)
from newstone.analytics.syndication import outlet_networks
from newstone.operators.components import connected_components
from newstone.session import materialize
from tests.support import article, query_rows, rows


def compute_co_mention_weights(input_dir: str) -> Counter:
    name_lists = query_rows(
        input_dir,
        """
        SELECT list(organisation) FROM articles JOIN organisations USING (row_id)
        WHERE financial GROUP BY row_id
    """,
    )
    return Counter(pair for (names,) in name_lists for pair in permutations(names, 2))


def assert_exact_centrality(result_df, input_dir: str):
    weights = compute_co_mention_weights(input_dir)
    node_index = {
        name: index for index, name in enumerate(sorted({name for name, _ in weights}))
    }
    adjacency = np.zeros((len(node_index), len(node_index)))
    for (src, dst), weight in weights.items():
        adjacency[node_index[src], node_index[dst]] = weight
    strength = adjacency.sum(axis=0)
    coefficients = np.eye(len(node_index)) - 0.85 * adjacency / strength
    scores = np.linalg.solve(coefficients, np.full(len(node_index), 0.15))
    degree = np.count_nonzero(adjacency, axis=0)
    assert rows(result_df) == [
        (name, degree[index], strength[index], pytest.approx(scores[index], rel=0.01))
        for name, index in node_index.items()
    ]


def find_connected_components(edges: list[tuple]) -> dict:
    """Map each node in the edge list to the set of nodes in its connected component."""
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return components


def test_centrality_handles_large_overlapping_name_lists(spark, inputs):
    id_lists = [range(3_000), range(2_500, 4_500), [0, 4_000]]
    news = [
        article(";".join(f"Member {n}" for n in member_ids)) for member_ids in id_lists
    ]
    degrees = rows(organisation_centrality(spark, inputs(news=news)), "n_links")
    assert Counter(n for (n,) in degrees) == {
        2999: 2499,
        3000: 1,
        4499: 500,
        1999: 1499,
        2000: 1,
    }


def test_communities_recover_sectors_despite_hub_node(spark, inputs):
    rng = random.Random(0)
    news = [article("Alone"), article(None)]
    for i in range(900):
        sector = rng.randrange(5)
        names = [f"{sector} firm {n}" for n in rng.sample(range(10), rng.randint(2, 4))]
        news.append(article(";".join(names + ["Agency"] * (i % 3 == 0)), tone=sector))
    actual = rows(organisation_communities(spark, inputs(news=news)))
    communities = defaultdict(set)
    for name, _, _, *community in actual:
        communities[tuple(community)].add(name)
    sectors = [
        sorted(names - {"Agency"}) for names in communities.values() if len(names) > 1
    ]
    assert sorted(sectors) == [
        [f"{sector} firm {n}" for n in range(10)] for sector in range(5)
    ]
    for (name, size, _, tone), members in communities.items():
        assert name in members and size == len(members)
        assert "Agency" in members or tone == int(name[0])


def build_co_mention_graph(spark, name_lists: list[list[str]]) -> CoMentions:
    return CoMentions(
        spark.createDataFrame(pa.table({"names": name_lists})), F.col("names")
    )


def reference_communities(spark, name_lists: list[list[str]]) -> dict[str, str]:
    """Detect communities by label propagation, processing one list and one name at a time."""
    strength = Counter(
        name for names in name_lists for name, _ in permutations(names, 2)
    )
    total = strength.total()
    nodes_df = spark.createDataFrame(pa.table({"node": list(strength)}))
    labels = {name: (strength[name], name) for name in strength}
    best_modularities = [-np.inf] * 2
    for iteration in count():
        volume, label_weights = Counter(), defaultdict(Counter)
        for name, label in labels.items():
            volume[label] += strength[name]
        for names in name_lists:
            counts = Counter(labels[name] for name in names)
            for name in names:
                others = sorted(
                    (n, label) for label, n in counts.items() if label != labels[name]
                )
                for n, candidate in [
                    (counts[labels[name]] - 1, labels[name]),
                    *others[-1:],
                ]:
                    label_weights[name][candidate] += n
        internal_weight = sum(
            label_weights[name][label] for name, label in labels.items()
        )
        modularity = (
            internal_weight * total - sum(size**2 for size in volume.values())
        ) / total**2
        if modularity > best_modularities[-1]:
            best_assignment = {
                name: community for name, (_, community) in labels.items()
            }
        best_modularities.append(max(best_modularities[-1], modularity))
        if best_modularities[-1] - best_modularities[-3] <= MODULARITY_TOLERANCE:
            return best_assignment
        for name, node_hash in nodes_df.select(
            "node", F.hash(F.lit(iteration // 2), "node")
        ).collect():
            share, own_volume = strength[name] / total, {labels[name]: strength[name]}
            _, best_label = max(
                (
                    n - share * (volume[candidate] - own_volume.get(candidate, 0)),
                    candidate,
                )
                for candidate, n in label_weights[name].items()
            )
            if best_label > labels[name] or (
                iteration > 0 and node_hash % 2 == iteration % 2
            ):
                labels[name] = best_label


@pytest.mark.parametrize("block_size", [150, MEMBERSHIPS_PER_BLOCK])
def test_communities_match_reference_label_propagation_for_any_block_size(
    spark, block_size
):
    rng = random.Random(1)
    name_lists = [["Apart", "Aside"], [f"Z{n}" for n in range(200)]]
    for i in range(400):
        sector = rng.choice("AZaİş")
        names = [f"{sector}{n}" for n in rng.sample(range(60), rng.randint(2, 5))]
        name_lists += [names + ["Agency"] * (i % 3 == 0)] * rng.choice([1, 1, 3])
    df = build_co_mention_graph(spark, name_lists).communities(block_size=block_size)
    assert rows(df, "node", "community") == sorted(
        reference_communities(spark, name_lists).items()
    )


def test_isolated_nodes_form_no_community(spark):
    assert rows(build_co_mention_graph(spark, [["Alone"], []]).communities()) == []


def test_community_iterations_avoid_full_shuffles_and_inflated_size_estimates(spark):
    def count_shuffled_rows(plan) -> int:
        if plan.nodeName().endswith("QueryStage"):
            return count_shuffled_rows(plan.plan())
        children, n_rows = plan.children(), 0
        if plan.nodeName() == "Exchange":
            n_rows = plan.metrics().apply("shuffleRecordsWritten").value()
        return n_rows + sum(
            count_shuffled_rows(children.apply(i)) for i in range(children.size())
        )

    sectors = "abcdefghijkl", "mnopqrstuvwx"
    name_lists = [
        list(names) for sector in sectors for names in combinations(sector, 5)
    ]
    graph = build_co_mention_graph(spark, name_lists)
    with mock.patch(
        "newstone.analytics.organisations.materialize", wraps=materialize
    ) as spy:
        graph.communities()
    executions = [call.args[0]._jdf.queryExecution() for call in spy.call_args_list]
    n_rows = [
        count_shuffled_rows(qe.executedPlan().executedPlan()) for qe in executions
    ]
    assert sum(n >= len(name_lists) for n in n_rows) == 1
    previous, last = (
        len(str(qe.optimizedPlan().stats().sizeInBytes())) for qe in executions[-2:]
    )
    assert last <= previous + 1


def test_connected_components_handles_long_chain(spark):
    edges = [(f"c{n:03}", f"c{n + 1:03}") for n in range(60)]
    edges += [("hub", f"s{n}") for n in range(20)] + [
        ("x", "y"),
        ("y", "x"),
        ("z", "z"),
    ]
    members = defaultdict(set)
    for node, component in rows(
        connected_components(spark.createDataFrame(edges, ["a", "b"]))
    ):
        members[component].add(node)
    assert members == {
        min(nodes): nodes
        for nodes in find_connected_components(edges).values()
        if len(nodes) > 1
    }


def assert_exact_networks(result_df, input_dir: str):
    pairs = query_rows(
        input_dir,
        "SELECT DISTINCT domain, title FROM articles WHERE domain IS NOT NULL",
    )
    domains_per_title = Counter(title for _, title in pairs)
    titles_by_domain = {domain: set() for domain, _ in pairs}
    for domain, title in pairs:
        if title is not None and domains_per_title[title] <= 50:
            titles_by_domain[domain].add(title)
    networks = find_connected_components(
        [
            (a, b)
            for a, b in combinations(titles_by_domain, 2)
            if len(titles_by_domain[a] & titles_by_domain[b])
            >= max(2, len(titles_by_domain[a] | titles_by_domain[b]) / 10)
        ]
    )
    assert networks
    assert rows(result_df) == [
        (
            domain,
            min(networks.get(domain, [domain])),
            len(networks.get(domain, [domain])),
            len(titles),
        )
        for domain, titles in sorted(titles_by_domain.items())
    ]
