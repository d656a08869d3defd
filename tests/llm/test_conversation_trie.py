import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newstone.llm.conversation_trie import (
    STEP_BYTES,
    Skeleton,
    _conversation_paths,
    _sample_shard_boundaries,
    prefix_trie,
    with_last_turns,
)
from tests.llm.support import reference_trie, generate_text

# All chat turns in this file are synthetic test data.
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
GREETING = [
    ("system", "be brief and kind"),
    ("user", "hello there"),
    ("assistant", "hello"),
]


def make_conversation_dfs(spark, conversations: dict[int, list[tuple[str, str]]]):
    """Return a DataFrame of turns in random order and a DataFrame of conversation ids."""
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    ids = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    return spark.createDataFrame(rows, TURN_SCHEMA), ids


def generate_branching_conversations(
    n_conversations: int,
) -> dict[int, list[tuple[str, str]]]:
    """Generate conversations from a small set of turns; a third are identical, some are empty."""
    rng = random.Random(1)
    ids = rng.sample(range(-n_conversations, 9 * n_conversations), n_conversations)
    return {
        conv_id: GREETING if i % 3 == 0 else rng.choices(GREETING, k=rng.randrange(7))
        for i, conv_id in enumerate(ids)
    }


def test_small_trie_matches_hand_computed_nodes(spark):
    conversations = {
        7: GREETING,
        3: GREETING[:2],
        10: GREETING[:2],
        2: GREETING[1:],
        5: [],
    }
    nodes = prefix_trie(*make_conversation_dfs(spark, conversations)).drop(
        "ends_sha256"
    )
    assert sorted(nodes.collect()) == [
        (2, 0, None, 5, 2, 2, 12),
        (2, 1, 2, 1, 1, 1, 0),
        (2, 2, 2, 1, 0, 1, 0),
        (3, 1, 2, 3, 1, 1, 12),
        (3, 2, 3, 3, 1, 1, 4),
        (7, 3, 3, 1, 0, 1, 0),
    ]


@pytest.mark.parametrize(
    ("n_conversations", "n_shards", "max_joints"),
    [
        (600, 1, 100),
        (600, 17, 1000),
        (600, 17, 34),
        (600, 5, 0),
        (30, 40, 1000),
        (27_000, 4, 100),
    ],
)
def test_matches_reference_trie_regardless_of_sharding(
    spark, n_conversations, n_shards, max_joints
):
    conversations = generate_branching_conversations(n_conversations)
    nodes = prefix_trie(
        *make_conversation_dfs(spark, conversations), n_shards, max_joints
    )
    assert sorted(nodes.collect()) == reference_trie(conversations)


def test_sharding_balances_duplicates_and_respects_skeleton_size_limit(spark):
    paths = _conversation_paths(
        *make_conversation_dfs(spark, generate_branching_conversations(3000))
    )
    skeleton = Skeleton.of(_sample_shard_boundaries(paths, 30, 1000))
    shard_sizes = Counter(
        skeleton.shard_of(row.path, row.conv_id) for row in paths.collect()
    )
    assert len(shard_sizes) == 30 and max(shard_sizes.values()) < 200
    assert (
        sum(len(path) for path, _ in _sample_shard_boundaries(paths, 30, 60))
        <= 60 * STEP_BYTES
    )


def test_edge_case_turns_match_reference_trie(spark):
    long_text = generate_text(0, 40_000)
    mixed_whitespace = "a\tb\x0bc\N{NO-BREAK SPACE}d 😀 "
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, -1, "", ""),
        (2, 0, "user", long_text),
    ]
    rows += [(3, 0, "a:", "b"), (4, 0, "a", ":b"), (None, 0, "user", "nobody's")]
    rows += [(conv_id, 1, "user", mixed_whitespace) for conv_id in (5, 5, -(2**63))]
    rows += [(6, i, "user", "again") for i in range(1500)]
    conversations = {
        1: [("", ""), ("user", long_text)],
        3: [("a:", "b")],
        4: [("a", ":b")],
    }
    conversations |= {
        2: conversations[1],
        5: [("user", mixed_whitespace)] * 2,
        -(2**63): [("user", mixed_whitespace)],
    }
    conversations[6] = [("user", "again")] * 1500
    extra_cols = {
        name: F.lit("x") for name in ("path", "shard", "depth", "step", "a.b")
    }
    turns = spark.createDataFrame(rows, TURN_SCHEMA).withColumns(extra_cols)
    assert sorted(prefix_trie(turns).collect()) == reference_trie(conversations)


def test_tied_turns_sort_deterministically_and_join_back_to_nodes(spark):
    rows = [(1, 0, *turn) for turn in GREETING] + [
        (2, 9, *turn) for turn in reversed(GREETING)
    ]
    turns = spark.createDataFrame(rows, TURN_SCHEMA)
    nodes = with_last_turns(prefix_trie(turns), turns).orderBy("depth").collect()
    assert [(node.conv_id, node.n_convs) for node in nodes] == [(1, 2)] * 4
    assert nodes[0].text is None
    assert sorted((node.role, node.text) for node in nodes[1:]) == sorted(GREETING)


def test_empty_input_returns_no_rows(spark):
    assert prefix_trie(spark.createDataFrame([], TURN_SCHEMA)).collect() == []
