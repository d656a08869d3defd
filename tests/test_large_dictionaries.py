"""Test that join-based matching equals inline matching and keeps candidate count and size small."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newstone.operators.gram_index import MENTIONS, GramIndex
from newstone.operators.groups import MAX_BROADCAST_BYTES, ROWS_PER_SALT
from newstone.operators.matching import Matcher
from newstone.plans import stages
from newstone.settings import MAX_INLINE_RULES
from tests.support import rows

RULE_SCHEMA = "label string, pattern string, context_pattern string"


def generate_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghiklmnoprstuvyzş", k=9)) for _ in range(count)]


def make_texts_df(spark, texts: list[str]):
    return spark.createDataFrame(
        pa.table({"id": range(len(texts)), "search_text": texts})
    )


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute the DataFrame and count the rows written by shuffles that include ``column``."""

    def count_in_subtree(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        children, n_rows = node.children(), 0
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            n_rows = node.metrics().apply("shuffleRecordsWritten").value()
        return n_rows + sum(
            count_in_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan().executedPlan())


def test_dictionary_over_inline_limit_matches_inlined_results(spark):
    names = generate_words(0, MAX_INLINE_RULES + 1)
    rng = random.Random(1)
    templates = [r"\b{} holding\b|\bt{}\b", r"{}.?enerji|\bt{}\b", r"{}.*bank{}"]
    rules = [
        (
            name,
            templates[i % 3].format(name, i),
            None if i % 4 else rf"\bseans\b|\bt{i}\b",
        )
        for i, name in enumerate(names)
    ]
    rules_df = spark.createDataFrame(rules, RULE_SCHEMA)
    phrases = [
        "{} holding",
        "{} holdingi",
        "{}😀enerji",
        "{} ve bank{}",
        "t{1}",
        "xt{1}",
        "seans",
    ]
    texts_df = make_texts_df(
        spark,
        [
            " ".join(
                rng.choice(phrases).format(names[i], i)
                for i in [0, name_index, name_index]
            )
            for name_index in rng.choices(range(len(names)), k=2000)
        ],
    )
    actual = rows(Matcher(rules_df).mentions(texts_df))
    assert {confirmed for *_, confirmed in actual} == {True, False}
    assert actual == rows(Matcher(rules_df, max_inline=len(names)).mentions(texts_df))


def test_join_input_scales_with_mention_count_not_text_length(spark):
    names = [f"anadolu yatırım ortaklığı {word}" for word in generate_words(0, 2000)]
    rules_df = spark.createDataFrame(
        [(name, rf"\b{name}\b", None) for name in names], RULE_SCHEMA
    )
    index, sizes = GramIndex(rules_df, ["label"]), []
    for n_words in (10, 1000):
        filler = " anadolu yatırım ortaklığı ".join(generate_words(1, n_words))
        texts = [f"{filler} {name} {filler}" for name in names[:50]] + [filler] * 50
        candidates_df = index.candidates(make_texts_df(spark, texts), "search_text")
        sizes.append(
            candidates_df.agg(F.count("*"), F.max(F.octet_length("excerpt"))).first()
        )
    assert all(n_rows == 50 and n_bytes < 80 for n_rows, n_bytes in sizes)


def test_undersized_filter_does_not_change_mentions(spark):
    names = generate_words(0, 300)
    rules_df = spark.createDataFrame(
        [(name, rf"\b{name}\b", None) for name in names], RULE_SCHEMA
    )
    texts_df = make_texts_df(
        spark, [f"{name} x{name}ş" for name in generate_words(1, 20) + names[:20]]
    )
    index = GramIndex(rules_df, ["label"], max_filter_words=1)
    assert index.candidates(texts_df, "search_text").count() > 400
    result_df = index.with_mentions(texts_df, "search_text").select(F.inline(MENTIONS))
    assert rows(result_df) == [
        (name, True) for name in sorted(names[:20]) if name[-1] != "ş"
    ]


@pytest.mark.parametrize("keep_all", [False, True])
@pytest.mark.parametrize(
    "max_bytes", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "shuffled"]
)
def test_with_mentions_annotates_rows_without_shuffling_non_candidates(
    spark, max_bytes, keep_all
):
    names = [f"{word}a" for word in generate_words(0, 40)]
    rules_df = spark.createDataFrame(
        [(name, rf"\b{name}\b", "seans") for name in names], RULE_SCHEMA
    )
    hot_key_texts = [f"seans {names[0]} {names[1]}"] * ROWS_PER_SALT
    candidates = [*hot_key_texts, *names, *(f"x{name}" for name in names)]
    texts_df = make_texts_df(
        spark, [*candidates, *generate_words(1, 500), *[None, ""] * 500]
    )
    index = GramIndex(rules_df, ["label"], max_broadcast_bytes=max_bytes)
    # Without the hint, Spark would broadcast this small DataFrame instead of shuffling it.
    result_df = index.with_mentions(texts_df.hint("merge"), "search_text", keep_all)
    assert count_shuffled_rows(result_df, "id") == (0 if max_bytes else len(candidates))

    expected_df = (
        Matcher(rules_df)
        .annotate(texts_df)
        .filter(F.lit(keep_all) | (F.size("mentions") > 0))
    )
    assert rows(
        result_df.select("id", F.sort_array(F.coalesce(MENTIONS, F.array())))
    ) == rows(expected_df.select("id", F.sort_array("mentions")))
