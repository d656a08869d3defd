"""Test inline and join-based matching against a brute-force match of every pattern and text."""

import random

import duckdb
import pytest

from newstone.operators.matching import Matcher
from newstone.plans import stages
from tests.support import article, rows

STRATEGIES = pytest.mark.parametrize(
    "max_inline", [1_000, 0], ids=["inlined", "joined"]
)


@STRATEGIES
def test_random_patterns_match_duckdb_reference(spark, max_inline):
    rng = random.Random(0)
    alphabet = [*"aabbş _1-", "\n", "\r", "😀"]

    def random_pattern() -> str:
        tokens = alphabet + [r"\b", r"\b", ".?", ".*"]
        return "|".join(
            "".join(rng.choices(tokens, k=rng.randint(1, 7)))
            for _ in range(rng.randint(1, 3))
        )

    edge_cases = [
        "",
        "a|",
        r"(ab|ş)+\b",
        r"\bab?1",
        r"[b1]{2}",
        r"a\\b",
        r"\ba\.b",
        "ababab ababab",
    ]
    rules = [
        (i, random_pattern(), rng.choice([None, random_pattern()])) for i in range(150)
    ]
    rules += [(150 + i, pattern, None) for i, pattern in enumerate(edge_cases)] + rules[
        :3
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(25))) for _ in range(150)]
    texts += [None, texts[0], "a\\b a.b", "ababab ababab", "ab " * 10_000 + "ş1"]
    rules_df = spark.createDataFrame(
        rules, "number int, pattern string, context_pattern string"
    )
    texts_df = spark.createDataFrame(
        list(enumerate(texts)), "id int, search_text string"
    )
    with duckdb.connect() as conn:
        conn.register("rules", rules_df.toArrow())
        conn.register("texts", texts_df.toArrow())
        expected = conn.sql("""
            SELECT id, number, coalesce(regexp_matches(search_text, context_pattern), true)
            FROM texts JOIN rules ON regexp_matches(search_text, pattern) ORDER BY ALL
        """).fetchall()
    mentions_df = Matcher(rules_df, max_inline=max_inline).mentions(texts_df)
    assert rows(mentions_df.drop("search_text")) == expected


@STRATEGIES
@pytest.mark.parametrize(
    ("boundaries", "matched"), [("ascii", ["alparın", "egeşin"]), ("unicode", ["egeş"])]
)
def test_turkish_letters_are_word_characters_only_with_unicode_boundaries(
    spark, max_inline, boundaries, matched
):
    rules_df = spark.createDataFrame(
        [("x", r"\begeş\b|\balpar\b")], ["label", "pattern"]
    )
    texts_df = spark.createDataFrame(
        [("egeş",), ("egeşin",), ("alparın",)], "search_text string"
    )
    hits_df = Matcher(rules_df, boundaries, max_inline).hits(texts_df)
    assert [text for text, _ in rows(hits_df)] == matched


def test_empty_dictionary_matches_nothing_and_keeps_all_rows(spark):
    matcher = Matcher(spark.createDataFrame([], "label string, pattern string"))
    texts_df = spark.createDataFrame([("a",), (None,)], "search_text string")
    assert rows(matcher.annotate(texts_df)) == [(None, ()), ("a", ())]


def test_hits_require_context_keep_duplicates_and_span_fields(spark, inputs):
    duplicate = article("Alpar;ALPX;Alpar", 1)
    input_dir = inputs(
        news=[
            duplicate,
            duplicate,
            article("Doruk", 2),
            article("Doruk", 3, title="Seans"),
            article("DORX", 4),
            article("Çelik", 5, v2persons="Berkan"),
        ]
    )
    assert rows(stages.company_hits(spark, input_dir), "tone", "ticker") == [
        (1, "ALPX"),
        (1, "ALPX"),
        (3, "DORX"),
        (4, "DORX"),
        (5, "BERX"),
    ]
    assert rows(stages.single_field_matches(spark, input_dir), "ticker") == [
        ("ALPX",),
        ("ALPX",),
    ]
