"""Tests for wildcard and exception rules and the suffix list refresh. All hosts are fictional."""

import random
from itertools import product
from pathlib import Path

import pytest

from newstone.operators.domains import with_suffix_rule
from newstone.plans import facts, stages
from newstone.plans.suffixes import REJECTED_RULES, suffix_list_refresh
from newstone.sources.catalog import ARTICLES, HITS
from newstone.sources.inputs import Locations
from tests.support import SimulatedCrash, article, list_data_files, rows

SUFFIX_LIST_TEXT = "// comment\n\nexample\n *.Example.tr \n!b.example.tr // town\na..b\nx*.tr\n!tr\nexample\n"


def reference_suffix_match(
    host: str, rules: list[str]
) -> tuple[str | None, str | None]:
    """Return the prevailing rule and registrable domain using a brute-force search."""
    labels = host.split(".")

    def matches_host(rule: str) -> bool:
        parts = rule.lstrip("!").split(".")
        pairs = zip(reversed(parts), reversed(labels))
        return len(parts) <= len(labels) and all(
            label and part in ("*", label) for part, label in pairs
        )

    def precedence(rule: str) -> tuple:
        is_literal = [part != "*" for part in rule.lstrip("!").split(".")]
        return rule[0] == "!", len(is_literal), sum(is_literal), is_literal

    rule = max(filter(matches_host, rules), key=precedence, default=None)
    if rule is None:
        return None, None
    n_labels = rule.count(".") + 2 - (rule[0] == "!")
    return rule, (
        ".".join(labels[-n_labels:])
        if n_labels <= len(labels) and labels[-n_labels]
        else None
    )


def run_refresh(
    spark, input_dir: str, output_dir: str, content: str = SUFFIX_LIST_TEXT
) -> list[tuple]:
    list_path = Path(input_dir, "list.dat")
    list_path.write_text(content)
    return rows(
        suffix_list_refresh(
            spark, input_dir, list_file=str(list_path), output_dir=output_dir
        )
    )


def make_two_days_of_news() -> list[dict]:
    unaffected_article = article(time="2024-01-01 09:00", outlet="d.example")
    return [
        unaffected_article,
        article(),
        article(),
        article(outlet="b.example.tr"),
        article(outlet="x.test"),
    ]


@pytest.mark.parametrize("max_inline", [100, 1], ids=["inlined", "joined"])
def test_prevailing_rule_matches_reference_implementation(spark, max_inline):
    rules = "a b.a *.a *.b.a c.b.a !a.b.a *.a.b.a *.*.b a.*.b !c.c c.*".split()
    hosts = [
        ".".join(labels)
        for n in range(1, 6)
        for labels in product([*"abc", ""], repeat=n)
    ]
    shuffled_rules = random.Random(0).sample(rules * 2, 2 * len(rules))
    suffixes_df = spark.createDataFrame(
        [(rule,) for rule in [*shuffled_rules, None]], "suffix string"
    )
    hosts_df = spark.createDataFrame(
        [(host,) for host in [*hosts, None]], "host string"
    )
    actual = rows(
        with_suffix_rule(hosts_df, suffixes_df, max_inline),
        "host",
        "suffix_rule",
        "domain",
    )
    assert actual == [
        (None,) * 3,
        *sorted((host, *reference_suffix_match(host, rules)) for host in hosts),
    ]


def test_refresh_rewrites_only_affected_partitions_and_applies_downstream(
    spark, inputs, output_dir
):
    input_dir = inputs(news=make_two_days_of_news())
    for build in (facts.article_table_build, facts.hit_table_build):
        build(spark, input_dir, output_dir=output_dir)
    files_before = list_data_files(output_dir, "articles")
    expected = [
        ("www.a.example.tr", 2, "a.example.tr", "*.example.tr", "www.a.example.tr"),
        ("www.b.example.tr", 1, "b.example.tr", "!b.example.tr", "b.example.tr"),
        ("www.d.example", 1, "d.example", "example", "d.example"),
        ("www.x.test", 1, None, None, None),
    ]
    assert run_refresh(spark, input_dir, output_dir) == expected
    files_after = list_data_files(output_dir, "articles")
    assert files_before & files_after == {
        path for path in files_before if "2024-01-01" in path
    }
    assert rows(REJECTED_RULES.at(spark, output_dir).read()) == [
        ("!tr",),
        ("a..b",),
        ("x*.tr",),
    ]

    updated_domain = ("www.a.example.tr",)
    assert updated_domain in rows(HITS.at(spark, output_dir).read(), "domain")
    prebuilt = Locations(input_dir, prebuilt=output_dir)
    assert updated_domain in rows(stages.article_domains(spark, prebuilt), "domain")
    assert run_refresh(spark, input_dir, output_dir) == expected
    assert list_data_files(output_dir, "articles") == files_after
    assert updated_domain in rows(
        facts.article_table_build(spark, input_dir, output_dir=output_dir), "domain"
    )


def test_refresh_completes_on_retry_after_crash(
    spark, inputs, output_dir, stop_while_publishing
):
    input_dir = inputs(news=make_two_days_of_news())
    with stop_while_publishing, pytest.raises(SimulatedCrash):
        run_refresh(spark, input_dir, output_dir)
    assert run_refresh(spark, input_dir, output_dir)[0][-1] == "www.a.example.tr"
    assert ARTICLES.at(spark, output_dir).read().count() == 5


def test_rejects_suffix_list_without_valid_rules(spark, inputs, output_dir):
    with pytest.raises(ValueError, match="no valid rule"):
        run_refresh(spark, inputs(), output_dir, "<html> not found </html>\n")
