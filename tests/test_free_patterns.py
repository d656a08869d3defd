"""Test free-form regular expressions against Python's ``re``, applied to each field separately."""

import random
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from newstone.functions.patterns import java_regex, prefilter_pattern
from newstone.operators.coverage import FIELD_NAMES
from newstone.operators.matching import Matcher
from newstone.operators.runs import Days
from newstone.plans import audit, diagnostics, stages
from newstone.settings import SEARCHED_FIELDS
from tests.support import article, at, rows

ANCHORED = [
    "^zetra",
    "zetra a$",
    "^$",
    "^(oda|zetra) a;",
    r"(?<! )oda",
    r"zetra(?! )",
    r"\Boda\b",
    r"(?<=;)zetra(?= b)",
    r"^[^z]*oda$",
    r"a\sod",
]
DAY = Days(at("2024-01-02").date(), at("2024-01-02").date())


def compile_python_regex(pattern: str) -> re.Pattern:
    return re.compile(pattern.replace("$", r"\Z"), re.ASCII)


def lower(text: str) -> str:
    return text.replace("İ", "i").lower()


def flags(pattern: str, row: dict) -> str:
    """Return one flag per field in report order: T (match), F (no match) or N (null)."""
    search = compile_python_regex(pattern).search
    texts = [row[field] for field in FIELD_NAMES]
    return "".join(
        "N" if text is None else "FT"[bool(search(lower(text)))] for text in texts
    )


def reference_concordance(news: list[dict], patterns) -> Iterator[tuple]:
    for pattern in patterns:
        for row in news:
            for field in (name for name in SEARCHED_FIELDS if row[name] is not None):
                text = lower(row[field])
                for match in compile_python_regex(pattern).finditer(text):
                    start, end = match.span()
                    context = text[max(start - 30, 0) : start], text[end : end + 30]
                    yield pattern, row[
                        "gkgrecordid"
                    ], field, start + 1, match.group(), *context


def generate_news() -> list[dict]:
    rng = random.Random(0)
    values = [
        None,
        "",
        "Zetra A",
        "Zetra A\n",
        "x\nZetra",
        "Oda A;Zetra B",
        "MODA",
        "😀 İ oda",
    ]
    return [
        article(documentidentifier=f"page{i}")
        | {field: rng.choice(values) for field in SEARCHED_FIELDS[:-1]}
        for i in range(40)
    ]


def random_pattern(rng: random.Random, depth: int = 0) -> str:
    def random_atom() -> str:
        if depth < 2 and rng.random() < 0.3:
            prefix = rng.choice(["(", "(?:", "(?:", "(?=", "(?!"])
            quantifiers = (
                ["", "", "?", "+", "*?", "{0,2}", "{2}"] if prefix[-1] in "(:" else [""]
            )
            return f"{prefix}{random_pattern(rng, depth + 1)}){rng.choice(quantifiers)}"
        if rng.random() < 0.15:
            return rng.choice(["^", "$", r"\b", "(?<=a)", "(?<!bş)"]) + rng.choice("ab")
        token = rng.choice(
            [*"aabbş😀 .", "ab", "ba", "[a|)]", "[^b]", r"\.", r"\w", r"\("]
        )
        return token + rng.choice([""] * 6 + ["?", "*", "+", "+?", "{1,2}", "{0}"])

    alternatives = [
        "".join(random_atom() for _ in range(rng.randint(1, 3))) for _ in range(2)
    ]
    return "|".join(alternatives[: rng.choice([1, 1, 2])])


def test_prefilter_pattern_extracts_required_literals(spark):
    expected = {
        r"\balpar.?x": r"\balpar.?x",
        "^(zuvar|duyuru)": "zuvar|duyuru",
        "council,[0-9]+$": "council,",
        "(?<![a-z])stocks?": "stock",
        r"\bvarx(?!.?hundred)": "varx",
        "the(ir (very )?own)? bank": "the| bank",
        r"[0-9]{4}": "",
        "(?i)ALPAR": "",
        r"\x61lpar": "",
    }
    df = spark.createDataFrame([(pattern,) for pattern in expected], "pattern string")
    assert (
        dict(df.select("pattern", prefilter_pattern(F.col("pattern"))).collect())
        == expected
    )


def test_metacharacters_stay_literal_when_escaped_quoted_or_in_character_class(spark):
    patterns = [
        r"\$5\^",
        r"[$]5[x^]",
        r"\Q$5^\b\E$",
        r"[[$]&&[^a]]5",
        r"^[]$]5",
        r"\\b$",
    ]
    df = spark.createDataFrame([(pattern,) for pattern in patterns], "pattern string")
    assert df.filter(
        ~F.regexp_like(F.lit(r"$5^\b"), java_regex(F.col("pattern")))
    ).isEmpty()


@pytest.mark.parametrize("max_inline", [1_000, 0], ids=["inlined", "joined"])
def test_prefilter_preserves_all_matches_of_random_regexes(spark, max_inline):
    rng = random.Random(1)
    patterns = [random_pattern(rng) for _ in range(400)]
    texts = [
        "".join(rng.choices("aabbş😀 .(\n", k=rng.randrange(9))) for _ in range(120)
    ]
    rules_df = spark.createDataFrame(
        list(enumerate(patterns)), "number int, pattern string"
    )
    texts_df = spark.createDataFrame(
        list(enumerate(texts)), "id int, search_text string"
    )
    hits_df = Matcher(rules_df, max_inline=max_inline).hits(texts_df)
    actual = {(patterns[rule_id], text) for _, text, rule_id in rows(hits_df)}
    assert actual == {
        (p, text)
        for p in patterns
        for text in texts
        if compile_python_regex(p).search(text)
    }


def test_field_matches_and_coverage_respect_field_boundaries(spark, inputs):
    news = generate_news()
    input_dir = inputs(news=news, market_terms=[(p, p) for p in ANCHORED], watchlist=[])
    matches = [(p, row) for p in ANCHORED for row in news if "T" in flags(p, row)]
    expected = sorted((pattern, row["gkgrecordid"]) for pattern, row in matches)
    assert {pattern for pattern, _ in expected} == set(ANCHORED[:-1])
    assert (
        rows(stages.single_field_matches(spark, input_dir), "label", "gkgrecordid")
        == expected
    )

    counts = Counter(pattern for pattern, _ in expected)
    counts = sorted((pattern, counts[pattern]) for pattern in ANCHORED)
    coverage_df = diagnostics.keyword_coverage(spark, input_dir).filter("scope = 'TR'")
    assert rows(coverage_df, "label", "no_filter") == counts
    probe_df = audit.pattern_probe(spark, input_dir, patterns=ANCHORED, scopes=["TR"])
    assert rows(probe_df, "pattern", "n_rows") == counts


def test_provenance_and_samples_respect_field_boundaries(spark, inputs):
    news = generate_news()
    input_dir = inputs(news=news)
    matches = [(p, row) for p in ANCHORED for row in news if "T" in flags(p, row)]
    flag_counts = Counter((pattern, flags(pattern, row)) for pattern, row in matches)
    provenance_df = diagnostics.field_provenance(spark, input_dir, patterns=ANCHORED)
    assert {
        row[:2]: row[2] for row in rows(provenance_df, "ticker", "flags", "cnt")
    } == flag_counts

    sample_df = diagnostics.company_article_sample(spark, input_dir, patterns=ANCHORED)
    sampled = rows(sample_df, "ticker", "url")
    assert set(sampled) <= {
        (pattern, row["documentidentifier"]) for pattern, row in matches
    }
    expected_sizes = {
        pattern: min(n, 5) for pattern, n in Counter(p for p, _ in matches).items()
    }
    assert Counter(pattern for pattern, _ in sampled) == expected_sizes


def test_concordance_matches_reference(spark, data_dir):
    news = pq.read_table(f"{data_dir}/news.parquet").to_pylist()
    expected = Counter(reference_concordance(news, audit.EXAMPLE_EXPRESSIONS))
    assert (
        expected and Counter(rows(audit.match_concordance(spark, data_dir))) == expected
    )


def test_concordance_locates_greedy_zero_width_and_high_volume_matches(spark, inputs):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    news = [*generate_news(), article(f"{bom}X 😀 q q" * 8000, gkgrecordid=None)]
    patterns = [*ANCHORED, "o.*a", "a.?", "(?=[😀 ]i| i)", "(?<![^😀])", "q", r"\bx"]
    result_df = audit.match_concordance(
        spark, inputs(news=news), patterns=[*patterns, "(", "a)(b"]
    )
    assert Counter(rows(result_df)) == Counter(reference_concordance(news, patterns))


def test_concordance_filters_by_fields_scopes_and_days(spark, inputs):
    news = [
        article("Oda", outlet="oda.example"),
        article("Oda"),
        article("Oda", outlet=None),
    ]
    news.append(article("Oda", time="2024-01-03 09:00", outlet="oda.example"))
    filters = {"fields": ["sourcecommonname"], "scopes": ["G20"], "days": DAY}
    result_df = audit.match_concordance(
        spark, inputs(news=news), patterns=["^oda"], **filters
    )
    assert rows(result_df, "gkgrecordid", "text_after") == [
        (news[0]["gkgrecordid"], ".example")
    ]
    with pytest.raises(ValueError, match="Fields must be"):
        audit.match_concordance(spark, inputs(), fields=["title"])
