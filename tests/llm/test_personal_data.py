import random
import re
from collections import defaultdict
from hashlib import sha256

from newstone.llm.personal_data import (
    KINDS,
    find_personal_data,
    personal_data_spans,
    redact,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_texts,
    seed_spans,
    uses_python_udf,
)

# All addresses and numbers in this file are synthetic test data.


def detect_spans(spark, texts: list[str]) -> list[list]:
    rows = find_personal_data(
        make_documents_df(spark, list(enumerate(texts)))
    ).collect()
    return [row.spans for row in sorted(rows)]


def generate_mention_corpus(
    n_texts: int,
) -> tuple[list[tuple[str, str, str]], dict[str, str]]:
    """Return (prefix, instance, suffix) mentions and the kind of each unseen-format instance.

    The last context of each kind never occurs with a seed. Order numbers are not personal data.
    """
    rng, mentions, unseen = random.Random(0), [], {}
    formats = {
        "phone": (
            "+44 20 555 {}",
            "020/555-{}",
            ["please call", "her phone is", "desk line:"],
        ),
        "email": (
            "user{}@mail.example",
            "user{}@intranet",
            ["write to", "mail me at", "sent by"],
        ),
        "order": ("A-77-{}", "B-12-{}", ["order number", "see invoice", "in the"]),
    }
    for number in range(1000, 1000 + n_texts):
        kind = rng.choice(list(formats))
        common_format, rare_format, contexts = formats[kind]
        is_rare = rng.random() < 0.12
        instance = (rare_format if is_rare else common_format).format(number)
        if is_rare and kind != "order":
            unseen[instance] = kind
        selected = [rng.choice([*contexts[:2] * 20, "in the", "please call"])]
        if is_rare:
            selected = rng.choice(
                [selected] * 3 + [[*selected, contexts[2]]] * 9 + [contexts[2:]]
            )
        for context in selected:
            mentions.append(
                (
                    f"{generate_text(number, 3)} {context} ",
                    instance,
                    f", {generate_text(-number, 4)}.",
                )
            )
    return mentions, unseen


def reference_bootstrap(
    mentions: list[tuple[str, str, str]],
) -> dict[str, tuple[str, float]]:
    """Bootstrap in plain Python and return the kind and confidence of each discovered instance."""
    instances_by_pattern, known = defaultdict(set), {}
    for prefix, instance, suffix in mentions:
        tokens = [
            *re.findall(r"\w+", prefix)[-2:],
            "_",
            *re.findall(r"\w+", suffix)[:2],
        ]
        for i in range(3):
            instances_by_pattern[tuple(tokens[i : i + 3])].add(instance)
        known |= {instance: (1.0, kind) for kind, _, _ in seed_spans(instance)}
    while True:
        candidates = defaultdict(list)
        for instances in instances_by_pattern.values():
            known_matches = [
                known[instance] for instance in instances if instance in known
            ]
            for kind in KINDS:
                support = [
                    confidence
                    for confidence, match_kind in known_matches
                    if match_kind == kind
                ]
                confidence = sum(support) / (len(instances) + 1)
                if len(support) >= 3 and confidence >= 0.7:
                    for instance in instances - known.keys():
                        candidates[instance].append((confidence, kind))
        if not candidates:
            return {
                instance: (kind, round(c, 6))
                for instance, (c, kind) in known.items()
                if c < 1
            }
        known |= {
            instance: max(scored_kinds) for instance, scored_kinds in candidates.items()
        }


def test_sample_seed_spans_match_reference(spark, sample_dir):
    texts = read_sample_texts(sample_dir)
    rows = sorted(personal_data_spans(spark, sample_dir).collect())
    assert [row.doc_id for row in rows] == list(texts)
    for row in rows:
        seeds = seed_spans(texts[row.doc_id])
        serialized_seeds = [":".join(map(str, seed)) for seed in seeds]
        assert (
            row.base_sha256 == sha256(",".join(serialized_seeds).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(seed[0] == kind for seed in seeds) for kind in KINDS
        )
        assert set(serialized_seeds) <= set(row.spans.split(","))


def test_dense_seed_spans_match_reference(spark):
    parts = [
        *"0159 .-+@(a😀\n_",
        "1.2.3.4",
        "256",
        "a@b.c",
        "4111111111111111",
        "+1 (202) 555",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "0000000000001.2.3.255",
        "999.1.1.1.1",
        "4111111111111111@a.b",
    ]
    actual = [
        [span[:3] for span in spans if span.seed]
        for spans in detect_spans(spark, texts)
    ]
    assert actual == [seed_spans(text) for text in texts]


def test_discovered_identifiers_bootstrap_new_patterns(spark):
    local_numbers = [f"(020) 555 01{n:02}" for n in range(12)]
    texts = [f"Please call +44 20 555 {n:04}" for n in range(120)]
    texts += [f"please call {number}" for number in local_numbers]
    texts += [f"Desk line: {number}" for number in [*local_numbers, "555-0199"]]
    # A pattern is rejected if it has one distinct seed, however frequent, or mostly non-seed matches.
    texts += ["Order number +44 20 555 9999"] * 50 + ["Order number 77-123456"]
    texts += [f"in the +44 20 555 {n:04}" for n in range(5)]
    texts += [f"in the 2024-01-{n:02}" for n in range(1, 20)]
    texts += ["Just 555-0199 here", "Please call tomorrow"]
    discovered = [
        (text[span.start : span.end], span.kind, round(span.confidence, 3))
        for text, spans in zip(texts, detect_spans(spark, texts))
        for span in spans
        if not span.seed
    ]
    first_confidence = round(120 / 133, 3)
    second_confidence = round(120 / 133 * 12 / 14, 3)
    expected = [(number, "phone", first_confidence) for number in local_numbers] + [
        ("555-0199", "phone", second_confidence)
    ]
    assert sorted(discovered) == sorted(expected * 2)


def test_discovery_matches_reference_bootstrap_and_finds_unseen_formats(spark):
    mentions, unseen = generate_mention_corpus(3000)
    texts = ["".join(mention) for mention in mentions]
    discovered = {
        text[span.start : span.end]: (span.kind, round(span.confidence, 6))
        for text, spans in zip(texts, detect_spans(spark, texts))
        for span in spans
        if not span.seed
    }
    assert discovered == reference_bootstrap(mentions)
    n_correct = sum(
        unseen.get(instance) == kind for instance, (kind, _) in discovered.items()
    )
    assert n_correct > 0.85 * len(discovered) and n_correct > 0.95 * len(unseen)


def test_long_identifiers_and_long_or_distant_context_words_are_not_truncated(spark):
    long_word, gap = "x" * 70, " " * 60
    texts = [f"write a{long_word}{gap}user{n}@mail.example" for n in range(9)]
    texts += [
        f"write a{long_word} {long_word}@intranet",
        f"write b{long_word} other@intranet",
    ]
    *_, same_context_spans, other_context_spans = detect_spans(spark, texts)
    assert [span[:3] for span in same_context_spans] == [
        ("email", 78, 157)
    ] and other_context_spans == []


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    bom = "\N{ZERO WIDTH NO-BREAK SPACE}"
    cases = {
        f"{bom}😀 a@b.example{bom} é 10.0.0.1": f"{bom}😀 <EMAIL>{bom} é <IP>",
        "x 4111111111111111@b.example y": "x <EMAIL> y",
        "10.0.0.1+1 202 555 0100.": "<IP><PHONE>.",
        "version 4.0": "version 4.0",
        "": "",
        None: None,
    }
    result = redact(make_documents_df(spark, list(enumerate(cases)), clashing=True))
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
    ] and not uses_python_udf(result)
    assert [row.text for row in sorted(result.collect())] == list(cases.values())


def test_edge_case_rows_and_long_repetitive_texts(spark):
    rows = [(doc_id, text and f"{text} a@b.example") for doc_id, text in EDGE_CASE_ROWS]
    rows += [(20, "1" * 200_000), (21, "1 " * 100_000), (22, "a." * 100_000 + "@")]
    rows += [(23, "10.0.0.1, " * 10_000), (24, "(a" * 100_000 + " 1")]
    result = find_personal_data(make_documents_df(spark, rows, clashing=True)).collect()
    assert len(result) == len(rows)
    for row in result:
        text = row.text or ""
        expected = ["a@b.example"] * text.count("a@b") + ["10.0.0.1"] * text.count(
            "10.0"
        )
        assert [text[span.start : span.end] for span in row.spans] == expected


def test_empty_input(spark):
    assert find_personal_data(make_documents_df(spark, [])).collect() == []
