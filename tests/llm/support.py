"""Small test corpora and reference implementations of the operators."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Rows = list[tuple[int | None, str | None]]

# The operators' internal and output column names, plus one name that needs quoting.
CONFLICTING_COLUMNS = [
    "doc",
    "variant",
    "row",
    "id",
    "range",
    "number",
    "node",
    "component",
    "salt",
    "data",
    "start",
    "end",
    "kind",
    "group",
    "draw",
    "work",
    "toxic",
    "ids",
    "score",
    "kept",
    "spans",
    "repeats",
    "shard",
    "slot",
    "a.b c",
]


def generate_text(seed: int, n_words: int) -> str:
    """Generate a text of random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstué", k=6)) for _ in range(n_words)
    )


# Synthetic test data: null, blank, unusual and very long texts, plus duplicate and null ids.
EDGE_CASE_ROWS: Rows = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, generate_text(1, 60)),
    (4, generate_text(1, 60)),
    (5, generate_text(2, 60)),
    (5, generate_text(3, 60)),
    (None, generate_text(4, 60)),
    (None, None),
    (
        -7,
        "İstanbul ẞ 世界。 😀\x00 e\N{COMBINING ACUTE ACCENT} <|endoftext|>  \N{NO-BREAK SPACE}x",
    ),
    (2**62 + 1, generate_text(1, 60)),
    (8, generate_text(5, 40_000)),
    (9, "ab" * 20_000),
]


def make_documents_df(
    spark: SparkSession, rows: Rows, clashing: bool = False
) -> DataFrame:
    """Build a three-partition DataFrame, adding ``CONFLICTING_COLUMNS`` if ``clashing`` is set."""
    table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
        }
    )
    documents = spark.createDataFrame(table).repartition(3)
    extra_cols = {
        name: F.when(F.col("doc_id") > 3, "extra") for name in CONFLICTING_COLUMNS
    }
    return documents.withColumns(extra_cols) if clashing else documents


def read_sample_texts(folder: str) -> dict[int, str]:
    """Read the document texts in ``folder``, keyed by id in ascending order."""
    rows = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Pandas|Arrow", plan))


def reference_xxhash64(*parts: bytes) -> int:
    """Reproduce Spark's ``xxhash64`` for the given byte values; each hash seeds the next."""
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value - (value >> 63 << 64)


def reference_repeated_spans(
    texts: list[str], window: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte ranges covered by windows seen earlier in corpus order."""
    seen, result = set(), []
    for data in map(str.encode, texts):
        spans = []
        for offset in range(len(data) - window + 1):
            if data[offset : offset + window] not in seen:
                seen.add(data[offset : offset + window])
            elif spans and offset <= spans[-1][1]:
                spans[-1] = (spans[-1][0], offset + window)
            else:
                spans.append((offset, offset + window))
        result.append(spans)
    return result


def extract_shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def reference_near_duplicate_groups(
    texts: dict[int, str],
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and its component's minimum id, comparing all pairs."""
    shingles = {doc_id: extract_shingles(text) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        min_size, max_size = sorted([len(shingles_a), len(shingles_b)])
        if components[a] != components[b] and min_size and 4 * min_size >= 3 * max_size:
            n_shared = len(shingles_a & shingles_b)
            if 4 * n_shared >= 3 * (min_size + max_size - n_shared):
                low, high = sorted([components[a], components[b]])
                components = {
                    doc_id: low if c == high else c for doc_id, c in components.items()
                }
    return {doc_id: (len(shingles[doc_id]), components[doc_id]) for doc_id in shingles}


def seed_spans(text: str) -> list[tuple[str, int, int]]:
    """Return the spans of valid email, IP, card and phone matches (reference implementation)."""

    def extract_digits(match: str) -> list[int]:
        return [int(c) for c in match if c.isdigit()]

    def is_valid_card(match: str) -> bool:
        luhn_sum = sum(
            sum(divmod(d * (1 + i % 2), 10))
            for i, d in enumerate(extract_digits(match)[::-1])
        )
        return 12 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0

    formats = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda _: True),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 9 <= len(extract_digits(match)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, is_valid in formats
        for match in re.finditer(pattern, text)
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return the sorted trie nodes, built by listing the conversations that share each prefix."""
    ids_by_prefix = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    nodes = []
    for prefix in sorted(ids_by_prefix, key=len, reverse=True):
        member_ids, child_stats = ids_by_prefix[prefix], children[prefix]
        n_words = len(prefix[-1][1].encode().split()) if prefix else 0
        n_leaves = sum(leaves for leaves, _ in child_stats) or 1
        words_saved = (
            sum(saved for _, saved in child_stats) + (len(member_ids) - 1) * n_words
        )
        terminal_ids = ",".join(
            str(member)
            for member in member_ids
            if len(conversations[member]) == len(prefix)
        )
        parent_id = ids_by_prefix[prefix[:-1]][0] if prefix else None
        digest = sha256(terminal_ids.encode()).hexdigest()
        nodes.append(
            (
                member_ids[0],
                len(prefix),
                parent_id,
                len(member_ids),
                len(child_stats),
                n_leaves,
                words_saved,
                digest,
            )
        )
        children[prefix[:-1]].append((n_leaves, words_saved))
    return sorted(nodes)
