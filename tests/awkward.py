"""A small synthetic dataset of edge cases, including deliberately corrupted text.

It covers overlapping names, skew towards one outlet and one title, timestamps on window
boundaries, a missing day, dates centuries out of range, and duplicate or conflicting schedule rows.
"""

import random
from datetime import datetime, timedelta

from tests.support import article, at, make_feed_line

ENTITIES = [
    ("ALPX", "Alpar", r"\balpar\b|\balpx\b", False),
    ("ALPY", "Alpar", r"\balpar\b|\balpar\b", False),
    ("ALPZ", "Alpar Enerji", r"alpar enerji|alpar-enerji", False),
    ("BERX", "Berkan Çelik", r"berkan.?çelik|berkan.?celik|\bberx\b", False),
    ("CELX", "Çelik İş", r"çelik iş|\bçelik\b", False),
    ("DORX", "Doruk", r"\bdoruk\b|\bdorx\b", True),
    ("EGEX", "Egeş", r"\begeş\b|\beges\b", False),
    ("FIX", 'Fi %s "100%" \\', r"\bfi\b.*holding|f&i", False),
    ("GO", "Go", r"\bgo\b", True),
    ("HALX", "ALL", r"halvex", False),
    (
        "IRMX",
        "Irmak Sanayi ve Ticaret Ortaklığı ve Uzun Adlı Bağlı Kuruluşları",
        r"irmak",
        True,
    ),
    ("NEVR", "Never", r"nevermentioned", False),
]
NAMES = [
    "Alpar",
    "ALPAR",
    "Alparın",
    "Alpar Enerji",
    "Alpa",
    "Aplar",
    "xalpar",
    "Berkan Çelik",
    "Berkan-Celik",
    "Berkan\nCelik",
    "Berkan😀Celik",
    "BERKAN ÇELİK İŞ",
    "Berkan Celk",
    "Doruk",
    "DORX",
    "Egeş",
    "Egeşin",
    "Eges",
    "Fi Yatırım Holding",
    "F&I",
    "Go",
    "G",
    "Halvex",
    "IRMAK",
    "Irmak",
    "VARX 100",
    "Borsa İlvara",
    "Seans",
    "Ajans, Ltd",
    "Kurul",
    "kurul",
    "Oda",
    "Yenix",
    "Zetra",
    "Omega",
]
THEMES = [
    "ECON_RATES",
    "econ_rates",
    "TAX_FNCACT_COACH",
    "LIVESTOCK",
    "MARKET_STOCK",
    "SPORT",
    "ARTS",
    "MINIBUS_ROUTE",
    "İPO",
    " SKY ",
]
OUTLETS = [
    "a.example.tr",
    "b.com.example.tr",
    "c.example.tr",
    "A.EXAMPLE.TR",
    "d.example",
    "e.example",
    "f.example",
    "g.example",
    "h.example ",
    "com.example.tr",
    "i.invalid",
    "",
    None,
]
# The username and password in one of these URLs are dummy test credentials.
URLS = [
    "https://www.{}/n",
    "{}/n/alpar-enerji",
    " HTTP://user:x@{}:8443?a=b@c ",
    "ftp://m.{}./#x",
    "https://{}/n two",
    "no url at all",
    "",
    None,
]
# Synthetic tones and ids, deliberately malformed or extreme.
EDGE_CASE_TONES = [
    15,
    -15,
    15.25,
    -40,
    "",
    "n/a",
    "NaN",
    "1e999",
    " 2.5e-1 ",
    "+.5",
    "3.",
    "1d",
    None,
]
EDGE_CASE_IDS = [
    None,
    "",
    " 20240102090000-1",
    "20240230090000-1",
    "2024010209-1",
    "20240102240000-1",
    "09990102090000-1",
    "99990102090000-10",
]
FIRST_DAY = at("2023-12-28")
# No article is dated on the seventh day.
DAY_OFFSETS = [0, 1, 2, 3, 4, 5, 5, 7, 8]


def generate_edge_case_tables(seed: int = 0, size: int = 1_500) -> dict[str, list]:
    """Generate all input tables deterministically from ``seed``."""
    rng = random.Random(seed)
    news = [_random_article(rng) for _ in range(size)]
    news += rng.choices(news, k=size // 20) + [news[0]] * 30
    news += [row | {"v2tone": f"{rng.randint(-3, 3)}"} for row in rng.sample(news, 30)]
    news.append(article("Celik,4", v2persons="Ada Yazar,1;Berkan"))
    lines = [
        _random_feed_line(rng, line_id, news)
        for line_id in rng.sample(range(1_000), 200)
    ]
    reviews = [
        (
            review_id,
            row["gkgrecordid"] or "none",
            ticker,
            rng.choice([True, True, False, None]),
        )
        for review_id, (row, ticker) in enumerate(
            (rng.choice(news[:300]), rng.choice(["DORX", "IRMX", "ALPX", "ZZZ"]))
            for _ in range(500)
        )
    ]
    return {
        "news": news,
        "feed_lines": lines,
        "mention_reviews": reviews,
        "entities": ENTITIES,
        "other_issuers": [
            ("ALPX", "Not Alpar", "kurul", False),
            ("ZETX", "Zetra", r"\bzetra\b", False),
            ("OMEGA", "Omega", "omega", True),
            ("NONE", "Nobody", "nobodyatall", False),
        ],
        "market_terms": [
            ("index", "varx.?100"),
            ("index", "varx.?100"),
            ("exchange", r"borsa ilvara|\bvarx\b"),
            ("Alpar", "seans"),
            ("silent", "neverseen"),
        ],
        "context_terms": [
            (r"\bvarx\b",),
            (r"\bseans\b|borsa.*ilvara",),
            (r"\bvarx\b",),
        ],
        "watchlist": [
            ("ALPX",),
            ("ALPX",),
            ("ALPY",),
            ("BERX",),
            ("DORX",),
            ("NEVR",),
            ("ZZZ",),
        ],
        "outlets": [
            ("a.example.tr", "TR", 9),
            ("a.example.tr", "US", 9),
            ("b.com.example.tr", "DE", None),
            ("d.example", None, 9),
            ("d.example", "TR", 4),
            ("d.example", "FR", 1),
            ("e.example", "US", 2),
            ("e.example", "US", 2),
            ("e.example", "BR", 3),
            ("f.example", "GB", 1),
            ("f.example", "AR", None),
            ("F.EXAMPLE", "CN", 7),
            ("g.example", None, None),
            (None, "JP", 5),
        ],
        "run_schedule": [
            ("a", 0, "gauge"),
            ("b", 7, "gauge"),
            ("c", 7, "gauge"),
            ("d", 7, "ranking_tr_positive"),
            ("e", 7, "ranking_tr_negative"),
            ("f", 23, "ranking_tr_positive"),
            ("g", 16, "ranking_g20_positive"),
            ("h", 0, "ranking_g20_negative"),
            ("i", 24, "gauge"),
            ("j", 9, "digest"),
        ],
        "entity_edits": [
            (9, at("2023-12-30 07:00"), "put", "YENX", "Yenix", "yenix", False),
            (2, at("2023-12-30 07:00"), "drop", "YENX", None, None, None),
            (3, at("2023-12-31 07:05"), "drop", "EGEX", None, None, None),
            (4, at("2024-01-02 07:00:00.000001"), "put", *ENTITIES[6]),
            (5, at("2024-01-01"), "put", "BERX", "Berkan", *ENTITIES[3][2:]),
            (6, at("2024-01-01"), "put", "DORX", "Doruk", r"\bdoruk\b|oda", False),
            (7, at("2024-01-01"), "put", *ENTITIES[0]),
            (8, at("2024-01-01"), "put", "GO", "Go", None, True),
            (1, at("2024-01-02"), "drop", "HALX", None, None, None),
            (10, at("2024-01-03"), "drop", "HALX", None, None, None),
            (11, at("2024-01-03"), "rename", *ENTITIES[2]),
            (12, at("2024-01-03"), "drop", "ZZZ", None, None, None),
            (13, at("2030-01-01"), "drop", "ALPX", None, None, None),
        ],
    }


def _random_time(rng: random.Random) -> datetime:
    return FIRST_DAY + timedelta(
        days=rng.choice(DAY_OFFSETS),
        hours=rng.choice([0, 1, 4, 6, 7, 7, 8, 10, 13, 16, 22, 23]),
        seconds=rng.choice([0, 0, 0, 1, 900, 3_599]),
    )


def _list(rng: random.Random, values: list[str], max_items: int) -> str | None:
    suffixes = [",12", ",12", ",12", "", " ,7", ",3 ", ",1,2"]
    sampled = rng.choices(values, k=rng.randint(0, max_items))
    items = [value + rng.choice(suffixes) for value in sampled]
    return rng.choice([";".join(items)] * 8 + [f";{';;'.join(items)};", None])


def _random_article(rng: random.Random) -> dict:
    event_time = _random_time(rng)
    outlet = rng.choice([OUTLETS[0], rng.choice(OUTLETS), rng.choice(OUTLETS)])
    delay = rng.choice(
        [0, 0, 300, 300, 300, 300, 1_800, 1_800.000001, 40_000, -100_000]
    )
    url = rng.choice([URLS[0], URLS[0], rng.choice(URLS)])
    title = rng.choice(
        ["Daily notes", f"Story {rng.randrange(150)}", " a\nb ", " ", None]
    )
    row = article(
        names=_list(rng, NAMES, 6),
        tone=(
            rng.choice(EDGE_CASE_TONES)
            if rng.random() < 0.1
            else rng.randint(-32, 32) / 4
        ),
        time=event_time,
        outlet=outlet,
        title=title,
        gkgrecordid=f"{event_time:%Y%m%d%H%M%S}-{rng.randrange(300)}",
        documentidentifier=url and url.format(outlet),
        v2themes=_list(rng, THEMES, 5),
        v2persons=rng.choice([None, "", "Berkan", "Ada Yazar,4"]),
        allnames=_list(rng, NAMES, 2),
        loaded_at=event_time + timedelta(seconds=delay),
        partition_date=event_time.date()
        + timedelta(days=rng.choice([0] * 12 + [1, 2, -1])),
    )
    return (
        row | {"gkgrecordid": rng.choice(EDGE_CASE_IDS)} if rng.random() < 0.04 else row
    )


def _random_feed_line(rng: random.Random, line_id: int, news: list[dict]) -> tuple:
    arrival_time = at("2024-01-02 07:00") + timedelta(hours=rng.choice([0, 0, 3, 15]))
    id_override = (
        {"gkgrecordid": rng.choice(news[:60])["gkgrecordid"]} if line_id % 2 else {}
    )
    _, _, text = make_feed_line(line_id, _random_article(rng) | id_override)
    malformed_lines = [None, "", "\r", " ", text + "\t", text[:40], "\t" * 8]
    return (
        line_id,
        arrival_time,
        rng.choice([text] * 20 + [text + "\r"] * 3 + malformed_lines),
    )
