"""Test the as-of join and greedy set cover against Python references, plus the jobs using them."""

import random
from collections import Counter
from datetime import timedelta
from statistics import correlation

import pytest

from newstone.analytics.prices import news_price_reaction
from newstone.analytics.watchlist import watchlist_selection
from newstone.operators.as_of import join_as_of
from newstone.operators.cover import greedy_set_cover
from tests.support import article, assert_same_rows, at, rows


@pytest.mark.parametrize("period_seconds", [7, 3600])
def test_as_of_join_matches_latest_record_regardless_of_age(spark, period_seconds):
    rng = random.Random(0)

    def random_event(keys: list[str | None]) -> tuple:
        seconds = rng.choice([rng.randrange(-40, 40), rng.randrange(10**6)]) / 2
        return rng.choice(keys), at("1970-01-01") + timedelta(seconds=seconds)

    series = [
        (*random_event([*"aaab", None]), rng.choice([1, 2, 3, None]))
        for _ in range(300)
    ]
    events = [random_event([*"aabc", None]) for _ in range(300)] + [
        ("a", None),
        ("a", at("1969-01-01")),
    ]
    expected = []
    for key, time in events:
        key_history = [
            entry[1:] for entry in series if None not in entry and entry[0] == key
        ]
        candidates = [entry for entry in key_history if time and entry[0] <= time]
        expected.append((key, time, max(candidates, default=None)))
    result_df = join_as_of(
        spark.createDataFrame(events, "key string, time timestamp"),
        spark.createDataFrame(series, "key string, time timestamp, price int"),
        "key",
        "price",
        period_seconds,
    )
    assert_same_rows(rows(result_df), expected)


def test_returns_start_at_load_time_and_require_two_trades(spark, inputs):
    # Synthetic trades: a timestamp tie, an afternoon with no valid trades, and two invalid prices.
    prices = {"01 00": 100.0, "02 10": 110.0, "02 11": 99.0, "02 12": 198.0}
    trades = [("ALPX", at(f"2024-01-{time}"), price) for time, price in prices.items()]
    trades += [("ALPX", at("2024-01-02 10"), price) for price in (50.0, float("nan"))]
    trades += [("ALPX", at("2024-01-02 16"), 0.0), ("CEVX", at("2024-01-02 10"), 5.0)]
    tones = {9: 0, 10: -3, 11: 4, 15: 9}
    news = [
        article(tone=t, loaded_at=at(f"2024-01-02 {hour:02}"))
        for hour, t in tones.items()
    ]
    input_dir = inputs(news=[*news, article("Cevra")], trades=trades)
    assert_same_rows(
        rows(news_price_reaction(spark, input_dir, horizons=[1, 24, 1])),
        [
            (
                "ALPX",
                "TR",
                1,
                4,
                3,
                0.55,
                -0.1,
                correlation([0, -3, 4], [0.1, -0.1, 1]),
            ),
            (
                "ALPX",
                "TR",
                24,
                4,
                3,
                0.99,
                0.8,
                correlation([0, -3, 4], [0.98, 0.8, 1]),
            ),
            ("CEVX", "TR", 1, 1, 0, None, None, None),
            ("CEVX", "TR", 24, 1, 0, None, None, None),
        ],
    )


def test_correlation_is_null_for_constant_returns(spark, inputs):
    trades = [("ALPX", at("2024-01-02 09"), 3.0), ("ALPX", at("2024-01-02 10"), 3.3)]
    input_dir = inputs(news=[article(tone=tone) for tone in (1, 2, 3)], trades=trades)
    reactions_df = news_price_reaction(spark, input_dir, horizons=[1])
    assert rows(reactions_df, "n_priced", "correlation") == [(3, None)]


@pytest.mark.parametrize("shortlist", [1, 4, 16])
def test_greedy_set_cover_matches_reference_for_any_shortlist_size(spark, shortlist):
    rng = random.Random(0)
    sets = [(rng.sample("abcdefghijkl", n % 4), rng.randrange(3)) for n in range(60)]
    expected, uncovered = [], sets
    while gains := Counter(
        m for members, weight in uncovered for m in members * weight
    ):
        expected.append(min(gains.items(), key=lambda item: (-item[1], item[0])))
        uncovered = [
            (members, weight)
            for members, weight in uncovered
            if expected[-1][0] not in members
        ]
    sets_df = spark.createDataFrame(
        sets, "members array<string>, weight long"
    ).coalesce(1)
    assert greedy_set_cover(sets_df, shortlist) == expected


def test_watchlist_ranks_companies_by_marginal_coverage(spark, inputs):
    names = ["Alpar;Cevra"] * 3 + [
        "Alpar",
        "Eges",
        "Eges",
        "Cevra;VARX",
        "VARX",
        "DORX",
    ]
    input_dir = inputs(news=[*map(article, names), article("BERX", 99)])
    assert rows(watchlist_selection(spark, input_dir, size=2)) == [
        (1, "ALPX", "Alpar", 4, 4, 6, True, True),
        (2, "EGEX", "Egeş", 2, 2, 8, True, False),
        (3, "BERX", "Berkan Çelik", 0, 0, 8, False, True),
        (4, "CEVX", "Cevra", 4, 0, 8, False, True),
    ]
