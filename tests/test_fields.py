"""Tests for parsing raw article fields. The malformed values are synthetic."""

import pytest
from pyspark.sql import functions as F

from newstone.functions import display, records, text
from newstone.functions.numbers import fraction_sort_key
from newstone.operators.domains import get_primary_countries, with_domain
from tests.support import at, rows


def assert_maps(spark, function, expected: dict, data_type: str = "string"):
    df = spark.createDataFrame([(value,) for value in expected], f"value {data_type}")
    assert (
        dict(rows(df.select("value", function(F.col("value")).alias("result"))))
        == expected
    )


def test_record_time_requires_valid_14_digit_timestamp(spark):
    malformed = [
        None,
        "",
        "2024010209150",
        " 20240102091500",
        "20230229000000",
        "20240102240000",
        "20240102091560",
        "00000102091500",
        "+0240102091500",
        "٢٠٢٤٠١٠٢٠٩١٥٠٠",
    ]
    valid = {
        "20240229091501-T7": at("2024-02-29 09:15:01"),
        "202401020915009": at("2024-01-02 09:15"),
    }
    assert_maps(spark, records.record_time, dict.fromkeys(malformed) | valid)


def test_tone_parses_first_score_as_finite_decimal(spark):
    malformed = [
        None,
        "",
        ",1",
        "n/a",
        "NaN",
        "-Infinity",
        "1e999",
        "1d",
        "0x10",
        "\t1",
        "1\n",
        ".",
    ]
    valid = {
        "-1.25,2,3": -1.25,
        " +2.50 ,x": 2.5,
        "1.5E-2": 0.015,
        ".5": 0.5,
        "3.": 3,
        "99": 99,
    }
    assert_maps(spark, records.tone, dict.fromkeys(malformed) | valid)


def test_scope_uses_exact_outlet_suffix(spark):
    expected = {"a.com.tr": "TR", None: None} | dict.fromkeys(
        ["a.com", "A.TR", "a.tr ", ""], "G20"
    )
    assert_maps(spark, records.scope, expected)


def test_theme_filter_matches_substrings(spark):
    expected = {
        "TAX_FNCACT_COACH,1": True,
        "livestock": True,
        "İPO": True,
        "SPORT": False,
        None: False,
    }
    assert_maps(spark, records.is_financial, expected)


def test_dotted_and_dotless_capital_i_lowercase_to_ascii_i(spark):
    assert_maps(
        spark, text.lowered, {"İŞ IRMAK ı": "iş irmak ı", "İ": "i̇", None: None}
    )


def test_list_names_strips_one_offset_then_trims_spaces(spark):
    assert_maps(
        spark,
        text.list_names,
        {
            ";A,1;; A ,22;a": ("A", "a"),
            "B, Ltd,3;C,1,2;D,4 ;,5": ("B, Ltd", "C,1", "D,4"),
            "E,1\n": ("E,1\n",),
            " ; ": (),
            None: (),
        },
    )


def test_page_title_uses_first_closed_tag(spark):
    assert_maps(
        spark,
        text.page_title,
        {
            "<PAGE_TITLE> a\n&amp; </PAGE_TITLE><PAGE_TITLE>b</PAGE_TITLE>": "a\n&amp;",
            "</PAGE_TITLE><PAGE_TITLE>cut": None,
            "<PAGE_TITLE> </PAGE_TITLE><PAGE_TITLE>b</PAGE_TITLE>": None,
            None: None,
        },
    )


@pytest.mark.parametrize("max_inline", [100, 1], ids=["inlined", "joined"])
def test_domain_is_longest_suffix_plus_one_label(spark, max_inline):
    # The second URL contains dummy credentials.
    expected = {
        "https://www.abc.com.example.tr/n": (
            "www.abc.com.example.tr",
            "abc.com.example.tr",
        ),
        " HTTP://a@b:c@M.X.EXAMPLE.:8443?q=d@e.tr ": ("m.x.example", "x.example"),
        "x.example.tr#http://y.example": ("x.example.tr", "x.example.tr"),
        "https://com.example.tr/": ("com.example.tr", None),
        "http://192.0.2.1/": ("192.0.2.1", None),
        "notanexample": ("notanexample", None),
        "https:///n": (None, None),
        None: (None, None),
    }
    urls_df = spark.createDataFrame([(url,) for url in expected], "url string")
    suffixes_df = spark.createDataFrame(
        [("example",), ("tr",), ("example.tr",), ("com.example.tr",)], "suffix string"
    )
    actual = rows(with_domain(urls_df, suffixes_df, max_inline))
    assert (
        len(actual) == len(expected) and {row[0]: row[1:] for row in actual} == expected
    )


def test_primary_country_and_count_can_come_from_different_rows(spark):
    counts_df = spark.createDataFrame(
        [
            ("a", None, 9),
            ("a", "DE", 4),
            ("a", "FR", 3),
            ("a", "FR", 3),
            ("b", "US", 1),
            ("b", "GB", 1),
            ("c", "AR", None),
            ("c", "US", -(2**63)),
            ("d", None, None),
            (None, "TR", 1),
        ],
        "domain string, countrycode string, cnt bigint",
    )
    assert rows(get_primary_countries(counts_df)) == [
        ("a", "DE", 9),
        ("b", "GB", 1),
        ("c", "US", -(2**63)),
        ("d", None, None),
    ]


def test_bands_include_their_upper_bound(spark):
    expected = {
        None: "Veri Yok",
        -3.0: "Düşüş",
        -1.0: "Hafif Düşüş",
        1.0: "Nötr",
        3.0: "Hafif Yükseliş",
        3.01: "Yükseliş",
    }
    assert_maps(spark, display.band, expected, "double")


def test_signed_format_keeps_sign_and_rounds_half_to_even(spark):
    expected = {
        0.125: "+0.12",
        0.375: "+0.38",
        -0.001: "-0.00",
        0.0: "+0.00",
        -12.0: "-12.00",
        None: None,
    }
    assert_maps(spark, display.signed, expected, "double")


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    big = 10**17
    ascending = [(0, 5), (1, 3), (big - 2, big - 1), (big - 1, big), (7, 7)]
    df = spark.createDataFrame(
        ascending[::-1] + [(big // 10, 3 * big // 10)], "a long, b long"
    )
    grouped_df = df.groupBy(fraction_sort_key("a", "b").alias("key")).agg(
        F.min("a"), F.min("b")
    )
    assert [tuple(row[1:]) for row in grouped_df.orderBy("key").collect()] == ascending
