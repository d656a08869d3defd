"""Test that operators for large or skewed groups match their naive equivalents."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from newstone.operators.groups import (
    HotKeys,
    weighted_median_bounds,
    prefilter_by_keys,
    salted_join,
)
from tests.support import rows


@pytest.mark.parametrize("max_sorted", [10_000, 5], ids=["sorted", "narrowed"])
def test_weighted_median_bounds_are_exact(spark, max_sorted):
    rng = random.Random(0)
    groups = {
        "even": [(rng.gauss(0, 3), 1) for _ in range(200)],
        "weighted": [(float(rng.randrange(40)), rng.randint(1, 9)) for _ in range(99)],
        "clustered": [(1 + n * 1e-9, 1) for n in range(101)] + [(-15.0, 1), (15.0, 1)],
        "apart": [(-15.0, 4), (15.0, 4)],
        "single": [(2.5, 1)],
    }
    counts_df = spark.createDataFrame(
        [(name, *pair) for name, pairs in groups.items() for pair in pairs],
        "name string, value double, weight long",
    )
    expanded_groups = {
        name: [value for value, weight in pairs for _ in range(weight)]
        for name, pairs in groups.items()
    }
    assert rows(weighted_median_bounds(counts_df, ["name"], max_sorted)) == sorted(
        (name, statistics.median_low(values), statistics.median_high(values))
        for name, values in expanded_groups.items()
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 0).when(id_col % 7 > 0, id_col % 50)
    facts_df = spark.range(3_000).withColumn("key", key)
    lookup_df = spark.range(45).select(
        (id_col % 40).alias("key"), id_col.alias("value")
    )
    salted_df = salted_join(facts_df, lookup_df, ["key"], "id", how)
    assert rows(salted_df) == rows(facts_df.join(lookup_df, "key", how))


def make_skewed_keys_df(spark):
    """Build a key-only DataFrame where a third of the keys are 0 and about a tenth are null."""
    id_col = F.col("id")
    key = F.when(id_col % 3 == 0, 0).when(id_col % 7 > 0, id_col % 50)
    return spark.range(3_000, numPartitions=6).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("rows_per_salt", [10, 5_000], ids=["salted", "plain"])
def test_hot_key_join_matches_unsalted_join(spark, how, rows_per_salt):
    facts_df = make_skewed_keys_df(spark)
    id_col = F.col("id")
    lookup_df = spark.range(45).select(
        (id_col % 40).alias("key"), id_col.alias("value")
    )
    hot_keys = HotKeys.of(
        facts_df.groupBy("key").count(), "key", rows_per_salt, max_keys=20
    )
    assert len(hot_keys.hashes) == (20 if rows_per_salt == 10 else 0)
    assert rows(hot_keys.join(facts_df, lookup_df, how)) == rows(
        facts_df.join(lookup_df, "key", how)
    )


def test_salt_distributes_identical_rows_only_for_hot_keys(spark):
    facts_df = make_skewed_keys_df(spark)
    hot_keys = HotKeys.of(facts_df.groupBy("key").count(), "key", rows_per_salt=400)
    buckets = rows(
        facts_df.withColumn("salt", hot_keys.salt()).groupBy("key", "salt").count()
    )
    assert max(n_rows for *_, n_rows in buckets) <= 400
    assert {key for key, salt, _ in buckets if salt} == {0}


def test_prefilter_applies_only_up_to_max_keys(spark):
    df, keys_df = spark.range(100), spark.range(10)
    assert rows(prefilter_by_keys(df, keys_df, "id", max_keys=10)) == rows(keys_df)
    assert prefilter_by_keys(df, keys_df, "id", max_keys=9) is df
