"""Join and aggregation helpers that keep per-task work bounded on heavily skewed groups."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newstone.session import materialize

MAX_SALTS = 1_024
MAX_HOT_KEYS = 1_024
ROWS_PER_SALT = 4_096
MAX_BROADCAST_KEYS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024
MAX_SORTED_VALUES = 250_000
MEDIAN_BINS = 4_096
_BYTES_PER_ENTRY = 64


def add_empty_groups(
    df: DataFrame, groups: DataFrame | None, by: Sequence[str]
) -> DataFrame:
    """Add a null placeholder row per group so that aggregations include empty groups."""
    if groups is None:
        return df
    return df.unionByName(groups.select(*by), allowMissingColumns=True)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join of a skewed ``df`` with a potentially large ``lookup``.

    Rows are salted by a hash of ``spread_by``. Lookup rows are replicated only for the salts that
    occur with their key, so rare keys add little overhead. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), MAX_SALTS))
    replicated = salted.select(*on, "_salt").distinct().join(lookup, list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


@dataclass(frozen=True)
class HotKeys:
    """The ``hashes`` of the most frequent values of ``key``, for joins that salt only hot keys.

    Unlike ``salted_join``, this requires key counts, but it reads the input once and can also
    distribute exact duplicate rows across salts.
    """

    key: str
    hashes: list[int]
    n_salts: int

    @classmethod
    def of(
        cls,
        counts: DataFrame,
        key: str,
        rows_per_salt: int = ROWS_PER_SALT,
        max_keys: int = MAX_HOT_KEYS,
    ) -> "HotKeys":
        """Detect hot keys from each key's row ``count``; rare keys may be omitted.

        An unsalted key has at most ``rows_per_salt`` rows, or at most ``1 / max_keys`` of all rows.
        """
        hot_keys = counts.filter(F.col("count") > rows_per_salt).select(
            F.xxhash64(key), "count"
        )
        counts_by_hash = dict(hot_keys.orderBy(F.desc("count")).take(max_keys))
        n_salts = ceil(max(counts_by_hash.values(), default=1) / rows_per_salt)
        return cls(key, list(counts_by_hash), min(n_salts, MAX_SALTS))

    def salt(self) -> Column:
        """Return the row's salt, derived from its partition ID to stay stable on task retries."""
        return F.spark_partition_id() % self._own_salts()

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run an inner, left, semi or anti join on the key. Salting does not change the result."""
        if not self.hashes:
            return df.join(lookup, self.key, how)
        replicated = lookup.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), self._own_salts() - 1))
        )
        salted = df.withColumn("_salt", self.salt())
        return salted.join(replicated, [self.key, "_salt"], how).drop("_salt")

    def _own_salts(self) -> Column:
        return F.when(F.xxhash64(self.key).isin(self.hashes), self.n_salts).otherwise(1)


def prefilter_by_keys(
    df: DataFrame, keys: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Prefilter ``df`` by key hash before expensive work. An exact join with ``keys`` must follow.

    Up to ``max_keys`` eight-byte hashes are broadcast. Above that limit ``df`` is returned
    unfiltered, which is cheaper than shuffling it.
    """
    hashes = keys.select(F.xxhash64(key).alias("_hash"))
    if hashes.count() > max_keys:
        return df
    return df.join(F.broadcast(hashes), F.xxhash64(key) == F.col("_hash"), "left_semi")


def split_by_keys(
    df: DataFrame, keys: DataFrame, key: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (matched, unmatched) rows by distinct string ``keys``, without sorting."""
    keys = keys_with_join_hint(keys, key, max_bytes)
    return df.join(keys, key, "left_semi"), df.join(keys, key, "left_anti")


def keys_with_join_hint(
    keys: DataFrame, key: str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Select the string column ``key`` with a hint that avoids a sort-merge join.

    Keys that fit in ``max_bytes`` are broadcast to avoid a shuffle. Larger sets use a shuffle hash
    join.
    """
    keys = keys.select(key)
    can_broadcast = estimate_broadcast_bytes(keys, key) <= max_bytes
    return F.broadcast(keys) if can_broadcast else keys.hint("shuffle_hash")


def estimate_broadcast_bytes(df: DataFrame, payload: Column | str) -> int:
    """Estimate the broadcast size of ``df`` in bytes from each row's string ``payload``."""
    (size,) = df.agg(F.sum(F.octet_length(payload) + _BYTES_PER_ENTRY)).first()
    return size or 0


def lookup_value(lookup: DataFrame, key: str) -> Column:
    """Look up ``key`` in a small (key, value) table, e.g. one row per day, without a join."""
    entries = lookup.dropna(subset=lookup.columns[0]).agg(
        F.collect_list(F.struct("*")).alias("all")
    )
    return F.try_element_at(
        entries.select(F.map_from_entries("all")).scalar(), F.col(key)
    )


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per
    group regardless of the group's size.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def sample_per_group(
    df: DataFrame, by: Sequence[str], n: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``n`` rows per group, numbered in ``pick``.

    Sampling uses a hash of all columns, so it is independent of row order and partitioning.
    """
    order_by = [F.xxhash64(F.lit(seed), *df.columns), *df.columns]
    return top_n_per_group(df, by, order_by, n, "pick")


def island_id(seq_num: Column, by: Sequence[Column | str]) -> Column:
    """Return a gaps-and-islands ID for each run of consecutive ``seq_num`` integers in a group."""
    return seq_num - F.row_number().over(Window.partitionBy(*by).orderBy(seq_num))


def weighted_median_bounds(
    counts: DataFrame, by: Sequence[str], max_sorted: int = MAX_SORTED_VALUES
) -> DataFrame:
    """Compute each group's exact weighted median bounds, ``lower_middle`` and ``upper_middle``.

    ``counts`` must have a numeric ``value``, its ``weight``, and no nulls in ``by``. No task sorts
    more than ``max_sorted`` values per group: larger groups are iteratively narrowed to the
    histogram bin that contains the median.
    """
    values = materialize(
        counts.groupBy(*by, "value").agg(F.sum("weight").alias("weight"))
    )
    range_aggs = [
        F.sum("weight").alias("weight"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("n_values"),
    ]

    def narrow_ranges(ranges: DataFrame, bin_expr: Column) -> DataFrame:
        window = Window.partitionBy(*by, "side").orderBy("bin")
        preceding_weight = F.sum("weight").over(window) - F.col("weight")
        return (
            salted_join(values, ranges.drop("weight"), by, spread_by="value")
            .filter(F.col("value").between(F.col("low"), F.col("high")))
            .groupBy(*by, "side", "position", bin_expr.alias("bin"))
            .agg(*range_aggs)
            .withColumn("position", F.col("position") - preceding_weight)
            .filter(F.col("position").between(1, F.col("weight")))
        )

    ranges = (
        values.groupBy(*by)
        .agg(*range_aggs)
        .withColumn("side", F.explode(F.lit([1, 2])))
        .withColumn("position", F.shiftright(F.col("weight") + F.col("side"), 1))
    )
    while not ranges.filter(F.col("n_values") > max_sorted).isEmpty():
        ranges = materialize(
            narrow_ranges(ranges, F.width_bucket("value", "low", "high", MEDIAN_BINS))
        )
    return (
        narrow_ranges(ranges, F.col("value"))
        .groupBy(*by)
        .agg(F.min("low").alias("lower_middle"), F.max("low").alias("upper_middle"))
    )
