"""Global ordering by id, using range partitioning to avoid a single-partition sort."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newstone.functions.literals import array_literal

MAX_RANGES = 65_536
_SAMPLES_PER_RANGE = 8


@dataclass(frozen=True)
class IdRanges:
    """Contiguous id ranges with roughly equal row counts.

    ``starts`` holds each range's lower bound, always an id present in the data. A heavily skewed id
    starts several ranges. The list is capped at about ``MAX_RANGES`` so it fits in a query plan.
    """

    starts: list[int]

    @classmethod
    def of(
        cls, df: DataFrame, id_column: Column, rows_per_range: int = 256
    ) -> "IdRanges":
        """Compute range boundaries from a sample of the ids, which must not be null."""
        ids = df.select(id_column.alias("id"))
        n_rows, min_id = ids.agg(F.count("*"), F.min("id")).first()
        if not n_rows:
            return cls([])
        stride = (
            max(rows_per_range, n_rows // MAX_RANGES, _SAMPLES_PER_RANGE)
            // _SAMPLES_PER_RANGE
        )
        sample = ids.sample(1 / stride, seed=0).collect()
        return cls(sorted([min_id, *(row.id for row in sample)])[::_SAMPLES_PER_RANGE])

    def index(self, id_column: Column) -> Column:
        """Return the index of the last range that can contain the id."""
        return self._count(lambda start: start <= id_column) - 1

    def spread_index(self, id_column: Column, tiebreaker: Column) -> Column:
        """Like ``index``, but spread a skewed id across its ranges in ``tiebreaker`` hash order."""
        if len(set(self.starts)) == len(self.starts):
            return self.index(id_column)
        first_index = self._count(lambda start: start < id_column)
        n_ranges = self._count(lambda start: start <= id_column) - first_index
        offset = F.shiftright(
            (F.shiftright(tiebreaker, 32) + 2**31) * n_ranges, 32
        ).cast("int")
        return F.least(first_index + offset, self.index(id_column))

    def start(self, index: Column) -> Column:
        """Return the lower bound of a range, or null if the index is out of bounds."""
        return F.get(array_literal(self.starts, "array<long>"), index)

    def _count(self, predicate: Callable[[Column], Column]) -> Column:
        """Count the leading ``starts`` that satisfy ``predicate``, using binary search."""
        steps = [1 << bit for bit in reversed(range(len(self.starts).bit_length()))]

        def advance(count: Column, step: Column) -> Column:
            return F.when(
                predicate(self.start(count + step - 1)), count + step
            ).otherwise(count)

        return F.aggregate(array_literal(steps, "array<int>"), F.lit(0), advance)


def exclusive_prefix_sum(totals: dict[int, int], partition_id: Column) -> Column:
    """Return the sum of ``totals`` over all partitions before ``partition_id``."""
    prefix_sums = [0]
    for i in range(max(totals, default=0)):
        prefix_sums.append(prefix_sums[-1] + totals.get(i, 0))
    return F.get(array_literal(prefix_sums, "array<long>"), partition_id)


def assign_row_numbers(
    df: DataFrame, id_column: Column, tiebreaker: Column
) -> tuple[DataFrame, int]:
    """Return each ``row`` as a struct with a consecutive zero-based ``number``, plus the row count.

    Rows are ordered by a non-null id, then by the 64-bit hash ``tiebreaker``, and are shuffled once.
    Unless an id is heavily skewed, computing the range boundaries and counts reads only the ids.
    """
    ranges = IdRanges.of(df, id_column)
    keyed = df.select(
        F.struct("*").alias("row"), id_column.alias("id"), tiebreaker.alias("tie")
    )
    keyed = keyed.withColumn("range", ranges.spread_index(F.col("id"), F.col("tie")))
    counts = dict(keyed.groupBy("range").count().collect())
    local_index = (
        F.row_number().over(Window.partitionBy("range").orderBy("id", "tie")) - 1
    )
    global_index = exclusive_prefix_sum(counts, F.col("range")) + local_index
    return keyed.select("row", global_index.alias("number")), sum(counts.values())
