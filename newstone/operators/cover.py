"""Greedy maximum coverage, batching several exact greedy selections per pass over the data."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from newstone.functions.literals import array_literal

SHORTLIST_SIZE = 16


def greedy_set_cover(
    sets: DataFrame, shortlist_size: int = SHORTLIST_SIZE
) -> list[tuple[str, int]]:
    """Return members and their marginal gains in selection order, until no member adds coverage.

    Each row of ``sets`` represents ``weight`` items, covered by any of its distinct ``members``.
    Each step selects the member that covers the most uncovered items, breaking ties by name.

    Each pass groups the uncovered items by which of the top ``shortlist_size`` members cover them,
    so at most 2 ** ``shortlist_size`` counts are collected to the driver. Marginal gains never
    increase, so selections from the shortlist are exact as long as they beat the gain of the best
    member outside it at the start of the pass.
    """
    selections: list[tuple[str, int]] = []
    while True:
        selected = array_literal([member for member, _ in selections], "array<string>")
        uncovered = sets.filter(
            (F.col("weight") > 0) & ~F.arrays_overlap("members", selected)
        )
        candidates = (
            uncovered.select(F.explode("members").alias("member"), "weight")
            .groupBy("member")
            .agg(F.sum("weight").alias("gain"))
            .orderBy(F.desc("gain"), "member")
            .take(shortlist_size + 1)
        )
        if not candidates:
            return selections
        members = [candidate.member for candidate in candidates[:shortlist_size]]
        selections += _pick_from_shortlist(
            uncovered, members, candidates[shortlist_size:]
        )


def _pick_from_shortlist(
    uncovered: DataFrame, members: list[str], other_candidates: list[Row]
) -> Iterator[tuple[str, int]]:
    bits = {member: 1 << index for index, member in enumerate(members)}
    bitmask = sum(
        F.array_contains("members", name).cast("long") * bits[name] for name in members
    )
    counts = uncovered.groupBy(bitmask).agg(F.sum("weight")).toArrow()
    masks, weights = (column.to_numpy() for column in counts.columns)
    while True:
        gains = [
            (name, int(weights[masks & bit > 0].sum())) for name, bit in bits.items()
        ]
        member, gain = min(
            [*gains, *other_candidates], key=lambda pair: (-pair[1], pair[0])
        )
        if gain == 0 or member not in bits:
            return
        yield member, gain
        still_uncovered = masks & bits[member] == 0
        masks, weights = masks[still_uncovered], weights[still_uncovered]
