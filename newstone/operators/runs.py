"""Define scheduled runs and assign articles to their time windows.

An article's runs are derived from its timestamp, so backfills need no range join: each article is
matched once and then exploded to the few windows that contain it.
"""

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.functions.literals import array_literal
from newstone.settings import DIRECTIONS, SCOPES, WINDOW_HOURS

HOUR = 3_600
SECONDS_PER_DAY = 86_400
GAUGE_JOB = "gauge"

_EPOCH = date(1970, 1, 1)
_RESULTS_TYPE = (
    "array<struct<second:int,job_type:string,scope:string,direction:string>>"
)


def ranking_job(scope: str, direction: str) -> str:
    """Return a ranking's job type. Raises ``ValueError`` for an unknown scope or direction."""
    if scope not in SCOPES:
        raise ValueError(f"Scope must be one of {SCOPES}, not {scope!r}")
    if direction not in DIRECTIONS:
        raise ValueError(f"Direction must be one of {DIRECTIONS}, not {direction!r}")
    return f"ranking_{scope.lower()}_{direction}"


# Maps each job type to the (scope, direction) results that one run produces.
JOB_RESULTS = {GAUGE_JOB: [(scope, None) for scope in SCOPES]} | {
    ranking_job(scope, direction): [(scope, direction)]
    for scope in SCOPES
    for direction in DIRECTIONS
}


@dataclass(frozen=True)
class Days:
    """An inclusive range of UTC dates; empty if ``first`` is after ``last``."""

    first: date
    last: date

    @classmethod
    def spanned_by(
        cls, df: DataFrame, column: Column | str = "partition_date"
    ) -> "Days":
        """Return the range from the minimum to the maximum date in a column."""
        return cls.around(
            [day for day in df.agg(F.min(column), F.max(column)).first() if day]
        )

    @classmethod
    def around(cls, days: Collection[date]) -> "Days":
        """Return the smallest range that contains all the given dates."""
        return (
            cls(min(days), max(days))
            if days
            else cls(_EPOCH + timedelta(days=1), _EPOCH)
        )

    @classmethod
    def touched_by(cls, as_of: datetime, hours: int) -> "Days":
        """Return the dates overlapping the window ending at ``as_of``. Naive datetimes are UTC."""
        end = as_of.astimezone(timezone.utc) if as_of.tzinfo else as_of
        return cls((end - timedelta(hours=hours)).date(), end.date())

    def __iter__(self) -> Iterator[date]:
        return (
            self.first + timedelta(days=n)
            for n in range((self.last - self.first).days + 1)
        )

    @property
    def is_empty(self) -> bool:
        return self.first > self.last

    @property
    def numbers(self) -> tuple[int, int]:
        """The first and last date as days since the Unix epoch."""
        return (self.first - _EPOCH).days, (self.last - _EPOCH).days

    def holds(self, day: Column) -> Column:
        return day.between(self.first, self.last)

    def with_days_before(self, count: int) -> "Days":
        return Days(self.first - timedelta(days=count), self.last)

    def each(self) -> Column:
        """Return a generator column that explodes each row into one row per day."""
        days = F.sequence(F.lit(self.first), F.lit(self.last))
        return F.explode(F.array().cast("array<date>") if self.is_empty else days)

    def assign(self, df: DataFrame) -> DataFrame:
        """Explode each row by ``run_day``: its partition date and the next day, if in range."""
        partition_date = F.col("partition_date")
        return (
            df.filter(self.with_days_before(1).holds(partition_date))
            .withColumn(
                "run_day",
                F.explode(F.array(partition_date, F.date_add(partition_date, 1))),
            )
            .filter(self.holds(F.col("run_day")))
        )


class ScheduleSlot(NamedTuple):
    """A job scheduled daily at ``second`` seconds after midnight UTC."""

    second: int
    job_type: str


@dataclass(frozen=True)
class Runs:
    """Daily schedule slots over a date range, used for both single runs and backfills."""

    days: Days
    slots: tuple[ScheduleSlot, ...]
    hours: int = WINDOW_HOURS

    @classmethod
    def scheduled(cls, schedule: DataFrame, days: Days) -> "Runs":
        """Build runs from a posting schedule, which has at most 24 distinct slots per job type."""
        is_valid = F.col("job_type").isin(*JOB_RESULTS) & F.col("utc_hour").between(
            0, 23
        )
        slots = (
            schedule.filter(is_valid)
            .select("utc_hour", "job_type")
            .distinct()
            .collect()
        )
        return cls(
            days,
            tuple(
                sorted(ScheduleSlot(hour * HOUR, job_type) for hour, job_type in slots)
            ),
        )

    @classmethod
    def at(cls, as_of: datetime, *job_types: str) -> "Runs":
        """Build one run per job type at ``as_of``. Naive datetimes are UTC."""
        if as_of.tzinfo:
            as_of = as_of.astimezone(timezone.utc)
        second = as_of.hour * HOUR + as_of.minute * 60 + as_of.second
        slots = sorted({ScheduleSlot(second, job_type) for job_type in job_types})
        return cls(Days(as_of.date(), as_of.date()), tuple(slots))

    def gauges(self) -> "Runs":
        return replace(
            self, slots=tuple(s for s in self.slots if s.job_type == GAUGE_JOB)
        )

    def rankings(self) -> "Runs":
        return replace(
            self, slots=tuple(s for s in self.slots if s.job_type != GAUGE_JOB)
        )

    def ranking_windows(self) -> "Runs":
        """Deduplicate ranking runs by time and scope, since both directions read the same news."""
        unique_slots = {
            (slot.second, scope): slot
            for slot in self.rankings().slots
            for scope, _ in JOB_RESULTS[slot.job_type]
        }
        return replace(self, slots=tuple(unique_slots.values()))

    def grid(self, spark: SparkSession) -> DataFrame:
        """Return one row per expected result: ``as_of``, ``job_type``, ``scope``, ``direction``."""
        first, last = self.days.numbers
        days = spark.range(first, last + 1, numPartitions=1)
        as_of = F.timestamp_seconds(F.col("id") * SECONDS_PER_DAY + F.col("second"))
        results = days.select("id", F.inline(self._results(days_ahead=0)))
        return results.select(as_of.alias("as_of"), "job_type", "scope", "direction")

    def assign(
        self, df: DataFrame, hours: int | None = None, *, misfiled: bool = False
    ) -> DataFrame:
        """Explode each row to the runs with the same scope whose window contains it.

        Adds ``as_of``, ``job_type`` and ``direction``. A window covers the ``hours`` ending at
        ``as_of``, both bounds inclusive, and reads only the daily partitions it overlaps. Set
        ``misfiled`` to also include rows stored in another day's partition.
        """
        hours = self.hours if hours is None else hours
        days_ahead = math.ceil(hours / 24)
        df = df.filter(self._may_see(hours))
        if not misfiled:
            df = df.filter(
                self.days.with_days_before(days_ahead).holds(F.col("partition_date"))
            )
        as_of = _epoch_day(F.unix_seconds("record_time")) * SECONDS_PER_DAY + F.col(
            "_run.second"
        )
        return (
            df.withColumn("_run", F.explode(self._results(days_ahead)))
            .select(*df.columns, F.timestamp_seconds(as_of).alias("as_of"), "_run")
            .filter(
                (F.col("_run.scope") == F.col("scope"))
                & (in_time_span(hours) if misfiled else in_window(hours))
                & _epoch_day(F.unix_seconds("as_of")).between(*self.days.numbers)
            )
            .select(*df.columns, "as_of", "_run.job_type", "_run.direction")
        )

    def count_between(self, start: Column, end: Column) -> Column:
        """Count the runs from ``start`` (inclusive) to ``end`` (exclusive), in epoch seconds."""
        first, last = self.days.numbers
        count = F.lit(0).cast("bigint")
        for slot in self.slots:
            start_day = F.greatest(
                F.ceil((start - slot.second) / SECONDS_PER_DAY), F.lit(first)
            )
            end_day = F.least(
                F.ceil((end - slot.second) / SECONDS_PER_DAY), F.lit(last + 1)
            )
            count += F.greatest(end_day - start_day, F.lit(0))
        return count

    def _may_see(self, hours: int) -> Column:
        """Build an article-only predicate that Spark pushes down ahead of the costly matching."""
        seconds = [slot.second for slot in self.slots] or [0]
        first, last = self.days.numbers
        earliest = first * SECONDS_PER_DAY + min(seconds) - hours * HOUR
        latest = last * SECONDS_PER_DAY + max(seconds)
        scopes = {
            scope for slot in self.slots for scope, _ in JOB_RESULTS[slot.job_type]
        }
        in_time_range = F.unix_seconds("record_time").between(earliest, latest)
        return F.col("scope").isin(sorted(scopes)) & in_time_range

    def _results(self, days_ahead: int) -> Column:
        results = [
            {
                "second": day_offset * SECONDS_PER_DAY + second,
                "job_type": job,
                "scope": scope,
                "direction": direction,
            }
            for day_offset in range(days_ahead + 1)
            for second, job in self.slots
            for scope, direction in JOB_RESULTS[job]
        ]
        return array_literal(results, _RESULTS_TYPE)


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add ``hours``, which may be negative, to a timestamp."""
    return F.timestamp_add("HOUR", F.lit(hours), timestamp)


def in_time_span(hours: Column | int = WINDOW_HOURS) -> Column:
    """Check whether ``record_time`` is in the ``hours`` ending at ``as_of``, bounds inclusive."""
    age = F.unix_seconds("as_of") - F.unix_seconds("record_time")
    return age.between(0, hours * HOUR)


def in_window(hours: Column | int = WINDOW_HOURS) -> Column:
    """Check whether both record time and partition date fall in the window ending at ``as_of``."""
    end = F.unix_seconds("as_of")
    in_date_range = F.unix_date("partition_date").between(
        _epoch_day(end - hours * HOUR), _epoch_day(end)
    )
    return in_time_span(hours) & in_date_range


def _epoch_day(seconds: Column) -> Column:
    """Return the UTC epoch day. Arithmetic is several times cheaper than a time-zone-aware cast."""
    return F.floor(seconds / SECONDS_PER_DAY)
