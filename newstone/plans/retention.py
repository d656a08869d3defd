"""Apply retention to the news archive, keeping the articles that published metrics depend on."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newstone.corpus import Corpus
from newstone.functions.literals import array_literal, single_row
from newstone.functions.numbers import total
from newstone.operators.groups import keys_with_join_hint
from newstone.operators.matching import has_hit
from newstone.session import resolve_output_folder
from newstone.sources.inputs import RECORD_FIELDS, SCHEMAS, DataDir
from newstone.sources.loads import Loads, in_load_increment, find_updated_loads
from newstone.sources.tables import WriteDistribution, TableSpec

# ``kept_as`` is null until retention has evaluated a row, which identifies late-arriving rows.
NEWS_ARCHIVE = TableSpec(
    "news_archive", f"{SCHEMAS['news']}, kept_as string", ("partition_date",)
)
RETENTION_LEDGER = TableSpec(
    "retention_ledger",
    "partition_date date, rows_kept bigint, bytes_kept bigint, rows_removed bigint, "
    "bytes_removed bigint",
    ("partition_date",),
    layout=WriteDistribution.ONE_FILE_EACH,
)
# Default cutoff for example runs, which have no output folder.
EXAMPLE_CUTOFF = date(2024, 1, 3)


def news_retention(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    cutoff: date | None = None,
    dry_run: bool = False,
    output_dir: str | None = None,
) -> DataFrame:
    """Load new articles into the archive and apply retention to partitions before ``cutoff``.

    Those partitions retain only usable articles with a hit and articles reviewed by analysts, so
    all gauges and rankings remain reproducible. The source news table is never modified. Returns
    the archive with each row's retention reason in ``kept_as``. A dry run modifies nothing and
    returns the daily row and byte totals that would be kept and removed.
    """
    if cutoff is None and output_dir is not None:
        raise ValueError("Retention in an output folder needs a cutoff")
    archive = Archive(Corpus(spark, data_dir), resolve_output_folder(spark, output_dir))
    cutoff = cutoff or EXAMPLE_CUTOFF
    if dry_run:
        return archive.preview(cutoff, with_arrivals=True)
    archive.take_in_arrivals()
    archive.compact(cutoff)
    retention_reason = F.when(F.col("partition_date") >= cutoff, "recent").otherwise(
        F.col("kept_as")
    )
    return archive.read().select(
        "gkgrecordid",
        "documentidentifier",
        "v2tone",
        "partition_date",
        "loaded_at",
        retention_reason.alias("kept_as"),
        _record_size_bytes().alias("n_bytes"),
    )


class Archive:
    """An archived copy of the news table, with an audit ledger of what retention removed.

    The table state tracks the ingested ``loads``, the cumulative rows and bytes evaluated per day
    (``judged``), and the days not yet written to the ledger (``unreported``). State is committed
    with the data, so an interrupted run resumes on the next call without double counting.
    """

    def __init__(self, corpus: Corpus, folder: str):
        self._corpus = corpus
        self._table = NEWS_ARCHIVE.at(corpus.spark, folder)
        self._ledger = RETENTION_LEDGER.at(corpus.spark, folder)

    def read(self) -> DataFrame:
        return self._table.read()

    def take_in_arrivals(self) -> None:
        """Incrementally load news rows added since the last run, regardless of partition date."""
        state = self._state()
        increment_df, loads = self._arrivals(state["loads"])
        if loads == state["loads"]:
            return
        if state["loads"]:
            merged_df = self._table.read_partitions_of(increment_df).unionByName(
                increment_df
            )
            self._table.commit(merged_df, state=state | {"loads": loads})
        else:
            self._table.replace_partitions(increment_df)
            self._table.record_state(state | {"loads": loads})

    def preview(self, cutoff: date, with_arrivals: bool = False) -> DataFrame:
        """Return daily totals of the unevaluated rows that ``compact`` would keep and remove."""
        state = self._state()
        archive_df = self.read()
        if with_arrivals:
            archive_df = archive_df.unionByName(self._arrivals(state["loads"])[0])
        is_retained = F.col("kept_as").isNotNull()
        return (
            self._judged(archive_df.filter(_is_due_for_retention(cutoff)))
            .groupBy("partition_date")
            .agg(
                *_row_and_byte_totals(is_retained, "kept"),
                *_row_and_byte_totals(~is_retained, "removed"),
            )
        )

    def compact(self, cutoff: date) -> None:
        """Rewrite partitions before the cutoff that have pending rows, evaluating each row once."""
        state = self._state()
        pending_df = self.read().filter(_is_due_for_retention(cutoff))
        pending_totals = (
            pending_df.groupBy("partition_date")
            .agg(*_row_and_byte_totals(F.lit(True), "due"))
            .collect()
        )
        if pending_totals:
            for day, n_rows, n_bytes in pending_totals:
                rows_before, bytes_before = state["judged"].get(str(day), (0, 0))
                state["judged"][str(day)] = [
                    rows_before + n_rows,
                    bytes_before + n_bytes,
                ]
            days = [day for day, *_ in pending_totals]
            state["unreported"] = sorted({*state["unreported"], *map(str, days)})
            stored_df = self.read().filter(F.col("partition_date").isin(days))
            merged_df = stored_df.unionByName(
                self._judged(stored_df.filter(_is_due_for_retention(cutoff)))
            )
            self._table.commit(
                merged_df.filter(F.col("kept_as").isNotNull()),
                covering=days,
                state=state,
            )
        if state["unreported"]:
            self._report({day: state["judged"][day] for day in state["unreported"]})
            self._table.record_state(state | {"unreported": []})

    def _state(self) -> dict:
        return {"loads": {}, "judged": {}, "unreported": []} | self._table.state()

    def _arrivals(self, known_loads: Loads) -> tuple[DataFrame, Loads]:
        news_df = self._corpus.table("news")
        updated_loads = find_updated_loads(news_df, known_loads)
        increment_df = news_df.filter(in_load_increment(known_loads, updated_loads))
        return (
            increment_df.withColumn("kept_as", F.lit(None).cast("string")),
            known_loads | updated_loads,
        )

    def _judged(self, df: DataFrame) -> DataFrame:
        """Set ``kept_as`` to the first applicable retention reason, or null if there is none.

        Only usable articles are searched for hits.
        """
        corpus = self._corpus
        search_text = F.when(corpus.is_usable(), F.col("search_text"))
        articles_df = corpus.normalise(df).withColumn("search_text", search_text)
        reviewed_ids_df = corpus.table("mention_reviews").select(
            F.col("gkgrecordid").alias("reviewed")
        )
        is_reviewed = F.col("gkgrecordid") == F.col("reviewed")
        return (
            corpus.matcher(corpus.both_dictionaries)
            .annotate(articles_df)
            .join(
                keys_with_join_hint(reviewed_ids_df.distinct(), "reviewed"),
                is_reviewed,
                "left",
            )
            .withColumn(
                "kept_as", F.when(has_hit(), "evidence").when(is_reviewed, "reviewed")
            )
            .select(df.columns)
        )

    def _report(self, evaluated_totals: dict[str, list[int]]) -> None:
        """Write ledger entries for the given days, computing removed as evaluated minus kept."""
        entries = [
            {"partition_date": day, "n_rows": n_rows, "n_bytes": n_bytes}
            for day, (n_rows, n_bytes) in evaluated_totals.items()
        ]
        entry_type = "array<struct<partition_date:date,n_rows:bigint,n_bytes:bigint>>"
        totals_df = single_row(self._corpus.spark).select(
            F.inline(array_literal(entries, entry_type))
        )
        remaining_df = self.read().filter(
            F.col("partition_date").isin(*map(date.fromisoformat, evaluated_totals))
        )
        retained_totals_df = remaining_df.groupBy("partition_date").agg(
            *_row_and_byte_totals(F.col("kept_as").isNotNull(), "kept")
        )
        self._ledger.replace_partitions(
            totals_df.join(retained_totals_df, "partition_date", "left")
            .fillna(0)
            .withColumns(
                {
                    f"{unit}_removed": F.col(f"n_{unit}") - F.col(f"{unit}_kept")
                    for unit in ("rows", "bytes")
                }
            )
        )


def _is_due_for_retention(cutoff: date) -> Column:
    return (F.col("partition_date") < cutoff) & F.col("kept_as").isNull()


def _record_size_bytes() -> Column:
    return sum(
        F.coalesce(F.octet_length(field).cast("long"), F.lit(0))
        for field in RECORD_FIELDS
    )


def _row_and_byte_totals(condition: Column, suffix: str) -> list[Column]:
    n_bytes = total(F.when(condition, _record_size_bytes()))
    return [
        F.count_if(condition).alias(f"rows_{suffix}"),
        n_bytes.alias(f"bytes_{suffix}"),
    ]
