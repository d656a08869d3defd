"""Tables stored as plain Parquet or JSON directories, with idempotent writes."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newstone.session import run_concurrently
from newstone.sources.files import SharedPath

# The values are uppercase because Spark would uppercase the "i" incorrectly in a Turkish locale.
_STATIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "STATIC"}
_DYNAMIC_OVERWRITE_OPTIONS = {"partitionOverwriteMode": "DYNAMIC"}


class WriteDistribution(Enum):
    """How rows are distributed across write tasks."""

    # No shuffle, for tables that keep the partitioning of their input.
    AS_IS = auto()
    # Rebalance for well-sized files: split large partitions and coalesce small ones.
    BALANCED = auto()
    # One file per partition, written in parallel. Use for partitions of bounded size.
    ONE_FILE_EACH = auto()


@dataclass(frozen=True)
class TableSpec:
    """The name, declared schema and layout of a stored table."""

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    layout: WriteDistribution = WriteDistribution.BALANCED

    def at(self, spark: SparkSession, base_dir: str) -> "Table":
        return Table(
            spark, self, SharedPath(spark, f"{base_dir.rstrip('/')}/{self.name}")
        )


class Table:
    """A file-backed table. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, spec: TableSpec, path: SharedPath):
        self.spark = spark
        self.spec = spec
        self.path = path
        self.schema = StructType.fromDDL(spec.schema)

    def exists(self) -> bool:
        return self.path.exists()

    def read(self) -> DataFrame:
        """Read the table with its declared schema. The result is empty if it does not exist."""
        if not self.exists():
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).format(self.spec.file_format)
        return reader.load(str(self.path)).select(self.schema.names)

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the top-level partitions whose values appear in ``df``."""
        if not self.spec.partition_by or not self.exists():
            return self.read()
        partition_col = F.col(self.spec.partition_by[0]).cast("string")
        partition_values = [
            value for (value,) in df.select(partition_col).distinct().collect()
        ]
        return self.read().filter(partition_col.isin(partition_values))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``, clearing its state and applied-change log."""
        writer = self._writer(df).options(**_STATIC_OVERWRITE_OPTIONS)
        writer.save(self.path.claim(), mode="overwrite")

    def replace_partitions(
        self, df: DataFrame, covering: Iterable[object] = ()
    ) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged.

        ``covering`` lists the partition values in scope for this write. Any of them with no rows
        in ``df`` is truncated so that it does not retain stale data.
        """
        partition_dirs = {f"{self.spec.partition_by[0]}={value}" for value in covering}
        existing_dirs = (
            partition_dirs.intersection(self.path.children()) if partition_dirs else ()
        )
        old_files = {name: (self.path / name).children() for name in existing_dirs}
        writer = self._writer(df).options(**_DYNAMIC_OVERWRITE_OPTIONS)
        writer.save(self.path.claim(), mode="overwrite")
        stale_dirs = [
            name
            for name, files in old_files.items()
            if (self.path / name).children() == files
        ]
        run_concurrently(
            self.spark, *[partial(self._empty_partition, name) for name in stale_dirs]
        )

    def append_new(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append rows whose key is not yet in the table. A rerun completes a partial append."""
        if self.exists():
            df = df.join(
                self.read_partitions_of(df).select(*key_cols),
                list(key_cols),
                "left_anti",
            )
        self._writer(df).save(self.path.claim(), mode="append")

    def commit(
        self,
        df: DataFrame,
        change_ids: Sequence[str] = (),
        covering: Iterable[object] = (),
        state: Mapping | None = None,
    ) -> None:
        """Overwrite partitions with rows derived from the table itself.

        These rows cannot be recomputed from a partially overwritten table, so they are staged
        first and ``recover`` can finish an interrupted commit. ``change_ids`` identifies the
        changes included in ``df``, for ``has_applied``. ``state`` is saved in the same commit.
        """
        self.path.claim()
        staging_dir = self.path / "_journal/staged"
        df.select(self.schema.names).write.parquet(str(staging_dir), mode="overwrite")
        manifest = {
            "changes": list(change_ids),
            "covering": [str(value) for value in covering],
        }
        (staging_dir / "_manifest").write_text(json.dumps(manifest | {"state": state}))
        (staging_dir / "_manifest").move_to(staging_dir / "_ready")
        self.recover()

    def recover(self) -> None:
        """Publish any pending staged commit. Call this before reading the table for a new commit."""
        staging_dir = self.path / "_journal/staged"
        if not (staging_dir / "_ready").exists():
            return
        manifest = json.loads((staging_dir / "_ready").read_text())
        staged_df = self.spark.read.schema(self.schema).parquet(str(staging_dir))
        self.replace_partitions(staged_df, manifest["covering"])
        for change_id in manifest["changes"]:
            (self.path / f"_journal/applied/{change_id}").write_text("")
        if manifest.get("state") is not None:
            self.record_state(manifest["state"])
        (staging_dir / "_ready").move_to(staging_dir / "_published")

    def has_applied(self, change_id: str) -> bool:
        """Return whether the given change has been committed to the table."""
        self.recover()
        return (self.path / f"_journal/applied/{change_id}").exists()

    def state(self) -> dict:
        """Return the latest state saved by the table's job, or an empty dict if there is none."""
        self.recover()
        states_dir = self.path / "_journal/states"
        versions = states_dir.children()
        return json.loads((states_dir / versions[-1]).read_text()) if versions else {}

    def record_state(self, state: Mapping) -> None:
        """Atomically replace the state, which must be small and JSON-serializable."""
        self.path.claim()
        temp_file = self.path / "_journal/next_state"
        states_dir = self.path / "_journal/states"
        temp_file.write_text(json.dumps(state))
        states_dir.make_folder()
        temp_file.move_to(states_dir / f"{len(states_dir.children()):010}")

    def _empty_partition(self, partition_dir: str) -> None:
        empty_df = self._no_rows().drop(*self.spec.partition_by)
        empty_df.write.save(
            str(self.path / partition_dir), self.spec.file_format, mode="overwrite"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(self.schema.names)
        if self.spec.layout is WriteDistribution.BALANCED:
            df = df.hint("rebalance", *self.spec.partition_by)
        elif self.spec.layout is WriteDistribution.ONE_FILE_EACH:
            n_tasks = self.spark.sparkContext.defaultParallelism
            df = df.repartition(n_tasks, *self.spec.partition_by)
        writer = df.write.format(self.spec.file_format).option(
            "ignoreNullFields", False
        )
        return writer.partitionBy(*self.spec.partition_by)

    def _no_rows(self) -> DataFrame:
        null_cols = [
            F.lit(None).cast(column.dataType).alias(column.name)
            for column in self.schema
        ]
        return self.spark.range(0).select(null_cols).limit(0)
