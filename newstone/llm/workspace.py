"""Spark session configuration and intermediate table storage for the corpus operators."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from newstone import session
from newstone.sources.files import TempDirectory

ARROW_BATCH_BYTES = 4 * 1024 * 1024
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep Parquet row groups small even when a single row is several megabytes.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}

# The function an operator uses to checkpoint its result: ``store`` or ``Workspace.store``.
CheckpointFn = Callable[[DataFrame], DataFrame]


def configure_session(spark: SparkSession | None = None) -> SparkSession:
    """Ship this library to the session's Python workers and limit the Arrow batch size."""
    spark = session.prepare(spark or SparkSession.active())
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH_BYTES)
    session.ship_library(spark)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a new table in the shared folder, where it survives executor loss."""
    return _write_and_reload(
        rows, session.resolve_output_folder(rows.sparkSession, None)
    )


class Workspace:
    """Context manager for temporary tables in the shared folder, which are deleted on exit.

    The shuffle partition count is tuned for full texts, so narrow tables would be written as many
    small files. Set ``max_files`` to repartition the computed rows into fewer files.
    """

    def __init__(self, spark: SparkSession, max_files: int | None = None):
        self._spark, self._max_files = spark, max_files
        self._folder = TempDirectory(spark, session.get_shared_folder(spark))
        self._n_tables = 0

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove()

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` as a temporary table in this workspace."""
        if self._max_files and self._max_files < get_shuffle_partitions(self._spark):
            rows = rows.repartition(self._max_files)
        return _write_and_reload(rows, self._new_path())

    def store_all(self, dfs: Iterable[DataFrame], schema: str) -> DataFrame:
        """Write the DataFrames sequentially to this workspace and read them back as one table."""
        table_path = self._new_path()
        part_paths = []
        for df in dfs:
            part_paths.append(f"{table_path}/{len(part_paths)}")
            _write_and_reload(df, part_paths[-1])
        return self._spark.read.schema(schema).parquet(*part_paths)

    def _new_path(self) -> str:
        self._n_tables += 1
        return str(self._folder / f"table-{self._n_tables}")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with _eager_shuffle_cleanup(rows.sparkSession):
        rows.write.options(**_SMALL_ROW_GROUPS).parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a write finishes instead of at garbage collection."""
    original_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if original_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP, original_value)
