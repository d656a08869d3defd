"""Spark session setup and reliable checkpointing that tolerates executor loss."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from importlib.resources.abc import Traversable
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from newstone.sources.files import SharedPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

DEFAULT_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_applications_with_library: set[str] = set()


def build_session(
    master: str | None = None, options: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults; ``master`` is left to spark-submit if unset."""
    builder = SparkSession.builder.appName("newstone")
    if master:
        builder = builder.master(master)
    return prepare(builder.config(map=DEFAULT_OPTIONS | (options or {})).getOrCreate())


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the configuration that all jobs require to a session, which may be externally created.

    Sets the time zone to UTC and forces skew join optimization, even if it adds a shuffle.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
    if _is_local(spark):
        # Streaming queries cannot coalesce small partitions. Tasks, file opens and directory
        # listings are all cheap in local mode.
        local_defaults = {
            "spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 128 * 1024,
            "spark.sql.files.openCostInBytes": 256 * 1024,
            "spark.sql.sources.parallelPartitionDiscovery.threshold": 4_096,
            # The default manager spawns a process for every rename on a local disk.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing."
                "FileSystemBasedCheckpointFileManager"
            ),
        }
        for name, value in local_defaults.items():
            if spark.conf.get(name, None) is None:
                spark.conf.set(name, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not _is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="newstone-"))
    return spark.sparkContext.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared folder."""
    return (
        output_dir
        or f"{get_shared_folder(spark).rstrip('/')}/newstone-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared folder so multiple consumers do not rescan the source."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_library(spark: SparkSession) -> None:
    """Distribute this library as a zip so Python workers can import it without installing it."""
    context = spark.sparkContext
    if context.applicationId in _applications_with_library:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        for name, source in _iter_source_files(files("newstone"), "newstone"):
            zip_file.writestr(name, source)
    zip_path = SharedPath(spark, f"{resolve_output_folder(spark, None)}.zip")
    zip_path.write_bytes(buffer.getvalue())
    context.addPyFile(zip_path.uri())
    _applications_with_library.add(context.applicationId)


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
