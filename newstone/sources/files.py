"""Path utilities built on the Hadoop FileSystem API."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A local, HDFS or object-store path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, child: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self._location}/{child}")

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and authority."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def claim(self) -> str:
        """Mark this path as owned by the library and return its location.

        A sibling marker file records ownership, so a rerun can overwrite its own output but a
        mistyped output directory cannot destroy unrelated data. Raises ``FileExistsError`` if
        the path exists without a marker.
        """
        parent, _, name = self._location.rpartition("/")
        marker = SharedPath(self._spark, f"{parent}/_{name}.newstone")
        if not marker.exists():
            if self.exists():
                raise FileExistsError(f"{self} was not written by this library")
            marker.write_text("")
        return self._location

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: "SharedPath") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class TempDirectory(SharedPath):
    """A new, randomly named temporary directory. Only this path type supports deletion."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/newstone-scratch-{uuid.uuid4().hex}"
        )
        self.make_folder()

    def remove(self) -> None:
        self._files.delete(self._path, True)
