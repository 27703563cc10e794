"""Hadoop FileSystem helpers for file operations that the DataFrame API doesn't provide."""

import re
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that the session can access: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(str(path)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self.uri = self._system.makeQualified(self._path(str(path))).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._system.exists(self._path(self / name))

    def names(self) -> list[str]:
        """Return the sorted names of the folder's entries, or an empty list if it doesn't exist."""
        if not self._system.exists(self._path(self.uri)):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(self.uri))
        )

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when a file is added, removed or replaced."""
        path = self._path(self.uri)
        summary = self._system.getContentSummary(path)
        status = self._system.getFileStatus(path)
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, changed at {status.getModificationTime()}"

    def read_text(self, name: str) -> str:
        return self.read(name).decode()

    def read(self, name: str) -> bytes:
        stream = self._system.open(self._path(self / name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create(self, name: str, content: bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._path(self / f"_draft-{uuid.uuid4().hex}")
        target_path = self._path(self / name)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self / name)


class NewFolder(Folder):
    """A uniquely named folder, created on instantiation. Only folders created this way can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path(self.uri))

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path(self.uri))
        self._system.delete(self._path(self.uri), True)

    def remove_wave(self, wave: int) -> None:
        """Delete one ``wave`` partition of the table in this folder."""
        self._system.delete(self._path(self / f"wave={wave:d}"), True)


class TemporaryFolder(NewFolder):
    """A new folder that is deleted when the Spark application exits, unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, parent, "scratch")
        self._system.deleteOnExit(self._path(self.uri))


def literal_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark treats input paths as glob patterns."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
