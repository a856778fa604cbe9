"""File system operations that Spark's reader and writer don't provide."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``root``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def matching(self, base_dir: str, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to ``base_dir``."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._path(f"{base_dir}/{pattern}"))
        if not matches:
            return []
        # Join in the JVM: fetching thousands of paths individually costs three Py4J calls each.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(matches)
        joined = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return sorted("/".join(path.split("/")[-depth:]) for path in joined.split("\0"))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def modified_at(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def usage(self, path: str) -> tuple[int, int]:
        """Return the number of files at or under ``path``, and their total size in bytes."""
        summary = self._system.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._path(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{path} was published by another writer")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        self._system.deleteOnExit(self._path(path))
