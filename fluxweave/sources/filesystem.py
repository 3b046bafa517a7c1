"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._hadoop_path = self._gateway.jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(self.path)
        self._fs = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, as required by readers outside Spark."""
        return self._fs.makeQualified(self._location).toUri().toString()

    def full(self) -> str:
        """Return the fully qualified path in Spark's format, without URI escaping."""
        return self._fs.makeQualified(self._location).toString()

    def is_file(self) -> bool:
        """Return whether the path points to a single file."""
        return self._fs.isFile(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._fs.exists(self._location):
            return []
        names = (
            path.rpartition("/")[2] for path in self._listing().split("\0") if path
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._fs.open(self._hadoop_path(self._location, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small text file atomically. The file must not already exist."""
        temp_path = self._hadoop_path(self._location, f"_{uuid.uuid4().hex}")
        target_path = self._hadoop_path(self._location, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")

    def _listing(self) -> str:
        """Return all entry paths, NUL-delimited. Joining in the JVM avoids per-entry Py4J calls."""
        java = self._gateway.jvm.java
        hadoop = self._gateway.jvm.org.apache.hadoop
        paths = hadoop.fs.FileUtil.stat2Paths(self._fs.listStatus(self._location))
        object_array = self._gateway.new_array(java.lang.Object, len(paths))
        java.lang.System.arraycopy(paths, 0, object_array, 0, len(paths))
        return hadoop.util.StringUtils.join("\0", java.util.Arrays.asList(object_array))


class TemporaryFolder(Folder):
    """A newly created directory that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self._fs.exists(self._location):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._location)
        self._fs.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._location, True)
        self._fs.cancelDeleteOnExit(self._location)
