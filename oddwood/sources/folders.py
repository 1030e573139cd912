"""File operations missing from the DataFrame API, for any file system Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on the local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching the glob, or an empty list if the folder is missing."""
        entries = self._files.globStatus(self._to_path(self._path, pattern))
        return sorted(entry.getPath().getName() for entry in entries or ())

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each entry matching the glob, keyed by name."""
        entries = self._files.globStatus(self._to_path(self._path, pattern))
        paths = [entry.getPath() for entry in entries or ()]
        return {
            path.getName(): self._files.getContentSummary(path).getLength()
            for path in paths
        }

    def add_marker(self, name: str) -> None:
        """Create an empty marker file. Creation is atomic because there is no content to write."""
        self._files.create(self._to_path(self._path, name), False).close()


class TemporaryFolder(Folder):
    """A temporary subfolder of `parent`, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/oddwood-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        if self._files.exists(self._path):
            raise FileExistsError(self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
