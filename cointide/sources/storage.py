"""File system operations that Spark's readers and writers lack, using the session's Hadoop configuration."""

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._store = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def uri(self) -> str:
        """Return the encoded, fully qualified URI, including the scheme and host even if the path omitted them."""
        return self._store.makeQualified(self._path).toUri().toASCIIString()

    def entries(self) -> list[str]:
        """Return the names of this folder's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._store.listStatus(self._path)
        ]

    def touch(self) -> None:
        """Create an empty marker file."""
        self._store.create(self._path).close()

    def rename(self, name: str) -> None:
        """Rename the file within its parent folder."""
        if not self._store.rename(
            self._path, self._make_path(self._path.getParent(), name)
        ):
            raise OSError(f"Could not rename {self._path.toString()} to {name}.")
