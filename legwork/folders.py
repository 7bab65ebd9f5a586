"""Directory utilities for any file system that Spark can write to: local disk, HDFS or an object store."""

from urllib.parse import quote

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API using the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._path_class(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, for tasks that access the directory without Spark."""
        return self._files.makeQualified(self._location).toUri().toASCIIString()

    def names(self, pattern: str = "*") -> list[str]:
        """List the relative paths matching the glob ``pattern``. A missing directory gives an empty list."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._child(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def touch(self, name: str) -> None:
        """Create an empty file in the directory."""
        self._files.create(self._child(name), False).close()

    def move_in(self, source: str, name: str) -> None:
        """Move ``source`` into the directory as ``name`` with a single rename."""
        self._files.mkdirs(self._location)
        if not self._files.rename(self._path_class(source), self._child(name)):
            raise OSError(f"could not move {source} into {self.path}")

    def _child(self, name: str):
        return self._path_class(self._location, name)


def build_folder_name(stem: str, **parameters: object) -> str:
    """Build a readable name unique to the parameters, such as ``pairs+more_than-3``. None values are omitted."""
    suffixes = [
        f"{name}-{quote(str(value), safe='')}"
        for name, value in parameters.items()
        if value is not None
    ]
    return "+".join([stem, *suffixes])
