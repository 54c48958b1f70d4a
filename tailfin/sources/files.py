"""Path utilities for any Hadoop-compatible file system configured in Spark."""

from pyspark.sql import SparkSession


class SharedPath:
    """A local, HDFS or object-store path, for directory listings and small metadata files."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location}/{name}")

    def __str__(self) -> str:
        return self.location

    def uri(self) -> str:
        """Return the fully qualified URI, for libraries that are unaware of Spark's default file system."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return True if the path is an existing file or directory."""
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return True if the path is an existing file."""
        fs, path = self._resolve()
        return fs.isFile(path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self) -> str:
        """Read the entire file as UTF-8 text."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite the file, creating parent directories as needed."""
        fs, path = self._resolve()
        stream = fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
