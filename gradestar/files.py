"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A path on the cluster's storage (HDFS, an object store or a mounted directory)."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def last_child(self, pattern: str) -> str | None:
        """Return the last entry name, in sort order, that matches a glob pattern, or None if none match."""
        matches = self._files.globStatus((self / pattern)._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def children(self, pattern: str) -> list[str]:
        """List the names of the directory entries that match a glob pattern."""
        return [
            match.getPath().getName()
            for match in self._files.globStatus((self / pattern)._path) or ()
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write to a temporary file and rename it, so that readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self} was written by another job")
