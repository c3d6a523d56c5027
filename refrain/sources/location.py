"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, used for listings and metadata files. Data I/O always uses DataFrames."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def names(self) -> list[str]:
        """List the entry names in this directory. Return an empty list if the path is a file or doesn't exist."""
        if not self._files.isDirectory(self._hadoop_path):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._hadoop_path)
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_file = (
            Location(self._spark, self._hadoop_path.getParent().toString())
            / f"_{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(
            temp_file._hadoop_path, self._hadoop_path
        ):
            temp_file.remove()
            raise FileExistsError(self.path)

    def remove(self) -> None:
        """Recursively delete this file or directory. Use only on paths that the caller named and created."""
        self._files.delete(self._hadoop_path, True)
