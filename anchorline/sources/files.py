"""File operations that Spark's readers and writers don't provide, for any Hadoop-compatible file system."""

import contextlib

from pyspark.sql import SparkSession


class Folder:
    """A wrapper around the Hadoop FileSystem API for paths under one directory, which need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every session."""
        return self._files.makeQualified(self._below()).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to the folder."""
        return sorted(self._matches(pattern))

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file that matches ``pattern``."""
        return {
            relative_path: status.getLen()
            for relative_path, status in self._matches(pattern).items()
        }

    def read(self, relative_path: str) -> bytes:
        """Read a small file into memory."""
        with contextlib.closing(self._files.open(self._below(relative_path))) as stream:
            return bytes(stream.readAllBytes())

    def create(self, relative_path: str, contents: bytes) -> None:
        """Write a small file to a temporary path and then rename it, so that readers never see a partial write."""
        with contextlib.closing(
            self._files.create(self._below(f"{relative_path}.partial"))
        ) as stream:
            stream.write(contents)
        self.rename(f"{relative_path}.partial", relative_path)

    def rename(self, src_path: str, dst_path: str) -> None:
        """Rename a file, creating parent directories as needed. The destination must not already exist."""
        if not self._files.exists(parent := self._below(dst_path).getParent()):
            self._files.mkdirs(parent)
        if not self._files.rename(self._below(src_path), self._below(dst_path)):
            raise OSError(f"cannot rename {src_path} to {dst_path} in {self.path}")

    def delete(self, relative_path: str = "") -> None:
        """Recursively delete the folder or a path under it. The caller must have written it during the current run."""
        self._files.delete(self._below(relative_path), True)

    def _matches(self, pattern: str) -> dict:
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(self._below(pattern)) or ()
        return {
            "/".join(status.getPath().toString().split("/")[-depth:]): status
            for status in statuses
        }

    def _below(self, relative_path: str = ""):
        return self._new_path(f"{self.path}/{relative_path}")
