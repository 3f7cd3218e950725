"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._to_path(self / name))

    def is_file(self, name: str = "") -> bool:
        return self._files.isFile(self._to_path(self / name))

    def names(self, name: str = "") -> list[str]:
        """List the non-hidden entries in this directory, or in the subdirectory ``name``."""
        if not self.exists(name):
            return []
        entries = [
            status.getPath().getName()
            for status in self._files.listStatus(self._to_path(self / name))
        ]
        return [entry for entry in entries if not entry.startswith(("_", "."))]

    def total_bytes(self) -> int:
        return self._files.getContentSummary(self._to_path(self.path)).getLength()

    def create(self, name: str = "") -> None:
        self._files.mkdirs(self._to_path(self / name))

    def rename(self, src: str, dst: str) -> None:
        if self.exists(dst) or not self._files.rename(
            self._to_path(self / src), self._to_path(self / dst)
        ):
            raise OSError(f"cannot rename {self / src} to {self / dst}")

    def remove(self, name: str) -> None:
        self._files.delete(self._to_path(self / name), True)
