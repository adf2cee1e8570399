"""Small-file operations on any file system accessible to the Spark session."""

import re

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def exists(self, name: str = "") -> bool:
        """Return whether the relative path `name` exists. Defaults to the folder itself."""
        return self._fs.exists(self._child(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern, which may span subfolders."""
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last direct child name matching a glob pattern, or None."""
        matches = self._glob(pattern)
        return matches[-1].getPath().getName() if matches else None

    def measure(self, name: str) -> tuple[int, int]:
        """Return the file count and total size in bytes of a subfolder."""
        summary = self._fs.getContentSummary(self._child(name))
        return summary.getFileCount(), summary.getLength()

    def read_text(self, name: str) -> str:
        """Read the full contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def make(self, name: str) -> None:
        """Create a subfolder if it does not exist."""
        self._fs.mkdirs(self._child(name))

    def move(self, source_path: str, name: str) -> None:
        """Move the full path `source_path` to the relative path `name`, which must not exist."""
        target = self._child(name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._hadoop_path(source_path), target
        ):
            raise OSError(f"Could not rename {source_path} to {target}")

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder."""
        self._fs.delete(self._child(name), True)

    def _glob(self, pattern: str):
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        return self._fs.globStatus(self._hadoop_path(f"{escaped_path}/{pattern}")) or []

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
