"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on the file system resolved from its path. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._hadoop_path(self.path).getFileSystem(hadoop_conf)

    def qualified_path(self) -> str:
        """Return the fully qualified path, which resolves identically in any session or catalog."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        root = self._hadoop_path(self.path)
        if not self._files.exists(root):
            return []
        return [entry.getPath().getName() for entry in self._files.listStatus(root)]

    def holds(self, name: str) -> bool:
        """Return whether an entry exists at the relative path ``name``."""
        return self._files.exists(self._hadoop_path(self.path, name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under the relative path ``name``."""
        return self._files.getContentSummary(
            self._hadoop_path(self.path, name)
        ).getLength()

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small text file by writing a temporary file and renaming it once complete."""
        target_path = self._hadoop_path(self.path, name)
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._files.open(self._hadoop_path(self.path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
