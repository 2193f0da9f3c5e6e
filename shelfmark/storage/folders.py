"""Basic file operations for any Hadoop-compatible file system."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import SparkSession


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under `parent`. Paths with the same prefix sort by timestamp."""
    return f"{parent.rstrip('/')}/{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


class Folder:
    """A folder whose entries are accessed by relative path. Never overwrites or deletes files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the named entry (by default, the folder itself) exists."""
        return self._files.exists(self._entry(name))

    def count(self, name: str) -> int:
        """Return the number of entries in a subfolder, or 0 if it does not exist."""
        return (
            len(self._files.listStatus(self._entry(name))) if self.exists(name) else 0
        )

    def make(self, name: str = ".") -> None:
        """Create a subfolder (by default, the folder itself) if it does not exist."""
        self._files.mkdirs(self._entry(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small file, raising `FileExistsError` if it already exists."""
        temp_name = f"_drafts/{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._entry(name)
        self._files.mkdirs(target.getParent())
        if self.exists(name) or not self._files.rename(self._entry(temp_name), target):
            raise FileExistsError(f"{self.path}/{name}")

    def _entry(self, name: str):
        return self._new_path(self._root, name)


class OwnedFolder(Folder):
    """A uniquely named folder that only the instance that created it may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, make_unique_path(parent, prefix))
        self.make()

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        self._files.delete(self._root, True)
