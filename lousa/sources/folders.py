"""List folders and manage small marker files through Spark's Hadoop file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from lousa.session import new_work_folder


class Folder:
    """A folder on any storage that the session is configured for. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._filesystem = hadoop_path.getFileSystem(hadoop_conf)
        self.path: str = self._filesystem.makeQualified(hadoop_path).toString()

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, purpose: str) -> Iterator["Folder"]:
        """Yield a temporary folder in the shared work folder, and delete it recursively on exit."""
        folder = cls(spark, new_work_folder(spark, purpose))
        try:
            yield folder
        finally:
            folder._filesystem.delete(folder._at(""), True)

    def names(self, subfolder: str = "") -> list[str]:
        """List the entry names in this folder, or in ``subfolder`` if given."""
        if not self.has(subfolder):
            return []
        entries = self._filesystem.listStatus(self._at(subfolder))
        return [entry.getPath().getName() for entry in entries]

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the relative path ``name``."""
        return self._filesystem.exists(self._at(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._filesystem.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def n_bytes(self, name: str) -> int:
        """Return the total size in bytes of all files under the relative path ``name``."""
        return self._filesystem.getContentSummary(self._at(name)).getLength()

    def overwrite_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file in place. Concurrent readers may find it missing or partial."""
        stream = self._filesystem.create(self._at(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically by writing a temp file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.part"
        self.overwrite_text(temp_name, text)
        if not self._filesystem.rename(self._at(temp_name), self._at(name)):
            raise OSError(f"could not create {self.path}/{name}")

    def _at(self, name: str):
        return self._new_path(f"{self.path}/{name}")
