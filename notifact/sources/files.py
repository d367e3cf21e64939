"""Small-file I/O through the Hadoop FileSystem API, for any location Spark can read: local, HDFS or object storage."""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_PATH_CLASS = "org.apache.hadoop.fs.Path"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def input_bytes(df: DataFrame) -> int:
    """Return the total input size of a DataFrame in bytes, using plan statistics without accessing any file."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(index).computeStats().sizeInBytes()))
        for index in range(sources.size())
    )


class Folder:
    """A directory on any file system that the Spark session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, _PATH_CLASS)
        root = self._to_path(str(path))
        self._file_system = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._file_system.makeQualified(root)
        self.path: str = self._root.toString()

    def exists(self, name: str = ".") -> bool:
        return self._file_system.exists(self._child(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        entries = self._file_system.listStatus(self._child(subfolder))
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Never overwrites an existing file."""
        target = self._child(name)
        temp_path = self._to_path(target.getParent(), f".{uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._file_system.exists(target) or not self._file_system.rename(
            temp_path, target
        ):
            raise FileExistsError(f"{self.path}/{name} was written by someone else.")

    def create_for_this_run(self) -> None:
        """Create this folder and mark it for deletion on application exit. It must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._root)
        self._file_system.deleteOnExit(self._root)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry within this folder. The destination must not already exist."""
        target = self._child(new_name)
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            self._child(name), target
        ):
            raise OSError(f"{self.path}/{name} could not be moved to {new_name}.")

    def remove_own(self, name: str) -> None:
        """Recursively delete a subfolder. Use only on subfolders that the caller created during this run."""
        self._file_system.delete(self._child(name), True)

    def _child(self, name: str):
        return self._to_path(self._root, name)
