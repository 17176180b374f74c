"""Directory utilities for any Hadoop-compatible file system."""

import uuid

from pyspark import SparkContext


class Folder:
    """A directory on the file system resolved from its path, such as HDFS, S3 or local disk."""

    def __init__(self, context: SparkContext, path: str):
        self._context = context
        self._hadoop_path = context._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(path)
        self._file_system = root.getFileSystem(context._jsc.hadoopConfiguration())
        self.path = self._file_system.makeQualified(root).toString()

    def folder_names(self, holding: str = "") -> list[str]:
        """Return sorted subdirectory names, optionally only those with a file named ``holding``."""
        statuses = self._file_system.globStatus(self._child(f"*/{holding}")) or []
        if holding:
            return sorted(status.getPath().getParent().getName() for status in statuses)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def subfolders(self) -> list["Folder"]:
        """Return the subdirectories sorted by name."""
        return [
            Folder(self._context, f"{self.path}/{name}") for name in self.folder_names()
        ]

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of this directory, or of its child ``name``."""
        return self._file_system.getContentSummary(self._child(name)).getLength()

    def exists(self) -> bool:
        return self._file_system.exists(self._child(""))

    def create(self) -> None:
        self._file_system.mkdirs(self._child(""))

    def new_subfolder(self, prefix: str, remove_at_exit: bool) -> str:
        """Create a uniquely named subdirectory and return its path."""
        subdir = self._child(f"{prefix}-{uuid.uuid4().hex}")
        self._file_system.mkdirs(subdir)
        if remove_at_exit:
            self._file_system.deleteOnExit(subdir)
        return subdir.toString()

    def move(self, name: str, target: "Folder") -> None:
        """Atomically move the child ``name`` into ``target``."""
        if not self._file_system.rename(self._child(name), target._child(name)):
            raise OSError(f"Could not move {name} from {self.path} to {target.path}")

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._file_system.create(self._child(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
