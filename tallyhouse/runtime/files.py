"""Small-file operations on any Hadoop-compatible file system (HDFS, object store, local)."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, DataFrameReader, SparkSession


class FileEntry(NamedTuple):
    """A file or folder, with its qualified path."""

    path: str
    is_folder: bool
    size: int
    modified: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def load_files(reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
    """Load the given qualified file paths, treating any special characters literally."""
    if any(
        ":" in path.partition("/")[2] and escape_glob(path) != path for path in paths
    ):
        # Hadoop cannot expand a glob containing a colon. With globbing disabled, Spark lists some
        # files more than once unless the lookup is recursive.
        return reader.load(list(paths), __globPaths__=False, recursiveFileLookup=True)
    return reader.load(list(map(escape_glob, paths)))


class HadoopFileSystem:
    """Wrapper for the Hadoop file system at `location`, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the absolute path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def list(self, folder: str) -> Sequence[FileEntry]:
        """Return a folder's direct children sorted by name, or an empty list if it is missing."""
        statuses = (
            self._fs.listStatus(self._path(folder)) if self.exists(folder) else []
        )
        return sorted(
            FileEntry(
                status.getPath().toString(),
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in statuses
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def find_files(self, pattern: str) -> Sequence[str]:
        """Return the sorted, qualified paths of the files matching a glob pattern."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sorted(
            status.getPath().toString() for status in statuses if status.isFile()
        )

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str, overwrite: bool = False) -> None:
        self.write_bytes(path, text.encode(), overwrite)

    def write_bytes(self, path: str, content: bytes, overwrite: bool = False) -> None:
        """Write a small file atomically, so readers never see partial content."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path, overwrite)

    def rename(self, source: str, target: str, overwrite: bool = False) -> None:
        """Rename atomically. Raise if the target exists, unless `overwrite` is set."""
        if not self.exists(target):
            if not self._fs.rename(self._path(source), self._path(target)):
                raise OSError(f"could not rename {source} to {target}")
        elif overwrite:
            self._rename_over(source, target)
        else:
            raise FileExistsError(target)

    def new_folder(self, parent: str, prefix: str) -> OwnedFolder:
        """Return a handle to a uniquely named folder under `parent`."""
        return OwnedFolder(
            self._fs, self._path, self.qualified(f"{parent}/{prefix}{uuid4().hex}")
        )

    def _rename_over(self, source: str, target: str) -> None:
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._settings
        )
        context.rename(self._path(source), self._path(target), options)


class OwnedFolder:
    """A uniquely named folder owned by this run. The library never deletes any other folder."""

    def __init__(self, file_system: JavaObject, path_class: JavaClass, path: str):
        self._fs = file_system
        self._parse = path_class
        self.path = path

    def remove(self) -> None:
        self._fs.delete(self._parse(self.path), True)

    def remove_at_exit(self) -> None:
        """Create the folder and register it for deletion when the application exits."""
        self._fs.mkdirs(self._parse(self.path))
        self._fs.deleteOnExit(self._parse(self.path))
