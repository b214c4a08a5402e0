"""Small text files in any file system that Spark can write to, without a Spark job for each.

A file appears whole or not at all: it is written under a hidden name and then renamed.
"""

from __future__ import annotations

import threading
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

#: Renames are atomic between jobs as far as the file system's are; this makes them so between threads.
_RENAMING = threading.Lock()


class SmallFiles:
    """The files of one folder, by name."""

    def __init__(self, spark: SparkSession, folder: str):
        context = spark.sparkContext
        self._hadoop, self._gateway = context._jvm.org.apache.hadoop.fs, context._gateway
        self._text = context._jvm.org.apache.commons.io.IOUtils
        self.folder = folder.rstrip("/")
        path = self._path(self.folder)
        configuration = context._jsc.hadoopConfiguration()
        self._files = path.getFileSystem(configuration)
        self._renaming = self._hadoop.FileContext.getFileContext(self._files.getUri(), configuration)

    def _path(self, text: str):
        return self._hadoop.Path(text)

    def exists(self) -> bool:
        """Whether the folder is there."""
        return self._files.exists(self._path(self.folder))

    def names(self) -> list[str]:
        """Names of the visible files and folders, sorted."""
        if not self.exists():
            return []
        listed = (status.getPath().getName() for status in self._files.listStatus(self._path(self.folder)))
        return sorted(name for name in listed if not name.startswith("."))

    def read(self, name: str) -> str:
        stream = self._files.open(self._path(f"{self.folder}/{name}"))
        try:
            return self._text.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create(self, name: str, text: str) -> bool:
        """Write a new file; False, and nothing changes, if the name is taken."""
        hidden, final = (self._path(f"{self.folder}/{part}") for part in (f".{uuid.uuid4().hex}", name))
        stream = self._files.create(hidden, True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        options = self._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        with _RENAMING:
            try:
                self._renaming.rename(hidden, final, options)
                return True
            except Py4JJavaError as error:
                self._files.delete(hidden, False)
                if "FileAlreadyExistsException" in str(error.java_exception.getClass()):
                    return False
                raise

    def changed_at(self, name: str) -> tuple[int, int] | None:
        """Time of the last change and length of a file or folder, or None without one."""
        path = self._path(f"{self.folder}/{name}")
        if not self._files.exists(path):
            return None
        status = self._files.getFileStatus(path)
        return status.getModificationTime(), status.getLen()
