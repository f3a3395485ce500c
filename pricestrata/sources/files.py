"""Helpers for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_MADE_IN_THIS_RUN: set[str] = set()


class HadoopDirectory:
    """A local, HDFS or object-store directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def path_of(self, name: str) -> str:
        """Return the fully qualified path of the entry ``name``."""
        return f"{self.path}/{name}"

    def create(self, name: str = ".") -> None:
        """Create this directory, or its subdirectory ``name``, if it does not exist."""
        self._files.mkdirs(self._entry(name))

    def highest_number(self, prefix: str = "", suffix: str = "") -> int:
        """Return the highest zero-padded sequence number in the entry names, or 0 if none match."""
        statuses = self._files.globStatus(self._entry(f"{prefix}[0-9]*{suffix}"))
        if not statuses:
            return 0
        last_name = statuses[len(statuses) - 1].getPath().getName()
        return int(last_name.removeprefix(prefix).removesuffix(suffix))

    def names(self, pattern: str) -> list[str]:
        """List the base names of the entries that match the glob ``pattern``."""
        statuses = self._files.globStatus(self._entry(pattern)) or ()
        return [status.getPath().getName() for status in statuses]

    def rename(self, name: str, new_name: str) -> None:
        """Rename the entry ``name`` to ``new_name``, which must not already exist."""
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"cannot rename {self.path_of(name)} to {new_name}")

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name and register it so that this run can delete it later."""
        name = f"{prefix}{uuid.uuid4().hex}"
        _MADE_IN_THIS_RUN.add(self.path_of(name))
        return name

    def free(self, name: str) -> bool:
        """Delete the entry ``name`` only if this run created it."""
        if self.path_of(name) not in _MADE_IN_THIS_RUN:
            return False
        _MADE_IN_THIS_RUN.discard(self.path_of(name))
        return self._files.delete(self._entry(name), True)

    def has(self, name: str) -> bool:
        """Return whether the entry ``name`` exists."""
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read the file ``name`` as UTF-8 text."""
        with closing(self._files.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish_text(self, name: str, text: str) -> bool:
        """Atomically write ``text`` to the file ``name``; return False if it already exists."""
        temp_path = self._entry(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if not self.has(name) and self._files.rename(temp_path, self._entry(name)):
            _MADE_IN_THIS_RUN.add(self.path_of(name))
            return True
        self._files.delete(temp_path, False)
        if not self.has(name):
            raise OSError(f"cannot publish {self.path_of(name)}")
        return False

    def _entry(self, name: str):
        return self._new_path(self.path_of(name))


class ScratchDirectory(HadoopDirectory):
    """A uniquely named temporary directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/pricestrata-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._new_path(self.path))

    def discard(self) -> None:
        """Delete the directory immediately. It must not be read afterwards."""
        hadoop_path = self._new_path(self.path)
        self._files.delete(hadoop_path, True)
        self._files.cancelDeleteOnExit(hadoop_path)
