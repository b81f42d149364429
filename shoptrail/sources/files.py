"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder on local disk, HDFS or an object store. It need not exist."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def hadoop_path(self) -> JavaObject:
        """The folder as a Hadoop ``Path``."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        """The Hadoop ``FileSystem`` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        """The final path component."""
        return self.hadoop_path.getName()

    @property
    def parent(self) -> "Folder":
        """The parent folder."""
        return Folder(self.spark, self._qualified.getParent().toString())

    @property
    def replaced_versions(self) -> "Folder":
        """The folder where ``swap_in`` backs up previous versions, one subfolder per version."""
        return self.parent / "_replaced" / self.name

    @property
    def _qualified(self) -> JavaObject:
        return self.file_system.makeQualified(self.hadoop_path)

    def relative(self, path: str) -> str:
        """Return ``path`` relative to this folder, which must contain it."""
        base, full_path = (
            f"{f._qualified.toString()}/" for f in (self, Folder(self.spark, path))
        )
        if not full_path.startswith(base):
            raise ValueError(f"{path} does not lie within {self.path}")
        return full_path.removeprefix(base).rstrip("/")

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        if not self.exists():
            self.file_system.mkdirs(self.hadoop_path)

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self.file_system.exists(self.hadoop_path)

    def is_same(self, other: "Folder") -> bool:
        """Return whether both folders have the same fully qualified path."""
        return self._qualified.equals(other._qualified)

    def is_complete(self) -> bool:
        """Return whether the folder has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def replace_with(self, df: DataFrame) -> DataFrame:
        """Overwrite the folder with ``df`` as Parquet and read the result back."""
        df.write.parquet(self.path, mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path)

    def swap_in(self, write: Callable[[str], None]) -> None:
        """Call ``write`` on a temporary folder and replace this folder with it on success.

        The swap takes two renames. The previous version is kept in ``replaced_versions``.
        """
        version = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        temp, backup = (
            self.replaced_versions / f"{kind}-{version}" for kind in ("draft", "until")
        )
        try:
            write(temp.path)
            if self.exists():
                self._move_to(backup)
            temp._move_to(self)
        except Exception:
            if backup.exists():
                backup._move_to(self)
            temp.delete()
            raise

    def delete(self) -> None:
        """Delete the folder recursively. Use only on folders created by the current run."""
        self.file_system.delete(self.hadoop_path, True)

    def _move_to(self, target: "Folder") -> None:
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        entries = self.file_system.listStatus(self.hadoop_path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def matches(self) -> Sequence[JavaObject]:
        """Expand the path as a glob pattern and return the Hadoop ``FileStatus`` of each match."""
        return self.file_system.globStatus(self.hadoop_path) or []

    def read_bytes(self, name: str, limit: int | None = None) -> bytes:
        """Read a small file in full, or at most the first ``limit`` bytes of any file."""
        stream = self.file_system.open((self / name).hadoop_path)
        try:
            return stream.readAllBytes() if limit is None else stream.readNBytes(limit)
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        return self.read_bytes(name).decode()

    def write_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file via a temporary file, so readers never see a partial write."""
        temp_path = (self / f"_{name}.draft").hadoop_path
        stream = self.file_system.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.file_system.rename(temp_path, (self / name).hadoop_path):
            raise OSError(f"Could not create {name} in {self.path}")
