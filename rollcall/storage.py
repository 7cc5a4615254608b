"""File operations missing from the DataFrame API, for any file system configured in Spark."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._resolve()
        return fs.isFile(path)

    def n_bytes(self) -> int:
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def names(self, prefix: str) -> list[str]:
        """List the entry names that start with ``prefix``; empty if the directory is missing."""
        fs, path = self._resolve()
        entries = fs.listStatus(path) if fs.exists(path) else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def make_folder(self) -> None:
        fs, path = self._resolve()
        fs.mkdirs(path)

    def remove(self) -> None:
        """Delete the directory recursively. Only use on directories created by this run."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when Spark exits. Only use on directories created by this run."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)

    def move_to(self, target: Location) -> None:
        fs, path = self._resolve()
        _, target_path = target._resolve()
        fs.mkdirs(target_path.getParent())
        if not fs.rename(path, target_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def draft(self) -> Location:
        """Return a unique staging subdirectory. Its leading underscore makes Spark skip it."""
        return self / f"_draft-{uuid.uuid4().hex}"

    def publish(self, name: str, write: Callable[[str], None]) -> Location:
        """Call ``write`` to populate the subdirectory ``name``, unless it already exists.

        Output is written to a staging directory and then renamed. Like a streaming checkpoint,
        this requires a file system with atomic renames.
        """
        target = self / name
        if not target.exists():
            staging_dir = self.draft()
            write(staging_dir.path)
            staging_dir.move_to(target)
        return target

    def remember(self, setting: str, value: object) -> str:
        """Persist a short value in this directory if not yet set, and return the stored value."""
        if self.recall(setting) is None:
            (self / f"_{setting}-{value}").make_folder()
        return self.recall(setting)

    def recall(self, setting: str) -> str | None:
        prefix = f"_{setting}-"
        return next((name.removeprefix(prefix) for name in self.names(prefix)), None)

    def pin(self, setting: str, value: object) -> None:
        """Persist a setting on first use, and raise ``ValueError`` if a later value differs."""
        stored_value = self.remember(setting, value)
        if stored_value != str(value):
            raise ValueError(
                f"{self.path} was made with {setting} {stored_value}, not {value}"
            )

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
