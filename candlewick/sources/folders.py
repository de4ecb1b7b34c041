"""Folder operations on any Hadoop-compatible file system. This module never deletes data."""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def parse_name_numbers(names: Iterable[str], pattern: str) -> list[tuple[int, ...]]:
    """Parse names matching ``pattern`` into sorted integer tuples; each ``{}`` matches a number."""
    matches = map(re.compile(pattern.replace("{}", "([0-9]+)")).fullmatch, names)
    return sorted(tuple(map(int, match.groups())) for match in matches if match)


class Folder:
    """A handle to a folder that may not exist yet. Methods take names relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._apache = spark._jvm.org.apache
        self._java_path = self._apache.hadoop.fs.Path
        root = self._java_path(path)
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._fs.makeQualified(root).toString()

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return posixpath.join(self.uri, name)

    def _entry(self, name: str):
        return self._java_path(self.child(name))

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._java_path(self.uri))

    def has(self, name: str) -> bool:
        """Return whether an entry exists."""
        return self._fs.exists(self._entry(name))

    def names(self, name: str = "") -> list[str]:
        """List the entries of this folder or a subfolder, fetched from the JVM as one string."""
        if not self.has(name):
            return []
        parent = self._entry(name)
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(self._fs.listStatus(parent))
        joined_paths = self._apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        return f",{joined_paths}".split(f",{parent.toString()}/")[1:]

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._fs.createNewFile(self._entry(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, raising ``OSError`` if the destination exists or the rename fails."""
        if self.has(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(
                f"cannot create {self.child(new_name)}; is another job writing there?"
            )

    @contextmanager
    def publishing(self, name: str) -> Iterator[str]:
        """Yield a hidden staging name to write to, then commit by renaming to ``name`` on success.

        Spark ignores names that start with an underscore, so readers never see a partial write.
        """
        staging_name = f"_writing-{uuid.uuid4().hex}"
        yield staging_name
        self.move(staging_name, name)
