"""Versioned directories for tables that reference each other and must be replaced together."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from catalogsift.sources import files
from catalogsift.sources.snapshot import escape_glob_path


class Builds:
    """Versioned builds under a base path. Readers use the latest version.

    A build is assigned a version only once complete. Older builds are retained for active readers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open the store at ``path``, which need not exist yet."""
        self._spark = spark
        self._path = str(path).rstrip("/")

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield a staging directory and commit it as the latest build unless an error is raised."""
        staging_dir = f"{self._path}/_pending-{uuid.uuid4().hex}"
        yield staging_dir
        files.rename(
            self._spark, staging_dir, self._folder(max(self._numbers(), default=0) + 1)
        )

    def exist(self) -> bool:
        """Return whether a committed build exists."""
        return bool(self._numbers())

    def latest(self) -> str:
        """Return the latest committed build's directory, or raise ``ValueError`` if none exists."""
        if not (versions := self._numbers()):
            raise ValueError(f"nothing has been built in {self._path}")
        return self._folder(versions[-1])

    def replaced(self) -> list[str]:
        """Return the directories of superseded builds, which a retention job may expire."""
        return [self._folder(version) for version in self._numbers()[:-1]]

    def _numbers(self) -> list[int]:
        build_paths = files.glob_paths(
            self._spark, f"{escape_glob_path(self._path)}/build-*"
        )
        return sorted(map(int, re.findall(r"/build-(\d+)[,}]", build_paths)))

    def _folder(self, version: int) -> str:
        return f"{self._path}/build-{version:06d}"
