"""A commit log of small JSON files, where the latest entry describes the current state."""

from __future__ import annotations

import json
from bisect import bisect_left

from pyspark.sql import SparkSession

from starmart.sources import files


class CommitLog:
    """A single-writer log whose entries are named ``stem`` plus a sequence number starting at 1.

    Each entry is written atomically, so it acts as a commit of everything it lists.
    """

    def __init__(self, spark: SparkSession, stem: str):
        self.spark = spark
        self.stem = stem

    def latest(self) -> dict:
        """Return the latest entry, or an empty dict if the log is empty."""
        count = self._count()
        return (
            json.loads(files.read_text(self.spark, self._path(count))) if count else {}
        )

    def add(self, entry: dict) -> str:
        """Append ``entry`` to the log and return its path."""
        path = self._path(self._count() + 1)
        files.write_text(self.spark, path, json.dumps(entry, indent=2))
        return path

    def _path(self, sequence_number: int) -> str:
        return f"{self.stem}-{sequence_number:08d}"

    def _count(self) -> int:
        """Count the entries with an exponential search, to avoid listing a long history."""

        def is_missing(sequence_number: int) -> bool:
            return not files.exists(self.spark, self._path(sequence_number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, lo=upper_bound // 2, key=is_missing
        )
