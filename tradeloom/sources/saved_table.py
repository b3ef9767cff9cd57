"""Versioned Parquet tables with atomic commits."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeloom.sources.folders import (
    has_success_marker,
    write_success_marker,
    iter_names_descending,
)

MERGE_FANOUT = 8

_PART_NAME = re.compile(
    r"(?P<version>\d{8})\."
    r"(?P<kind>append|replace|merge-(?P<level>\d+)-from-(?P<first>\d+))"
    r"(?:\.(?P<label>[\w-]+))?"
)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer detect that it is empty without running a task."""
    return spark.createDataFrame([], schema).limit(0)


class _Commit(NamedTuple):
    """Metadata for one write, covering versions `first` through `version` at compaction level `level`."""

    version: int
    first: int
    level: int
    replaces: bool
    label: str | None
    folder: str


class SavedTable:
    """A table stored as one versioned Parquet folder per commit, such as `00000003.append.batch-7`.

    Commits are atomic, so readers never see a partial write. The current snapshot is the latest
    `replace` plus all subsequent appends. An optional label acts as an idempotency key: a second
    write with the same label is a no-op, which makes retries safe.

    Appends are compacted in tiers, `MERGE_FANOUT` at a time, so a reader opens only a few folders
    however many batches a stream has written. Nothing is deleted: `superseded` lists the folders that a
    retention policy can remove. Removing a folder also removes the record that its label was committed.

    Concurrent writers are not supported. If `schema` is omitted, the schemas of all commits are merged.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType | str | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append `rows` without modifying existing files. Compaction never includes the latest append."""
        if not (label and self.has(label)):
            self._merge_appends()
            self._write(rows, "append", label)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with `rows`, which may be derived from its current snapshot."""
        if not (label and self.has(label)):
            self._write(rows, "replace", label)

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return next((commit.version for commit in self._finished()), 0)

    def labels(self) -> list[str]:
        """Return the labels of all completed commits, oldest first."""
        return [commit.label for commit in self._finished() if commit.label][::-1]

    def has(self, label: str) -> bool:
        """Return whether a write with `label` has been committed."""
        return any(self._finished(f"*.*.{label}"))

    def superseded(self) -> list[str]:
        """Return the committed folders that are no longer part of the current snapshot."""
        active_commits = set(self._live_parts())
        return [
            commit.folder for commit in self._finished() if commit not in active_commits
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read(self._live_parts())

    def read_labelled(self, label: str) -> DataFrame:
        """Read the rows committed with `label`."""
        return self._read(list(self._finished(f"*.*.{label}")))

    def read_flagged(self, flag_column: str, since: int) -> DataFrame:
        """Read the current snapshot, with `flag_column` set to true for rows written after version `since`."""
        commits = self._live_parts()
        if any(commit.first <= since < commit.version - 1 for commit in commits):
            raise ValueError(
                f"Version {since} of {self.folder} has been merged with later writes."
            )
        older_commits = [commit for commit in commits if commit.first <= since]
        if len(older_commits) in (0, len(commits)):
            return self._read(commits).withColumn(flag_column, F.lit(not older_commits))
        new_rows = self._read(commits[len(older_commits) :]).withColumn(
            flag_column, F.lit(True)
        )
        return (
            self._read(older_commits)
            .withColumn(flag_column, F.lit(False))
            .unionByName(new_rows, allowMissingColumns=True)
        )

    def _write(self, rows: DataFrame, operation: str, label: str | None) -> None:
        version = next((commit.version for commit in self._newest_first()), 0) + 1
        folder_name = f"{version:08d}.{operation}" + (f".{label}" if label else "")
        if not _PART_NAME.fullmatch(folder_name):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-', not {label!r}."
            )
        self._save(rows, f"{self.folder}/{folder_name}")
        write_success_marker(self.spark, f"{self.folder}/{folder_name}")

    def _save(self, rows: DataFrame, folder: str) -> None:
        rows.write.parquet(folder)

    def _merge_appends(self) -> None:
        while len(commits := self._live_parts()[-MERGE_FANOUT:]) == MERGE_FANOUT:
            if commits[0].replaces or commits[0].level != commits[-1].level:
                return
            rows = self.spark.read.option("mergeSchema", True).parquet(
                *(commit.folder for commit in commits)
            )
            self._write(
                rows, f"merge-{commits[0].level + 1}-from-{commits[0].first}", None
            )

    def _read(self, commits: Sequence[_Commit]) -> DataFrame:
        if commits:
            reader = (
                self.spark.read.schema(self.schema)
                if self.schema
                else self.spark.read.option("mergeSchema", True)
            )
            return reader.parquet(*(commit.folder for commit in commits))
        if self.schema is None:
            raise FileNotFoundError(f"Nothing has been saved in {self.folder}.")
        return empty_dataframe(self.spark, self.schema)

    def _newest_first(self, pattern: str = "*") -> Iterator[_Commit]:
        for folder_name in iter_names_descending(self.spark, self.folder, pattern):
            if match := _PART_NAME.fullmatch(folder_name):
                numeric_fields = map(
                    int,
                    (
                        match["version"],
                        match["first"] or match["version"],
                        match["level"] or 0,
                    ),
                )
                yield _Commit(
                    *numeric_fields,
                    match["kind"] == "replace",
                    match["label"],
                    f"{self.folder}/{folder_name}",
                )

    def _finished(self, pattern: str = "*") -> Iterator[_Commit]:
        return (
            commit
            for commit in self._newest_first(pattern)
            if has_success_marker(self.spark, commit.folder)
        )

    def _live_parts(self) -> list[_Commit]:
        active_commits: list[_Commit] = []
        for commit in self._newest_first():
            if (
                not active_commits or commit.version < active_commits[-1].first
            ) and has_success_marker(self.spark, commit.folder):
                active_commits.append(commit)
                if commit.replaces or commit.first == 1:
                    break
        return active_commits[::-1]


class UpsertTable(SavedTable):
    """A merge-on-read table that uses `merge` to combine rows with the same key.

    An upsert only appends, so its cost scales with the batch size rather than the table size. After
    `max_parts` writes, the next upsert rewrites the merged table instead, which keeps reads fast.
    `merge` must give the same result whether or not some of its input was already merged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 32,
    ):
        super().__init__(spark, folder, schema)
        self.merge = merge
        self.max_parts = max_parts

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Upsert `rows` into the table. Idempotent per `label`."""
        commits = self._live_parts()
        if sum(MERGE_FANOUT**commit.level for commit in commits) < self.max_parts:
            self.append(rows, label)
        else:
            self.replace(self.merge(self._read(commits).unionByName(rows)), label)

    def read(self) -> DataFrame:
        """Read the current snapshot, merging rows with the same key."""
        commits = self._live_parts()
        return (
            self._read(commits)
            if all(commit.replaces for commit in commits)
            else self.merge(self._read(commits))
        )

    def read_unmerged(self) -> DataFrame:
        """Read the rows as stored, so callers can filter by key before merging."""
        return super().read()
