"""Versioned Parquet tables that support overwrites and merges with concurrent readers.

Each write goes to a new numbered directory under the table path and is committed once Spark writes its
`_SUCCESS` marker. A failed job therefore leaves the table unchanged, and earlier versions stay readable.
This module never deletes files; `Table.superseded` lists the versions a retention job may expire. Only
one writer per table is supported at a time.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import dropwhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from ledgersift.operators.cleaning import top_n_per_key
from ledgersift.operators.frames import union_by_name
from ledgersift.operators.merges import upsert
from ledgersift.operators.sieves import bloom_anti_join
from ledgersift.sources import buckets, files

# Tombstone flag: merging a row with this column set to true deletes its key from the table.
DELETED_COLUMN = "_deleted"

# Capture groups: version number, write kind, optional bucket count and label.
_FOLDER_NAME = re.compile(r"(\d{9})-(full|changes|gathered|mark)(\d*)-?([\w.-]*)")
# Compaction writes a new snapshot once the change sets reach this fraction of the base snapshot's size.
_COMPACTION_RATIO = 0.25


class Version(NamedTuple):
    """Metadata for one write. `kind` is "full" (a snapshot), "changes" (a change set on the previous version),
    "gathered" (all changes since the last snapshot, compacted) or "mark" (a label-only commit).
    """

    number: int
    kind: str
    buckets: int
    label: str
    path: str


class Table:
    """A versioned Parquet table. Tables that use merges must always be opened with the same `keys`.

    If `buckets` is set, snapshots are bucketed by the keys, so applying changes does not shuffle the
    snapshot. Readers and writers then need permission to create external tables in the Spark catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        max_change_sets: int = 16,
        buckets: int = 0,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.max_change_sets = max_change_sets
        self.buckets = buckets
        # Cache each version's schema to avoid a schema inference job on read.
        self._schemas: dict[str, StructType] = {}

    def label(self) -> str | None:
        """Return the label of the latest committed version, or None if nothing has been committed."""
        return next((version.label for version in self._complete_versions()), None)

    def labels(self) -> list[str]:
        """Return the labels of all committed versions, newest first."""
        return [version.label for version in self._complete_versions()]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.label() is not None

    def read(
        self,
        label: str | None = None,
        only: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the latest version of the table, or the version with the given `label`.

        `only` restricts the rows with a filter or semi-join. It is applied before the changes are merged in.
        """
        df = self._merged(label, only)
        if DELETED_COLUMN not in df.columns:
            return df
        return df.filter(~col(DELETED_COLUMN).eqNullSafe(True)).drop(DELETED_COLUMN)

    def read_unmerged(self) -> DataFrame:
        """Union the snapshot and its change sets without a join. May include tombstones and superseded rows."""
        return union_by_name(map(self._load, self._needed_versions()))

    def replace(
        self, df: DataFrame, label: str = "", partition_by: str | None = None
    ) -> None:
        """Replace the table's rows and schema."""
        if self.buckets and self.keys and not partition_by:
            path = self.next_path(f"full{self.buckets}", label)
            buckets.write_bucketed(df, path, self.keys, self.buckets)
        else:
            path = self.next_path("full", label)
            files.compressed_writer(df).parquet(path, partitionBy=partition_by)
        if partition_by and not any(
            name.startswith(f"{partition_by}=")
            for name in files.list_folder(self.spark, path)
        ):
            # An empty DataFrame produces no partitions, so write an empty file to preserve the schema.
            df.limit(0).write.mode("append").parquet(path)
        self._schemas = {path: df.schema}

    def merge(self, changes: DataFrame, label: str = "") -> None:
        """Upsert rows, or delete them where `DELETED_COLUMN` is true. `changes` must have one row per key.

        Normally only the changes are written. To bound read cost, once `max_change_sets` have accumulated they
        are compacted into one change set, or into a new snapshot if they are large relative to the current one.
        """
        if not self.exists():
            return self.replace(changes, label)
        *change_sets, base = self._needed_versions()
        kind = "changes"
        if len(change_sets) >= self.max_change_sets:
            changed_bytes = sum(
                files.size(self.spark, version.path) for version in change_sets
            )
            if not change_sets or changed_bytes >= _COMPACTION_RATIO * files.size(
                self.spark, base.path
            ):
                return self._rewrite(
                    base,
                    upsert(self._merged(None, lambda df: df), changes, self.keys),
                    label,
                )
            kind = "gathered"
            changes = upsert(self._latest(change_sets), changes, self.keys)
        path = self.next_path(kind, label)
        files.compressed_writer(changes).parquet(path)
        self._schemas[path] = changes.schema

    def mark(self, label: str) -> None:
        """Commit a new label without writing any rows."""
        files.write_new_file(
            self.spark, f"{self.next_path('mark', label)}/_SUCCESS", b""
        )

    def superseded(self) -> list[str]:
        """Return the paths of versions older than the latest snapshot, which are only needed for time travel."""
        base_number = self._needed_versions()[-1].number
        return [
            version.path for version in self._versions() if version.number < base_number
        ]

    def next_path(self, kind: str, label: str) -> str:
        """Return the path for the next version. `kind` is a `Version` kind with an optional bucket count suffix."""
        number = 1 + max((version.number for version in self._versions()), default=0)
        name = f"{number:09d}-{kind}-{label}".removesuffix("-")
        if not _FOLDER_NAME.fullmatch(name):
            raise ValueError(
                f"A label may only hold letters, digits, dots and dashes: {label!r}"
            )
        return f"{self.path}/{name}"

    def _merged(
        self, label: str | None, only: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the latest row for each key, including tombstones."""
        *change_sets, base = self._needed_versions(label)
        snapshot = only(self._load(base))
        if not change_sets:
            return snapshot
        if not self.keys:
            raise ValueError(
                f"{self.path} has been merged into, so it can only be read with its keys"
            )
        changes = self._latest(change_sets)
        if base.buckets:
            unchanged = snapshot.join(changes, self.keys, "left_anti").select(
                snapshot.columns
            )
        else:
            unchanged = bloom_anti_join(
                snapshot,
                union_by_name(
                    self._load(version).select(self.keys) for version in change_sets
                ),
            )
        return union_by_name([unchanged, only(changes)])

    def _latest(self, change_sets: Sequence[Version]) -> DataFrame:
        changes = union_by_name(
            self._load(version).withColumn("_number", lit(version.number))
            for version in change_sets
        )
        if len(change_sets) > 1:
            changes = top_n_per_key(changes, self.keys, [desc("_number")])
        return changes.drop("_number")

    def _rewrite(self, base: Version, df: DataFrame, label: str) -> None:
        """Write a new snapshot, reusing the partitioning of `base` and, unless overridden, its bucket count."""
        partition_columns = (
            name.partition("=")[0]
            for name in files.list_folder(self.spark, base.path)
            if "=" in name
        )
        self.buckets = self.buckets or base.buckets
        self.replace(df, label, next(partition_columns, None))

    def _load(self, version: Version) -> DataFrame:
        schema = self._schemas.get(version.path)
        df = (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            version.path
        )
        self._schemas[version.path] = df.schema
        if version.buckets and self.keys:
            return buckets.read_bucketed(
                self.spark, version.path, df.schema, self.keys, version.buckets
            )
        return df

    def _versions(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _FOLDER_NAME.fullmatch,
                reversed(files.list_folder(self.spark, self.path)),
            ),
        )
        return [
            Version(int(m[1]), m[2], int(m[3] or 0), m[4], f"{self.path}/{m[0]}")
            for m in matches
        ]

    def _complete_versions(self) -> Iterator[Version]:
        return (
            version
            for version in self._versions()
            if files.exists(self.spark, f"{version.path}/_SUCCESS")
        )

    def _needed_versions(self, label: str | None = None) -> list[Version]:
        """Return the versions required for a read: the change sets, newest first, followed by their base snapshot."""
        change_sets = []
        for version in dropwhile(
            lambda v: label not in (None, v.label), self._complete_versions()
        ):
            if version.kind == "full":
                return [*change_sets, version]
            if version.kind != "mark" and not (
                change_sets and change_sets[-1].kind == "gathered"
            ):
                change_sets.append(version)
        raise FileNotFoundError(
            f"{self.path} has no complete version"
            + (f" labelled {label}" if label else "")
        )
