"""Versioned job outputs. Each write publishes a new version without deleting the previous one.

A write goes to a new `<output>/_versions/version=N` folder and becomes visible once its commit marker exists.
Readers use the latest committed version, so an interrupted run leaves the previous output readable, and a
job can read the same table it is overwriting. Each output supports one writer at a time.

Spark ignores `_versions`, so reading an output folder directly never combines multiple versions: it returns
the rows in `current.csv` for a small export, and fails for a table.
"""

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymap.errors import InputError
from tallymap.session import to_struct_type, literal_table, materialize
from tallymap.sources import files
from tallymap.sources.csv_files import merge_csv_parts, write_csv, write_partitioned_csv

log = logging.getLogger(__name__)

CURRENT_CSV = "current.csv"

_COMMIT_MARKER = "_COMMITTED"
_TABLE_NOTICE_FILE = "READ_THROUGH_TALLYMAP_STORE.txt"


@dataclass(frozen=True)
class Version:
    """An output's version folder and its commit metadata (`note`)."""

    folder: str
    note: dict[str, Any] = field(default_factory=dict)

    @property
    def name(self) -> str:
        """The base name of the version folder."""
        return self.folder.rpartition("/")[2]


@dataclass(frozen=True)
class VersionedOutput:
    """A versioned output folder, whose current version is the latest one committed."""

    spark: SparkSession
    path: str

    @property
    def _versions(self) -> str:
        return f"{self.path}/_versions"

    def _numbers(self) -> list[int]:
        names = files.list_names(self.spark, f"{self._versions}/version=*")
        return sorted(int(name.partition("=")[2]) for name in names)

    def current(self) -> Version | None:
        """Return the latest committed version, or None if nothing has been committed."""
        for number in reversed(self._numbers()):
            folder = f"{self._versions}/version={number}"
            if files.exists(self.spark, f"{folder}/{_COMMIT_MARKER}"):
                return Version(
                    folder,
                    json.loads(
                        files.read_text(self.spark, f"{folder}/{_COMMIT_MARKER}")
                    ),
                )
        return None

    def require(self) -> Version:
        """Return the latest committed version, raising `InputError` if there is none."""
        version = self.current()
        if version is None:
            raise InputError(f"Nothing has been stored at {self.path}.")
        return version

    def superseded_versions(self) -> list[str]:
        """List older version folders that the current version does not reference, for a retention job to expire."""
        current = self.require()
        names = [f"version={number}" for number in self._numbers()]
        referenced = {
            folder.partition("/")[0] for folder in current.note.get("folders", [])
        }
        return [
            f"{self._versions}/{name}"
            for name in names[: names.index(current.name)]
            if name not in referenced
        ]

    @contextmanager
    def publishing(self) -> Iterator[Version]:
        """Yield a new version to write to, and commit it unless the block raises."""
        version = Version(
            f"{self._versions}/version={max(self._numbers(), default=0) + 1}"
        )
        yield version
        marker_path = f"{version.folder}/{_COMMIT_MARKER}"
        files.create_text(
            self.spark, f"{marker_path}.pending", json.dumps(version.note)
        )
        files.move(self.spark, f"{marker_path}.pending", marker_path)
        log.info("Published %s", version.folder)


@dataclass(frozen=True)
class StoredTable(VersionedOutput):
    """A versioned Parquet table. Set `partition_by` to a date or numeric column to allow partition overwrites.

    The commit metadata lists the table's data folders, which may belong to earlier versions.
    """

    partition_by: str | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.current() is not None

    def create_if_missing(self, schema: StructType | str) -> None:
        """Commit an empty table if the table does not exist."""
        if not self.exists():
            with self.publishing() as version:
                version.note.update(
                    schema=to_struct_type(schema).jsonValue(), folders=[], batch_id=None
                )

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the current version. If `partitions` is given, all others are pruned before file listing."""
        return self._rows(self.require(), partitions)

    def folders(self, version: Version, partitions: Iterable[object]) -> list[str]:
        """Return a version's data folders for the given partitions."""
        suffixes = tuple(f"/{self.partition_by}={value}" for value in partitions)
        return [
            folder for folder in version.note["folders"] if folder.endswith(suffixes)
        ]

    def replace(self, df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the stored result."""
        return self._rows(self._publish(df, [], batch_id))

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[object], batch_id: int | None = None
    ) -> None:
        """Drop the given partitions and append `df`, leaving all other files untouched."""
        current = self.current()
        retained = (
            sorted(
                set(current.note["folders"]).difference(
                    self.folders(current, partitions)
                )
            )
            if current
            else []
        )
        self._publish(df, retained, batch_id)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Write `merge_fn(existing rows, changes)`, reading and rewriting only the affected partitions.

        Streaming jobs pass a `batch_id`, which is committed with the data for idempotency. A batch replayed after
        a restart is still computed, as the stream's state requires, but is not merged again.
        """
        changes, current = materialize(changes), self.require()
        if batch_id is not None and batch_id == current.note["batch_id"]:
            return
        if self.partition_by is None:
            self._publish(merge_fn(self._rows(current), changes), [], batch_id)
        else:
            affected_partitions = [
                value
                for (value,) in changes.select(self.partition_by).distinct().collect()
            ]
            self.replace_partitions(
                merge_fn(self._rows(current, affected_partitions), changes),
                affected_partitions,
                batch_id,
            )

    def _publish(
        self, df: DataFrame, retained_folders: Sequence[str], batch_id: int | None
    ) -> Version:
        if (
            batch_id is not None
            and (current := self.current())
            and batch_id < (current.note["batch_id"] or 0)
        ):
            raise InputError(
                f"{self.path} is past batch {batch_id}; the stream has lost its checkpoint."
            )
        with self.publishing() as version:
            df.write.parquet(version.folder, partitionBy=self.partition_by)
            new_folders = [version.name]
            if self.partition_by:
                partitions = files.list_names(
                    self.spark, f"{version.folder}/{self.partition_by}=*"
                )
                new_folders = [
                    f"{version.name}/{partition}" for partition in partitions
                ]
            version.note.update(
                schema=df.schema.jsonValue(),
                folders=[*retained_folders, *new_folders],
                batch_id=batch_id,
            )
        if not files.exists(
            self.spark, notice_path := f"{self.path}/{_TABLE_NOTICE_FILE}"
        ):
            files.create_text(
                self.spark,
                notice_path,
                "Store(spark, root).table(name).read() finds the current version.\n",
            )
        return version

    def _rows(
        self, version: Version, partitions: Iterable[object] | None = None
    ) -> DataFrame:
        schema = StructType.fromJson(version.note["schema"]).toNullable()
        folders = (
            version.note["folders"]
            if partitions is None
            else self.folders(version, partitions)
        )
        if not folders:
            return literal_table(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self._versions)
        return reader.parquet(
            *(f"{self._versions}/{folder}" for folder in folders)
        ).select(*schema.names)


@dataclass(frozen=True)
class Store:
    """A collection of named outputs under one root folder."""

    spark: SparkSession
    root: str

    def output(self, name: str) -> VersionedOutput:
        """Return a handle to an output of any format, such as a model or a set of CSV lists."""
        return VersionedOutput(self.spark, f"{self.root}/{name}")

    def table(self, name: str, partition_by: str | None = None) -> StoredTable:
        """Return a handle to a Parquet table."""
        return StoredTable(self.spark, f"{self.root}/{name}", partition_by)

    def export(self, name: str, df: DataFrame) -> str:
        """Publish `df` as a new version of the named CSV export and return the version folder."""
        with self.output(name).publishing() as version:
            write_csv(df, version.folder)
        return version.folder

    def export_file(self, name: str, df: DataFrame) -> str:
        """Like `export`, but also write `current.csv`. Intended for tables that do not grow with the population."""
        folder = self.export(name, df)
        merge_csv_parts(
            self.spark, folder, df.columns, f"{self.root}/{name}/{CURRENT_CSV}"
        )
        return folder

    def export_lists(
        self, name: str, df: DataFrame, election_dates: Iterable[str]
    ) -> str:
        """Like `export`, but write one partition per election, including elections with no rows."""
        with self.output(name).publishing() as version:
            write_partitioned_csv(df, version.folder, "election_date", election_dates)
        return version.folder

    def report(self, name: str, summary: DataFrame) -> str:
        """Log a small summary, such as one row per election, and export it as a single sorted CSV file."""
        rows = sorted(summary.collect(), key=lambda row: row[0])
        for row in rows:
            log.info(
                "%s: %s",
                name,
                ", ".join(
                    f"{column}={value}" for column, value in row.asDict().items()
                ),
            )
        return self.export_file(
            name, literal_table(self.spark, rows, summary.schema).coalesce(1)
        )
