"""Parquet tables that commit data and job progress in one atomic write.

Spark writes each change to a new folder, then a small manifest records the table's active folders
and each job's progress. Existing files are never overwritten or deleted::

    <path>/data/write=<version>-<id>/[<day column>=<day>/]part-*.parquet
    <path>/versions/<version>/manifest.json
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from turnmeter.events import Schema, to_ddl
from turnmeter.operators.dedupe import last_per_key
from turnmeter.operators.partitioning import repartition_by_day
from turnmeter.storage import buckets, manifests
from turnmeter.storage.folders import HadoopPath

# Named high-water marks for jobs, such as a stream's last batch ID or the last ID read.
Progress = Mapping[str, int]

# Compact a table or day partition once it has this many small folders.
MAX_SMALL_FOLDERS = 16
SMALL_FOLDER_BYTES = 128 * 2**20


@dataclass(frozen=True)
class Table:
    """A versioned table at ``path``, empty until its first write.

    ``day_column`` partitions the table by day. ``keys`` enables upserts: an added row replaces the
    stored row with the same key, using null-safe equality. ``bucket_by`` sorts files by key hash
    so that ``read_matching`` can skip most of the data.
    """

    spark: SparkSession
    path: str
    schema: Schema
    day_column: str | None = None
    keys: Sequence[str] = ()
    bucket_by: Sequence[str] = ()

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest version, isolated from later writes."""
        version, manifest = manifests.latest(self.spark, self.path)
        return Snapshot(self, version, **manifest)

    def resumed_from(self, version: int) -> Snapshot:
        """Return the table as of ``version``. Writing to this snapshot rolls back all later changes."""
        manifest = manifests.read(self.spark, self.path, version)
        return Snapshot(self, self.snapshot().version, **manifest)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        return self.snapshot().read(days)

    def add(self, df: DataFrame) -> Snapshot:
        return self.snapshot().add(df)

    def replace(self, df: DataFrame) -> Snapshot:
        return self.snapshot().replace(df)


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. A write commits the next version, or fails if another job committed it first."""

    table: Table
    version: int = 0
    folders: Sequence[str] = ()
    large_folders: Sequence[str] = ()
    progress: Progress = field(default_factory=dict)

    def has_reached(self, progress: Progress) -> bool:
        """Return whether a write at or beyond ``progress`` has already been committed."""
        return bool(progress) and all(
            name in self.progress and self.progress[name] >= high_water_mark
            for name, high_water_mark in progress.items()
        )

    def days(self) -> list[date]:
        return sorted(map(date.fromisoformat, set(map(_day, self.folders))))

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read all rows, or only the given day partitions without listing any other folders."""
        return self._scan(self._within(days))

    def read_after(self, version: int) -> DataFrame:
        """Read the rows in folders written after ``version``."""
        return self._scan(
            [folder for folder in self.folders if _parse_version(folder) > version]
        )

    def read_last_write(self) -> DataFrame:
        return self.read_after(self.version - 1)

    def read_matching(self, batch: DataFrame) -> DataFrame:
        """Read a superset of the rows that match ``batch`` on ``bucket_by``, without a shuffle."""
        return self._scan(self.folders, batch)

    def add(self, df: DataFrame, progress: Progress | None = None) -> Snapshot:
        """Append ``df``. If the table has keys, upsert instead; keys must then be unique within ``df``."""
        return self._without_clutter()._publish(df, [], progress)

    def replace(
        self,
        df: DataFrame,
        days: Collection[date] | None = None,
        progress: Progress | None = None,
    ) -> Snapshot:
        """Overwrite the whole table, or only the given day partitions, with ``df``."""
        return self._publish(df, self._within(days), progress)

    def _without_clutter(self) -> Snapshot:
        # The latest write wins for each key, so a keyed table can only be compacted as a whole.
        candidates = sorted(
            set(self.folders) - set(() if self.table.keys else self.large_folders)
        )
        counts_by_day = Counter(map(_day, candidates))
        if not (
            folders_to_compact := [
                folder
                for folder in candidates
                if counts_by_day[_day(folder)] >= MAX_SMALL_FOLDERS
            ]
        ):
            return self
        df = self._scan(folders_to_compact)
        day_column = self.table.day_column
        return self._publish(
            repartition_by_day(df, day_column) if day_column else df.hint("rebalance"),
            folders_to_compact,
            None,
        )

    def _within(self, days: Collection[date] | None) -> list[str]:
        partition_values = {day.isoformat() for day in days or ()}
        return [
            folder
            for folder in self.folders
            if days is None or _day(folder) in partition_values
        ]

    def _scan(
        self, folders: Sequence[str], batch: DataFrame | None = None
    ) -> DataFrame:
        table = self.table
        data_path = f"{self.table.path}/data"
        if not folders:
            return empty_dataframe(table.spark, table.schema)
        reader = table.spark.read.schema(
            to_ddl({**table.schema, **buckets.BUCKET_SCHEMA, "write": "string"})
        )
        df = reader.option("basePath", data_path).parquet(
            *(f"{data_path}/{folder}" for folder in folders)
        )
        if batch is not None:
            df = buckets.prune_by_bucket(df, batch, table.bucket_by)
        if table.keys and len(set(map(_parse_version, folders))) > 1:
            df = last_per_key(df, table.keys, ["write"])
        return df.selectExpr(*table.schema)

    def _publish(
        self, df: DataFrame, replaced_folders: Iterable[str], progress: Progress | None
    ) -> Snapshot:
        replaced_folders, new_folders = set(replaced_folders), self._write(df)
        new_large_folders = [
            folder for folder, size in new_folders.items() if size > SMALL_FOLDER_BYTES
        ]
        manifest = {
            "folders": [
                folder
                for folder in (*self.folders, *new_folders)
                if folder not in replaced_folders
            ],
            "large_folders": [
                folder
                for folder in (*self.large_folders, *new_large_folders)
                if folder not in replaced_folders
            ],
            "progress": {**self.progress, **(progress or {})},
        }
        manifests.publish(self.table.spark, self.table.path, self.version + 1, manifest)
        return Snapshot(self.table, self.version + 1, **manifest)

    def _write(self, df: DataFrame) -> dict[str, int]:
        """Write ``df`` and map each new folder to its size in bytes, or to the total size if the write is small."""
        table = self.table
        write_folder = f"write={self.version + 1:010d}-{uuid.uuid4().hex}"
        typed_df = df.selectExpr(
            *(
                f"cast(`{name}` as {data_type}) as `{name}`"
                for name, data_type in table.schema.items()
            )
        )
        target = HadoopPath(table.spark, f"{table.path}/data/{write_folder}")
        writer = (
            buckets.writer(typed_df, table.bucket_by)
            if table.bucket_by
            else typed_df.write
        )
        writer.parquet(target.path, partitionBy=table.day_column)
        total_bytes = target.size()
        if not table.day_column:
            return {write_folder: total_bytes}
        partitions = (
            name for name in target.names() if name.startswith(f"{table.day_column}=")
        )
        return {
            f"{write_folder}/{partition}": (
                (target / partition).size()
                if total_bytes > SMALL_FOLDER_BYTES
                else total_bytes
            )
            for partition in partitions
        }


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    return (
        spark.range(1)
        .selectExpr(
            *(
                f"cast(null as {data_type}) as `{name}`"
                for name, data_type in schema.items()
            )
        )
        .limit(0)
    )


def collect_distinct_days(df: DataFrame, day_column: str) -> list[date]:
    """Return the sorted distinct days in ``df``. Dates have low cardinality, so they are safe to collect."""
    return sorted(day for (day,) in df.select(day_column).distinct().collect())


def expand_days(days: Iterable[date], margin_days: int) -> set[date]:
    """Return the given days plus every date within ``margin_days`` of any of them."""
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-margin_days, margin_days + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("write=").partition("-")[0])


def _day(folder: str) -> str:
    """Return the folder's day partition value, or an empty string for an unpartitioned table."""
    return folder.partition("/")[2].partition("=")[2]
