"""Distributed file listing and line reading by byte range.

Spark's built-in readers skip names that start with a dot or an underscore and cannot start at a byte
offset. This module uses Arrow filesystems instead, which support local paths, HDFS and common object stores.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from turnmeter.storage.folders import HadoopPath

SPLIT_BYTES = 4 * 2**20
BYTES_PER_TASK = 64 * 2**20

# The driver lists the top directory levels until it has this many entries to distribute across tasks.
_ENTRIES_TO_SHARE = 256
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPENING_BYTES = 2**18
_READ_AHEAD_BYTES = 2**16
_LINE_FEED = ord("\n")

# (path, size), where size is None for directories.
_Entry = tuple[str, int | None]

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FileTree:
    """Recursively list and read a directory's files by relative path. A missing directory is treated as empty."""

    def __init__(
        self, spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
    ):
        self.spark, self.split_bytes = spark, split_bytes
        self._system, root = fs.FileSystem.from_uri(HadoopPath(spark, folder).uri())
        self._root = f"{root.rstrip('/')}/"

    def files(self, suffix: str) -> DataFrame:
        """List the ``path`` and ``size`` of files ending in ``suffix``. Materialize the result before reusing it."""
        filesystem, root = self._system, self._root
        entries = [(root, None)]
        while len(entries) < _ENTRIES_TO_SHARE and any(
            size is None for _, size in entries
        ):
            entries = _expand_directories(filesystem, entries, recursive=False)

        def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                expanded = _expand_directories(
                    filesystem,
                    [entries[index] for index in batch["id"].to_pylist()],
                    recursive=True,
                )
                rows = [
                    {"path": path[len(root) :], "size": size}
                    for path, size in expanded
                    if path.endswith(suffix)
                ]
                yield pa.RecordBatch.from_pylist(
                    rows, pa.schema({"path": pa.string(), "size": pa.int64()})
                )

        return (
            self.spark.range(len(entries))
            .mapInArrow(list_files, "path string, size bigint")
            .dropna()
        )

    def lines(self, ranges: DataFrame, *, numbered: bool = False) -> DataFrame:
        """Read lines from materialized (``path``, ``start``, ``size``) ranges; ``start`` must be a line's first byte.

        Each row has the line's ``path``, ``text``, byte range [``offset``, ``next_offset``) and ``is_complete``,
        which is true if it ends in a line feed. ``numbered`` adds a 1-based ``line_no``, which takes an extra
        pass to count the lines in every split except each file's last. Line text is never shuffled.
        """
        filesystem, root = self._system, self._root

        def count_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                splits = batch.to_pylist()
                counts = [
                    (
                        len(_read_split(filesystem, root, split)[1])
                        if split["to"] < split["size"]
                        else 0
                    )
                    for split in splits
                ]
                yield batch.append_column("lines", pa.array(counts, pa.int64()))

        def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for split in (split for batch in batches for split in batch.to_pylist()):
                offsets, lines = _read_split(filesystem, root, split)
                line_numbers = (
                    np.arange(len(lines)) + (split.get("lines_before") or 0) + 1
                )
                columns = [
                    pa.repeat(split["path"], len(lines)),
                    line_numbers,
                    offsets,
                    lines,
                ]
                yield pa.record_batch(columns, ["path", "line_no", "offset", "line"])

        splits, repartition_args = self._splits(ranges), (
            self._tasks(ranges),
            "path",
            "from",
        )
        if numbered:
            preceding_window = (
                Window.partitionBy("path")
                .orderBy("from")
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            split_counts = splits.repartition(*repartition_args).mapInArrow(
                count_lines, f"{splits.schema.toDDL()}, lines long"
            )
            splits = split_counts.withColumn(
                "lines_before", F.sum("lines").over(preceding_window)
            )
        output_schema = "path string, line_no bigint, offset bigint, line binary"
        lines = splits.repartition(*repartition_args).mapInArrow(
            read_lines, output_schema
        )
        text = F.rtrim(F.make_valid_utf8(F.col("line").cast("string")), F.lit("\r\n"))
        return lines.select(
            "path",
            *(["line_no"] if numbered else []),
            "offset",
            (F.col("offset") + F.length("line")).alias("next_offset"),
            F.endswith("line", F.lit(b"\n")).alias("is_complete"),
            F.when(F.col("offset") == 0, F.ltrim(text, F.lit("\N{BYTE ORDER MARK}")))
            .otherwise(text)
            .alias("text"),
        )

    def _splits(self, ranges: DataFrame) -> DataFrame:
        split_starts_sql = (
            f"explode(sequence(start, size - 1, {self.split_bytes}L)) as `from`"
        )
        splits = ranges.filter("start < size").selectExpr(
            "path", "bigint(start) as start", "size", split_starts_sql
        )
        return splits.withColumn(
            "to", F.least(F.col("from") + self.split_bytes, "size")
        )

    def _tasks(self, ranges: DataFrame) -> int:
        (estimated_bytes,) = (
            ranges.filter("start < size")
            .agg(F.sum(F.col("size") - F.col("start") + _OPENING_BYTES))
            .first()
        )
        return max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil((estimated_bytes or 0) / BYTES_PER_TASK),
        )


def _expand_directories(
    filesystem: fs.FileSystem, entries: list[_Entry], recursive: bool
) -> list[_Entry]:
    """Replace each directory entry with its contents, keeping file entries unchanged."""
    expanded = [(path, size) for path, size in entries if size is not None]
    for directory in (path for path, size in entries if size is None):
        file_infos = filesystem.get_file_info(
            fs.FileSelector(directory, allow_not_found=True, recursive=recursive)
        )
        expanded += [(entry.path, entry.size) for entry in file_infos if entry.is_file]
        expanded += [
            (entry.path, None)
            for entry in file_infos
            if entry.type == fs.FileType.Directory
        ]
    return expanded


def _read_split(
    filesystem: fs.FileSystem, root: str, split: dict
) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and raw bytes, including line terminators, of the lines that start in a split."""
    # Read from one byte earlier to detect a line that starts exactly on the split boundary.
    has_previous_split = split["from"] > split["start"]
    read_offset = split["from"] - has_previous_split
    try:
        with filesystem.open_input_file(root + split["path"]) as file:
            file.seek(read_offset)
            data = bytearray(file.read(split["to"] - read_offset))
            line_starts = (
                np.flatnonzero(np.frombuffer(data, np.uint8)[:-1] == _LINE_FEED) + 1
            )
            line_starts = (
                line_starts
                if has_previous_split or not data
                else np.append(0, line_starts)
            )
            while len(line_starts) and data[-1] != _LINE_FEED:
                if not (
                    chunk := file.read(
                        min(_READ_AHEAD_BYTES, split["size"] - read_offset - len(data))
                    )
                ):
                    break
                data += chunk[: chunk.find(_LINE_FEED) + 1 or None]
    except FileNotFoundError:
        # The file was deleted after it was listed.
        data, line_starts = bytearray(), np.zeros(0, np.int64)
    buffers = [
        None,
        pa.py_buffer(np.append(line_starts, len(data)).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return line_starts + read_offset, pa.Array.from_buffers(
        pa.binary(), len(line_starts), buffers
    )
