"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from turnmeter.storage.folders import HadoopPath

SHARED_DIR_CONFIG_KEY = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the cluster's shared directory. It is deleted when the application exits."""
    temp_dir = TempDirectory(spark)
    temp_dir.remove_at_exit()
    return f"{temp_dir.path}/{label}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory under the cluster's shared directory, and delete it when the block exits."""
    temp_dir = TempDirectory(spark)
    try:
        yield temp_dir.path
    finally:
        temp_dir.remove()


class TempDirectory(HadoopPath):
    """A randomly named directory created on instantiation. No other kind of directory is ever deleted."""

    def __init__(self, spark: SparkSession):
        super().__init__(
            spark, f"{_get_shared_dir(spark).rstrip('/')}/turnmeter-{uuid.uuid4().hex}"
        )
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)


def _get_shared_dir(spark: SparkSession) -> str:
    shared_dir = (
        spark.conf.get(SHARED_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    # In local mode, all executors share this machine's temp directory.
    return f"file://{tempfile.gettempdir()}"
