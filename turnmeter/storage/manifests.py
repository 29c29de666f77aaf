"""Immutable, versioned JSON manifests, committed atomically under ``<path>/versions``."""

import json
import uuid
from collections.abc import Callable
from contextlib import suppress
from typing import TypeVar

from pyspark.sql import SparkSession

from turnmeter.storage.folders import HadoopPath

MAX_WRITE_ATTEMPTS = 10

_MANIFEST_FILE = "manifest.json"
_Result = TypeVar("_Result")


class ConcurrentWriteError(RuntimeError):
    """Another job committed this version first. The write had no effect and can be retried."""


def latest(spark: SparkSession, path: str) -> tuple[int, dict]:
    """Return the latest version number and its content, or ``(0, {})`` if there is none."""
    versions_dir = HadoopPath(spark, f"{path}/versions")
    latest_version = 0
    step = 1
    # Versions are contiguous, so an exponential search finds the latest without listing them all.
    while (versions_dir / f"{latest_version + step:010d}").exists():
        latest_version = latest_version + step
        step = 2 * step
    while step := step // 2:
        latest_version += (
            step * (versions_dir / f"{latest_version + step:010d}").exists()
        )
    return latest_version, read(spark, path, latest_version)


def read(spark: SparkSession, path: str, version: int) -> dict:
    if not version:
        return {}
    return json.loads(
        HadoopPath(
            spark, f"{path}/versions/{version:010d}/{_MANIFEST_FILE}"
        ).read_text()
    )["content"]


def publish(spark: SparkSession, path: str, version: int, content: dict) -> None:
    """Commit a manifest with a directory rename, which unlike a file rename never overwrites the target."""
    writer_id = uuid.uuid4().hex
    manifest_json = json.dumps({"writer": writer_id, "content": content})
    staging_dir = HadoopPath(spark, f"{path}/drafts/{writer_id}")
    version_dir = HadoopPath(spark, f"{path}/versions/{version:010d}")
    (staging_dir / _MANIFEST_FILE).write_text(manifest_json)
    with suppress(FileExistsError):
        staging_dir.move_to(version_dir)
    if (version_dir / _MANIFEST_FILE).read_text() != manifest_json:
        raise ConcurrentWriteError(f"{version_dir.path} was published by another job")


def retry_on_conflict(write: Callable[[], _Result]) -> _Result:
    """Run ``write``, retrying on commit conflicts. Each attempt must start from the latest version."""
    for _ in range(MAX_WRITE_ATTEMPTS - 1):
        with suppress(ConcurrentWriteError):
            return write()
    return write()
