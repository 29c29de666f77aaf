"""Fault injection that fails a job after its files are written but before they are published."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from turnmeter.storage import manifests


@contextmanager
def stop_before_publishing(path_ending: str) -> Iterator[None]:
    """Inject a publish failure for the table whose path ends with ``path_ending`` and assert the block raises it."""
    original_publish = manifests.publish

    def publish_or_fail(spark, path, version, content):
        if str(path).endswith(path_ending):
            raise OSError("stopped on purpose")
        original_publish(spark, path, version, content)

    with mock.patch.object(manifests, "publish", publish_or_fail), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
