import os
from pathlib import Path

import pytest

from tests.rows import write_table
from turnmeter.session import SETTINGS, build_session
from turnmeter.sources.tables import read_table

# Performance tuning only: these JVM options speed up the suite's many small jobs.
JAVA_OPTIONS = [
    "-Xms3g",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a non-UTC time zone, since results must not depend on the time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def default_session(spark):
    """Return a session without the library's settings, to simulate one supplied by a caller."""
    session = spark.newSession()
    for config_key in filter(session.conf.isModifiable, SETTINGS):
        session.conf.unset(config_key)
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a factory that builds a DataFrame with an input table's schema from dicts; missing columns are null."""

    def build_table(name: str, rows: list[dict]):
        data_dir = tmp_path_factory.mktemp(name)
        write_table(data_dir / f"{name}.parquet", name, rows)
        return read_table(spark, str(data_dir), name)

    return build_table
