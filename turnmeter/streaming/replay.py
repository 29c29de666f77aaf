"""Replay archived tables through a streaming job in their original arrival order."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from turnmeter.sources.arrival import DEFAULT_LOADS, arrival_load_filters
from turnmeter.sources.tables import read_table
from turnmeter.storage.folders import HadoopPath
from turnmeter.storage.scratch import new_scratch_path


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str],
    job: Callable[..., StreamingQuery],
    output_path: str | None = None,
    num_deliveries: int = DEFAULT_LOADS,
) -> str:
    """Land the tables in several deliveries, run ``job`` after each, and return the output path.

    ``job`` is called with the Spark session, each table's landing directory, ``output_path`` and a
    checkpoint location. Every run after the first resumes from that checkpoint. Rows are not modified.
    """
    work_dir = HadoopPath(spark, new_scratch_path(spark, "replay"))
    output_path = output_path or (work_dir / "output").path
    landing_dirs = {table: work_dir / f"landing/{table}" for table in tables}
    for table in tables:
        _write_deliveries(
            read_table(spark, data_dir, table),
            num_deliveries,
            f"{work_dir.path}/waiting/{table}",
        )

    for index in range(num_deliveries):
        for table, landing_dir in landing_dirs.items():
            delivery_dir = work_dir / f"waiting/{table}/delivery={index}"
            if delivery_dir.exists():
                delivery_dir.move_to(landing_dir / str(index))
        landing_paths = (landing_dir.path for landing_dir in landing_dirs.values())
        job(
            spark, *landing_paths, output_path, f"{work_dir.path}/checkpoint"
        ).awaitTermination()
    return output_path


def _write_deliveries(df: DataFrame, num_deliveries: int, staging_path: str) -> None:
    delivery_index = F.coalesce(
        *(
            F.when(load_filter, index)
            for index, load_filter in enumerate(
                arrival_load_filters(df, num_deliveries)
            )
        )
    )
    # Each delivery comes from only a few input splits. Small row groups still allow parallel reads.
    writer = df.withColumn("delivery", delivery_index).write.option(
        "parquet.block.size", 4 * 2**20
    )
    writer.partitionBy("delivery").parquet(staging_path)
