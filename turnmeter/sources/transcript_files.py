"""Read transcript files as numbered lines."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnmeter.functions.times import MICROSECOND, from_epoch, time_literal
from turnmeter.operators.reuse import materialize
from turnmeter.sources.file_ranges import SPLIT_BYTES, FileTree
from turnmeter.sources.tables import stream_options
from turnmeter.storage.folders import HadoopPath

TRANSCRIPT_SUFFIX = ".jsonl"


def read_transcript_files(
    spark: SparkSession,
    transcript_dir: str,
    landed_at: datetime,
    user_name: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read lines from all ``.jsonl`` files under a directory, including hidden files, with their relative paths.

    A missing directory is treated as empty. Parsing is the same for any file size: a leading byte-order mark
    is stripped, lines end with LF or CRLF, and the final line terminator is optional.
    """
    tree = FileTree(spark, transcript_dir, split_bytes)
    files = materialize(tree.files(TRANSCRIPT_SUFFIX)).withColumn("start", F.lit(0))
    return tree.lines(files, numbered=True).select(
        F.col("path").alias("transcript_path"),
        "line_no",
        F.lit(user_name).cast("string").alias("user_name"),
        time_literal(landed_at).alias("landed_at"),
        F.col("text").alias("raw_line"),
    )


def stream_transcript_segments(
    spark: SparkSession, landing_dir: str, user_name: str | None = None
) -> DataFrame:
    """Stream lines from incrementally shipped transcript segments.

    A log shipper writes each new segment of complete lines to ``<landing_dir>/<transcript path>/<first
    line number>.jsonl`` and prefixes in-progress file names with a dot or an underscore.
    Lines from any other ``.jsonl`` file get a rejection ``reason`` and are quarantined.
    """
    root = HadoopPath(spark, landing_dir)
    root.make_folder()
    options = {
        "recursiveFileLookup": "true",
        "pathGlobFilter": f"*{TRANSCRIPT_SUFFIX}",
        **stream_options(),
    }
    segments = spark.readStream.options(**options).text(root.path, wholetext=True)
    lines = segments.select(
        _relative_file_path(root).alias("segment"),
        from_epoch(
            F.unix_micros("_metadata.file_modification_time"), MICROSECOND
        ).alias("landed_at"),
        F.posexplode(_split_lines("value")).alias("offset", "raw_line"),
    )
    segment_pattern = r"\A(.+)/(\d{1,18})\.jsonl\z"
    path, first_line_no = (
        F.nullif(F.regexp_extract("segment", segment_pattern, group), F.lit(""))
        for group in (1, 2)
    )
    return lines.select(
        F.coalesce(path, "segment").alias("transcript_path"),
        (F.coalesce(first_line_no.cast("bigint"), F.lit(1)) + F.col("offset")).alias(
            "line_no"
        ),
        F.lit(user_name).cast("string").alias("user_name"),
        "landed_at",
        "raw_line",
        F.when(path.isNull(), "segment is not named by its first line").alias("reason"),
    )


def _split_lines(text_col: str) -> Column:
    return F.when(
        F.col(text_col) != "",
        F.split(F.regexp_replace(text_col, r"\A\uFEFF|\r?\n\z", ""), r"\r?\n"),
    )


def _relative_file_path(root: HadoopPath) -> Column:
    """Return the input file's path relative to ``root``. Spark reports it as a URI in which ``+`` is literal."""
    encoded_path = F.regexp_replace("_metadata.file_path", r"\A[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    return F.substr(path, F.lit(len(root.absolute_path().rstrip("/")) + 2))
