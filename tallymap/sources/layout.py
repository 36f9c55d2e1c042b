"""Write tables as the tab-delimited input files used by the file-based jobs.

Each logical file is written as a folder of part files with that name, avoiding a single-task bottleneck. Tables
are gzip-compressed because they are many times larger as plain text.
"""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tallymap.errors import InputError
from tallymap.schemas import STATS_FIELDS
from tallymap.sources import files

# Keep part files small: gzip is not splittable, so each one is read by a single task.
LINES_PER_PART = 200_000


def _gzip_writer(lines: DataFrame) -> DataFrameWriter:
    writer = lines.write.options(compression="gzip", maxRecordsPerFile=LINES_PER_PART)
    return writer.option("zlib.compress.level", "BEST_SPEED")


def _as_line(layout: Sequence[str]) -> Column:
    fields_sql = ", ".join(f"coalesce({field}, '')" for field in layout)
    return F.expr(f"concat_ws('\t', {fields_sql})").alias("line")


def _move_partitions(
    spark: SparkSession, source: str, target: str, partition_columns: Sequence[str]
) -> None:
    """Move `source/a=x/b=y` to `target/x/y` for every partition that was written."""
    if not partition_columns:
        files.move(spark, source, target)
        return
    for partition in files.list_names(spark, f"{source}/{partition_columns[0]}=*"):
        partition_value = unquote(partition.partition("=")[2])
        _move_partitions(
            spark,
            f"{source}/{partition}",
            _join_path(target, partition_value),
            partition_columns[1:],
        )


def _join_path(folder: str, name: str) -> str:
    if "/" in name or name in ("", ".", ".."):
        raise InputError(f"{name!r} is not a plain file or folder name.")
    return f"{folder}/{name}"


def _write_by_name(
    spark: SparkSession,
    writer: DataFrameWriter,
    root: str,
    partition_columns: Sequence[str],
) -> None:
    staging_path = f"{root}/_staging-{uuid.uuid4().hex}"
    writer.partitionBy(*partition_columns).text(staging_path)
    _move_partitions(spark, staging_path, root, partition_columns)


def write_records(df: DataFrame, layout: Sequence[str], path: str) -> str:
    """Write raw rows, including any header rows, as one logical tab-delimited file and return `path`."""
    _gzip_writer(df.select(_as_line(layout))).text(path)
    return path


def write_stats_files(
    stats: DataFrame, folder: str, file_names: Sequence[str] | None = None
) -> str:
    """Write each raw statistics row to the file given by its `file_name` and return `folder`.

    If `file_names` is given, write exactly those files, creating empty ones for names that have no rows.
    """
    spark = stats.sparkSession
    selected = (
        stats
        if file_names is None
        else stats.filter(F.col("file_name").isin(list(file_names)))
    )
    _write_by_name(
        spark,
        _gzip_writer(selected.select("file_name", _as_line(STATS_FIELDS))),
        folder,
        ["file_name"],
    )
    for name in set(file_names or ()).difference(
        files.list_names(spark, f"{folder}/*")
    ):
        files.create_text(spark, _join_path(folder, name), "")
    return folder


def restore_raw_files(archived_lines: DataFrame, root: str) -> str:
    """Restore archived lines to `root/<folder>/<file_name>` and return `root`.

    Concatenating a file's parts in name order reproduces the source file byte for byte.
    """
    sort_columns = ("folder", "file_name", "line_id")
    sorted_lines = archived_lines.repartitionByRange(
        *sort_columns
    ).sortWithinPartitions(*sort_columns)
    lines = sorted_lines.select(
        "folder", "file_name", F.col("line_bytes").cast("string")
    )
    _write_by_name(lines.sparkSession, lines.write, root, ["folder", "file_name"])
    return root
