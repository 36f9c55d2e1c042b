"""Positional readers for tab-delimited files, with quoting disabled.

Spark's CSV modes cannot distinguish a short line from an undecodable one, and stop validating the field count
once columns are pruned. Lines are therefore read as text and classified before they are split.

A source file is either a plain file or, if written by Spark, a folder of that name containing `part-*` files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.errors import InputError
from tallymap.functions.arrays import with_pushdown_barrier
from tallymap.schemas import string_columns_ddl
from tallymap.session import literal_table
from tallymap.sources import files

MAX_LINE_BYTES = 10_000_000

# Approximate micro-batch size when a stream processes a backlog.
MAX_BATCH_BYTES = 64 * 2**30

# In order of precedence: a line is assigned the first class that matches.
LINE_CLASSES = ("empty", "oversize", "undecodable", "short", "wide", "good")

FILE_KEY = ("folder", "file_name")


def strip_carriage_return(line: Column) -> Column:
    """Remove a trailing carriage return, operating on bytes to preserve invalid UTF-8."""
    stripped = F.substring(line.cast("binary"), 1, F.octet_length(line) - 1).cast(
        "string"
    )
    return F.when(line.endswith("\r"), stripped).otherwise(line)


def _path_segment(column: str) -> Column:
    """Extract `folder` or `file_name` from the source file's URL, going up one extra level for part files."""
    index_sql = f"{FILE_KEY.index(column) - len(FILE_KEY)} - int(startswith(_metadata.file_name, 'part-'))"
    return F.expr(
        f"substring_index(substring_index(_metadata.file_path, '/', {index_sql}), '/', 1)"
    ).alias(column)


def _with_source_file(text_df: DataFrame, origin: Sequence[str]) -> DataFrame:
    lines = text_df.select(*map(_path_segment, origin), F.col("value").alias("line"))
    for column in origin:
        decoded = F.expr(
            f"if(contains({column}, '%'), url_decode(replace({column}, '+', '%2B')), {column})"
        )
        lines = lines.withColumn(column, with_pushdown_barrier(decoded))
    return lines


def read_lines(
    spark: SparkSession, pattern: str, origin: Sequence[str] = FILE_KEY
) -> DataFrame:
    """Read files matching a path or glob into a `line` column, plus the `FILE_KEY` columns listed in `origin`.

    Lines may end in LF or CRLF.
    """
    if not files.exists(spark, pattern):
        return literal_table(spark, [], string_columns_ddl([*origin, "line"]))
    return _with_source_file(spark.read.text(pattern, recursiveFileLookup=True), origin)


def stream_lines(
    spark: SparkSession, folder: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream `file_name` and `line` from files as they land in a folder."""
    reader = spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)
    return _with_source_file(
        reader.text(folder, recursiveFileLookup=True), ["file_name"]
    )


def skip_reason(max_line_bytes: int = MAX_LINE_BYTES) -> Column:
    """Return the reason tolerant parsing skips a line (`empty`, `oversize` or `undecodable`), or null if none."""
    line_bytes = F.octet_length("line")
    size_reason = F.when(line_bytes == 0, "empty").when(
        line_bytes > max_line_bytes, "oversize"
    )
    return size_reason.when(~F.is_valid_utf8("line"), "undecodable")


def _field_count_error(expected_fields: Column | int) -> Column:
    num_fields = (
        F.octet_length("line") - F.octet_length(F.replace("line", F.lit("\t"))) + 1
    )
    return F.when(
        num_fields != expected_fields,
        F.when(num_fields < expected_fields, "short").otherwise("wide"),
    )


def line_class(
    expected_fields: Column | int, max_line_bytes: int = MAX_LINE_BYTES
) -> Column:
    """Classify a line as one of `LINE_CLASSES`."""
    return F.coalesce(
        skip_reason(max_line_bytes), _field_count_error(expected_fields), F.lit("good")
    )


def malformed_reason(layout: Sequence[str]) -> Column:
    """Return the reason strict parsing rejects a line (`undecodable`, `short` or `wide`), or null if none."""
    return F.when(~F.is_valid_utf8("line"), "undecodable").when(
        F.col("line") != "", _field_count_error(len(layout))
    )


def split_fields(
    lines: DataFrame, layout: Sequence[str], fields: Sequence[str] | None = None
) -> DataFrame:
    """Replace `line` with the requested fields, splitting on every tab. Missing and empty fields become null."""
    positions = {field: layout.index(field) for field in fields or layout}
    split_df = lines.withColumn(
        "cells",
        with_pushdown_barrier(F.split("line", "\t", max(positions.values()) + 2)),
    )
    field_exprs = (
        f"nullif(get(cells, {position}), '') AS {field}"
        for field, position in positions.items()
    )
    return split_df.selectExpr("* EXCEPT (line, cells)", *field_exprs)


def parse_tolerantly(
    lines: DataFrame,
    layout: Sequence[str],
    fields: Sequence[str],
    max_line_bytes: int = MAX_LINE_BYTES,
    keep_skipped: bool = False,
) -> DataFrame:
    """Parse readable lines, padding short lines with nulls and ignoring extra fields.

    With `keep_skipped`, skipped lines are retained as rows with null fields and a `reason` column.
    """
    if keep_skipped:
        flagged = lines.withColumn("reason", skip_reason(max_line_bytes))
        return split_fields(
            flagged.withColumn("line", F.when(F.isnull("reason"), F.col("line"))),
            layout,
            fields,
        )
    return split_fields(
        lines.filter(skip_reason(max_line_bytes).isNull()), layout, fields
    )


def parse_strictly(lines: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Parse non-empty lines. A malformed line fails the job with an error that names the file."""
    reason = malformed_reason(layout)
    message = F.format_string(
        f"Malformed file %s: %s line, expected {len(layout)} fields",
        "file_name",
        reason,
    )
    validated = lines.filter(
        F.when(reason.isNull(), F.col("line") != "").otherwise(F.raise_error(message))
    )
    return split_fields(validated, layout)


@contextmanager
def refusing_malformed() -> Iterator[None]:
    """Re-raise task failures caused by `parse_strictly` as `InputError`."""
    try:
        yield
    except SparkRuntimeException as exc:
        if exc.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise InputError(exc.getMessageParameters()["errorMessage"]) from exc
