"""Tests for writing tables as tab-delimited files. All records are synthetic."""

import gzip
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from tallymap import schemas
from tallymap.sources import layout
from tallymap.sources.delimited import read_lines
from tests.support import to_multiset


def make_numbered_rows(spark, fields, num_rows):
    """Return a single-partition DataFrame with row numbers in the first column, and its expected output lines."""
    literal_cols = (F.lit(f'"{field}"').alias(field) for field in fields[1:])
    df = spark.range(num_rows, numPartitions=1).select(
        F.col("id").cast("string").alias(fields[0]), *literal_cols
    )
    suffix = "".join(f'\t"{field}"' for field in fields[1:])
    return df, [f"{i}{suffix}" for i in range(num_rows)]


def assert_files_small_and_complete(spark, path, lines):
    part_files = sorted(Path(path).glob("part-*"))
    assert sum(part.stat().st_size for part in part_files) < sum(map(len, lines)) / 5
    contents = [
        gzip.decompress(part.read_bytes()).decode().splitlines() for part in part_files
    ]
    assert max(map(len, contents)) <= layout.LINES_PER_PART
    assert [line for content in contents for line in content] == lines
    assert to_multiset(read_lines(spark, path, ["file_name"])) == Counter(
        (Path(path).name, line) for line in lines
    )


def test_write_records_creates_compressed_part_files_within_line_limit(spark, tmp_path):
    df, lines = make_numbered_rows(spark, schemas.HISTORY_FIELDS, 200_001)
    assert_files_small_and_complete(
        spark,
        layout.write_records(df, schemas.HISTORY_FIELDS, f"{tmp_path}/history.txt"),
        lines,
    )


def test_write_stats_files_compresses_and_preserves_file_name(spark, tmp_path):
    file_name = "voter_stats_20251104.txt"
    df, lines = make_numbered_rows(spark, schemas.STATS_FIELDS, 1000)
    output_dir = layout.write_stats_files(
        df.withColumn("file_name", F.lit(file_name)), f"{tmp_path}/stats", [file_name]
    )
    assert_files_small_and_complete(spark, f"{output_dir}/{file_name}", lines)
