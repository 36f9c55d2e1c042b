"""Read and write CSV files with a header, using a lossless dialect.

Null is written as an empty field and the empty string as `""`. Whitespace is preserved and quotes are doubled.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymap.session import literal_table, materialize
from tallymap.sources import files

_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark reads an unquoted empty field as null regardless of `nullValue`. Setting it to a tab, which no field
# contains, prevents a quoted empty string from also being read as null.
_UNUSED_NULL_MARKER = "\t"


def write_csv(df: DataFrame, output_dir: str) -> None:
    """Write `df` to a new directory. Sort order is preserved when the part files are read in name order."""
    df.write.options(**_DIALECT).csv(output_dir)


def merge_csv_parts(
    spark: SparkSession, parts_dir: str, columns: Sequence[str], output_path: str
) -> None:
    """Merge the part files from `write_csv` into one file at `output_path`. Use only for tables of bounded size."""
    part_paths = (
        f"{parts_dir}/{name}" for name in files.list_names(spark, f"{parts_dir}/part-*")
    )
    files.concat_files(
        spark, f"{','.join(columns)}\n".encode(), part_paths, output_path
    )


def write_partitioned_csv(
    df: DataFrame, output_dir: str, partition_col: str, partition_values: Iterable[str]
) -> None:
    """Write CSV partitioned by `partition_col` in a single pass. Listed values with no rows get a header-only file."""
    spark = df.sparkSession
    df.write.options(**_DIALECT).partitionBy(partition_col).csv(output_dir)
    header = ",".join(name for name in df.columns if name != partition_col)
    for value in partition_values:
        if not files.exists(spark, f"{output_dir}/{partition_col}={value}"):
            files.create_text(
                spark,
                f"{output_dir}/{partition_col}={value}/part-00000.csv",
                f"{header}\n",
            )


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV, validating the header against `schema`. Without a schema, read string columns named by the header."""
    reader = spark.read.options(
        **_DIALECT, nullValue=_UNUSED_NULL_MARKER, enforceSchema="false"
    )
    return reader.csv(path, schema=schema, mode="FAILFAST" if schema else "PERMISSIVE")


def read_csv_numbered(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Like `read_csv`, but prepend `position`, a one-based row number ordered by file name and line.

    Rows are numbered within their input split. Only one summary row per split is collected to the driver.
    """
    df = read_csv(spark, path, schema)
    split_key = ["split_file", "split_start"]
    with_metadata = materialize(
        df.select(
            "*",
            F.col("_metadata.file_name").alias("split_file"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("read_order"),
        )
    )
    splits = sorted(
        with_metadata.groupBy(*split_key)
        .agg(F.min("read_order").alias("first"), F.count("*").alias("size"))
        .collect()
    )
    start_positions = accumulate((split.size for split in splits), initial=1)
    offsets = literal_table(
        spark,
        (
            (split.split_file, split.split_start, start - split.first)
            for split, start in zip(splits, start_positions)
        ),
        "split_file string, split_start bigint, shift bigint",
    )
    position = F.col("read_order") + F.col("shift")
    return with_metadata.join(offsets, split_key).select(
        position.alias("position"), *df.columns
    )
