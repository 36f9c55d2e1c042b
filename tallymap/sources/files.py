"""File listing and small-file I/O for any file system Spark supports. Provides no delete operations."""

import uuid
from collections.abc import Iterable
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tallymap.errors import InputError


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches a path or glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, distinct base names of the paths matching a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        {status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()}
    )


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder, failing if the target already exists."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def concat_files(
    spark: SparkSession, header: bytes, parts: Iterable[str], path: str
) -> None:
    """Concatenate part files into `path` with a single header. Each part must start with `header`.

    The output is written to a hidden temporary file and then renamed, so readers never see a partial write.
    """
    fs, target_path = _resolve_hadoop_path(spark, path)
    if fs.isDirectory(target_path):
        raise InputError(f"{path} is a folder; name a file.")
    # Skip the local checksum file, which would make Spark reject the output after a manual edit.
    fs = fs.getRawFileSystem() if fs.getScheme() == "file" else fs
    _, tmp_path = _resolve_hadoop_path(
        spark,
        f"{fs.makeQualified(target_path).getParent()}/.pending-{uuid.uuid4().hex}",
    )
    with closing(fs.create(tmp_path, False)) as output_stream:
        output_stream.write(header)
        for part_fs, part_path in (_resolve_hadoop_path(spark, part) for part in parts):
            with closing(part_fs.open(part_path)) as input_stream:
                input_stream.readNBytes(len(header))
                input_stream.transferTo(output_stream)
    if not fs.rename(tmp_path, target_path):
        # Distributed file systems need an explicit OVERWRITE option to rename onto an existing file.
        rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
        options = spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_cls = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
        file_context_cls.getFileContext(fs.getUri(), fs.getConf()).rename(
            tmp_path, target_path, options
        )
