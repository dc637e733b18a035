"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from posixpath import basename, dirname

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str):
    """Look up a class by its fully qualified name, which takes one JVM call instead of one per name segment."""
    return getattr(spark._jvm, name)


def _locate(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the scheme of the file system Spark would use for it."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths matching a glob pattern."""
    file_system, hadoop_path = _locate(spark, pattern)
    return sorted(
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )


def list_file_statuses(spark: SparkSession, pattern: str) -> list[tuple[str, int, int]]:
    """Return sorted (path, size, modification time) tuples for files matching a pattern, including hidden files."""
    file_system, hadoop_path = _locate(spark, pattern)
    file_statuses = (
        status
        for status in file_system.globStatus(hadoop_path) or ()
        if status.isFile()
    )
    return sorted(
        (status.getPath().toString(), status.getLen(), status.getModificationTime())
        for status in file_statuses
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    file_system, hadoop_path = _locate(spark, path)
    file_system.create(hadoop_path, False).close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Move a file or directory, failing if the target exists. The move is atomic if the file system supports it."""
    file_system, destination = _locate(spark, target)
    file_system.mkdirs(destination.getParent())
    if file_system.exists(destination) or not file_system.rename(
        _locate(spark, path)[1], destination
    ):
        raise OSError(f"Could not move {path} to {target}")


def copy(spark: SparkSession, path: str, target: str) -> None:
    """Copy a file within or across file systems."""
    copy_args = *_locate(spark, path), *_locate(spark, target)
    _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").copy(
        *copy_args, False, spark._jsc.hadoopConfiguration()
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _locate(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    file_system, hadoop_path = _locate(spark, temp_path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, temp_path, path)


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file together with its parent directory. Only one of several concurrent writers gets True.

    The whole directory is renamed because some file systems let a file rename overwrite an existing file, but none
    lets a directory rename replace a non-empty directory.
    """
    folder = dirname(path)
    with folder_for_block(spark, dirname(folder), "_draft") as temp_folder:
        write_text(spark, f"{temp_folder}/{basename(path)}", text)
        touch(spark, f"{temp_folder}/{basename(temp_folder)}.won")
        try:
            rename(spark, temp_folder, folder)
        except OSError:
            if not exists(spark, path):
                raise
    return exists(spark, f"{folder}/{basename(temp_folder)}.won")


def _create_unique_folder(spark: SparkSession, parent: str, prefix: str):
    file_system, hadoop_path = _locate(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    file_system.mkdirs(hadoop_path)
    return file_system, hadoop_path


def create_temp_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent``. Only that directory is deleted when the application exits."""
    file_system, hadoop_path = _create_unique_folder(spark, parent, prefix)
    file_system.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def folder_for_block(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a uniquely named temporary directory in ``parent``. Only that directory is deleted when the block exits."""
    file_system, hadoop_path = _create_unique_folder(spark, parent, prefix)
    try:
        yield hadoop_path.toString()
    finally:
        file_system.delete(hadoop_path, True)
