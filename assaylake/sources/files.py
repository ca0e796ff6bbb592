"""Path utilities and small-file I/O for any file system that Spark can access."""

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from assaylake.errors import MissingInputError
from assaylake.session import create_workspace


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark.sparkContext._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so it resolves the same way on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return the path if it exists; otherwise raise `MissingInputError` with `description`."""
    if not exists(spark, path):
        raise MissingInputError(f"Cannot find {description} at {path}.")
    return path


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths in a folder that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a folder's entry names or a file's own name. A missing path returns an empty list."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [status.getPath().getName() for status in statuses]


def walk_files(spark: SparkSession, path: str) -> Iterator[tuple[str, str, int, int]]:
    """Recursively yield each file's path, URI, size and modification time in milliseconds.

    Unlike Spark's file sources, this includes empty files and names that start with '_' or '.'.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    for status in fs.listStatus(hadoop_path):
        entry = status.getPath()
        if status.isDirectory():
            yield from walk_files(spark, entry.toString())
        else:
            uri = entry.toUri().toASCIIString()
            yield entry.toString(), uri, status.getLen(), status.getModificationTime()


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary folder accessible to all executors and delete it on exit."""
    folder = create_workspace(spark, "scratch")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file atomically, so readers never see partial content."""
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{target_path.getParent().toString()}/.draft-{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode("utf-8"))
    rename_enum = _get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    file_context_class = _get_java_class(spark, "org.apache.hadoop.fs.FileContext")
    file_context = file_context_class.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        fs.makeQualified(temp_path), fs.makeQualified(target_path), options
    )


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write one indented JSON document."""
    write_text(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False, default=str)
    )


def read_json(spark: SparkSession, path: str, default: Any) -> Any:
    """Read a small JSON document, or return `default` if the file does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return default
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()))
