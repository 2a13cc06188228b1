"""File and directory helpers for any file system Spark is configured for. None deletes a path."""

from __future__ import annotations

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession

# On these object stores, writes are atomic and a rename is a copy.
_OBJECT_STORE_SCHEMES = ("s3", "s3a", "gs", "oss", "cos")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def on_same_file_system(spark: SparkSession, one: str, other: str) -> bool:
    """Return whether both paths are on the same file system, so a move can use a rename."""
    return (
        _get_fs_and_path(spark, one)[0]
        .getUri()
        .equals(_get_fs_and_path(spark, other)[0].getUri())
    )


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def list_files_recursive(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the files under ``folder`` as sorted relative paths."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    files = []
    for status in fs.listStatus(hadoop_path):
        name = status.getPath().getName()
        nested_files = (
            list_files_recursive(spark, f"{folder}/{name}")
            if status.isDirectory()
            else None
        )
        files += (
            [name]
            if nested_files is None
            else [f"{name}/{path}" for path in nested_files]
        )
    return sorted(files)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def replace_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small file, so readers see either the old or the new content in full."""
    fs, target = _get_fs_and_path(spark, path)
    fs.mkdirs(target.getParent())
    parent_dir = fs.resolvePath(target.getParent()).toString()
    fs, target = _get_fs_and_path(spark, f"{parent_dir}/{target.getName()}")
    scheme = fs.getUri().getScheme()
    if scheme == "file":
        # Bypass the checksum file, which would be replaced in a separate, non-atomic step.
        fs = fs.getRawFileSystem()
    write_path = (
        target
        if scheme in _OBJECT_STORE_SCHEMES
        else _get_fs_and_path(spark, f"{parent_dir}/.{uuid4().hex}")[1]
    )
    with closing(fs.create(write_path, True)) as stream:
        stream.write(text.encode())
    if write_path is not target and not fs.rename(write_path, target):
        fs_package = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(
            getattr(fs_package, "Options$Rename"), 1
        )
        rename_options[0] = getattr(fs_package, "Options$Rename").OVERWRITE
        file_context = fs_package.FileContext.getFileContext(fs.getUri(), fs.getConf())
        file_context.rename(write_path, target, rename_options)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_flag_file(spark: SparkSession, path: str) -> None:
    """Create an empty file. Fails if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Fails if ``target`` already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")
