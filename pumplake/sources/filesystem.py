"""Helpers for listing and renaming files, and for small text file I/O, on any Hadoop file system."""

from collections.abc import Iterable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _list_statuses(spark: SparkSession, path: str, prefix: str = ""):
    escaped_path = "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
    filesystem, pattern = _resolve_path(spark, f"{escaped_path}/{prefix or '[^_.]'}*")
    return filesystem.globStatus(pattern) or []


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as Spark reports it."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def entries(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Return the sorted names in a folder that start with ``prefix``, or all non-hidden names if no prefix is given.

    The list is empty if the folder does not exist.
    """
    return sorted(
        status.getPath().getName() for status in _list_statuses(spark, path, prefix)
    )


def list_small_files(spark: SparkSession, path: str, limit: int) -> dict[str, int]:
    """Return the names and sizes of a folder's non-hidden files that are smaller than ``limit`` bytes."""
    small_files = (
        status
        for status in _list_statuses(spark, path)
        if status.getLen() < limit and status.isFile()
    )
    return {status.getPath().getName(): status.getLen() for status in small_files}


def list_empty_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Recursively yield the path and modification time (epoch milliseconds) of each zero-byte file in a folder."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    for status in filesystem.listStatus(hadoop_path):
        if status.isDirectory():
            yield from list_empty_files(spark, status.getPath().toString())
        elif not status.getLen():
            yield status.getPath().toString(), status.getModificationTime()


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder, raising ``FileExistsError`` if the destination exists."""
    filesystem, source_path = _resolve_path(spark, path)
    _, target_path = _resolve_path(spark, new_path)
    if filesystem.exists(target_path):
        raise FileExistsError(new_path)
    if not filesystem.rename(source_path, target_path):
        raise OSError(f"Could not rename {path} to {new_path}.")


def move_remaining(
    spark: SparkSession, names: Iterable[str], folder: str, new_folder: str
) -> None:
    """Move the named entries from ``folder`` to ``new_folder``, skipping any that are no longer in ``folder``."""
    filesystem, target_dir = _resolve_path(spark, new_folder)
    _, source_dir = _resolve_path(spark, folder)
    filesystem.mkdirs(target_dir)
    for name in names:
        source_path = source_dir.suffix(f"/{name}")
        if filesystem.exists(source_path) and not filesystem.rename(
            source_path, target_dir.suffix(f"/{name}")
        ):
            raise OSError(f"Could not move {name} from {folder} to {new_folder}.")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a new file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
