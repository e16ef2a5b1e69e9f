"""Path utilities for any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its own directory."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at `location`."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def make_dirs(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _resolve(spark, directory)
    file_system.mkdirs(path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the names of a directory's entries, or an empty list if it does not exist."""
    file_system, path = _resolve(spark, directory)
    return (
        [entry.getPath().getName() for entry in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def delete_owned_dir(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory created by the current job."""
    file_system, path = _resolve(spark, directory)
    file_system.delete(path, True)


def find_any_file(spark: SparkSession, directory: str) -> str | None:
    """Return the path of an arbitrary file in a directory, or None if the directory is empty or missing."""
    file_system, path = _resolve(spark, directory)
    if not file_system.exists(path):
        return None
    files = file_system.listStatusIterator(path)
    return files.next().getPath().toString() if files.hasNext() else None


def _resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
