"""Hadoop FileSystem helpers for local, HDFS and object store paths."""

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, path = resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_path(spark, location)
    return file_system.isFile(path)


def is_write_complete(spark: SparkSession, location: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{location}/_SUCCESS")


def list_child_names(spark: SparkSession, location: str) -> list[str]:
    """Return sorted child names not hidden from Spark, or ``[]`` if the directory is missing."""
    file_system, path = resolve_path(spark, location)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def create_marker(spark: SparkSession, location: str) -> None:
    """Create an empty marker file."""
    file_system, path = resolve_path(spark, location)
    file_system.createNewFile(path)
