"""Small-file I/O and directory listings through the session's Hadoop FileSystem."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from riskframe.errors import OutputTakenError


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def modified_at(spark: SparkSession, path: str) -> float:
    """Return the path's modification time in seconds since the epoch."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime() / 1000


def touch(spark: SparkSession, path: str) -> None:
    """Create or overwrite an empty marker file, updating its modification time."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file if it does not exist, and return whether this call created it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        fs.create(hadoop_path, False).close()
    except Py4JJavaError:
        if fs.exists(hadoop_path):
            return False
        raise
    return True


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory created by this application for deletion on exit."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory created by this application. The target must not exist."""
    (fs, src), (_, dst) = _resolve_hadoop_path(spark, source), _resolve_hadoop_path(
        spark, target
    )
    if fs.exists(dst) or not fs.rename(src, dst):
        raise OutputTakenError(f"{source} could not become {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file. Return empty bytes if an interrupted write left a checksum mismatch."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            return b""
        raise
    finally:
        stream.close()
