"""File system helpers built on the Hadoop API, so they support every location Spark can write to."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.exists(hadoop_path)


def require_not_exists(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"Refusing to overwrite existing output: {path}")


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, hadoop_path = resolve(spark, path)
    filesystem.mkdirs(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the direct children of `folder`, or an empty list if it does not exist."""
    filesystem, hadoop_path = resolve(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(hadoop_path)]


def byte_count(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def write_new(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file directly to `path`. Raise FileExistsError if it already exists."""
    filesystem, hadoop_path = resolve(spark, path)
    try:
        stream = filesystem.create(hadoop_path, False)
        stream.write(content)
        stream.close()
    except Py4JJavaError as error:
        if _java_exception_name(error) == "FileAlreadyExistsException":
            raise FileExistsError(path) from error
        raise


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file in full. Raise ValueError on a checksum mismatch."""
    filesystem, hadoop_path = resolve(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if _java_exception_name(error) == "ChecksumException":
            raise ValueError(f"{path} is damaged") from error
        raise
    finally:
        stream.close()


def can_concatenate(spark: SparkSession, folder: str) -> bool:
    """Return whether the file system supports native file concatenation."""
    filesystem, hadoop_path = resolve(spark, folder)
    return filesystem.hasPathCapability(hadoop_path, "fs.capability.paths.concat")


def concatenate(spark: SparkSession, target: str, sources: Sequence[str]) -> None:
    """Natively concatenate `sources` into a new file in the same folder. The source files may be deleted."""
    write_new(spark, target, b"")
    if sources:
        filesystem, target_path = resolve(spark, target)
        source_paths = spark.sparkContext._gateway.new_array(
            spark._jvm.org.apache.hadoop.fs.Path, len(sources)
        )
        for index, source in enumerate(sources):
            source_paths[index] = resolve(spark, source)[1]
        filesystem.concat(target_path, source_paths)


def _java_exception_name(error: Py4JJavaError) -> str:
    return error.java_exception.getClass().getSimpleName()


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return `path` with its scheme and authority, matching how Spark reports the files under it."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return `qualified_path` with special characters percent-encoded."""
    filesystem, hadoop_path = resolve(spark, path)
    return filesystem.makeQualified(hadoop_path).toUri().toASCIIString()
