"""File utilities that work on any Hadoop-compatible file system available to Spark."""

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, folder: str) -> int:
    """Count the files under a folder recursively."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getFileCount()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if the path is not a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    # Join the paths in the JVM so that fetching them takes one Py4J call instead of several per entry.
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = (
        _get_java_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically."""
    create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(".pending")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def set_ascending_mtimes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set the modification times of new files one second apart so that a stream reads them in the given order."""
    for mtime_seconds, path in enumerate(paths, start=int(time.time()) - len(paths)):
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.setTimes(hadoop_path, 1000 * mtime_seconds, -1)
        if fs.getFileStatus(hadoop_path).getModificationTime() != 1000 * mtime_seconds:
            raise OSError(
                f"the time of {path} cannot be set; deliver the files to a folder in their order instead"
            )


class TemporaryFolder:
    """A new folder under `parent` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self._spark = spark
        self._path = f"{parent}/tillbook-{uuid.uuid4().hex}"
        fs, hadoop_path = _get_filesystem_and_path(spark, self._path)
        if fs.exists(hadoop_path):
            raise FileExistsError(self._path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)

    def new_entry(self, prefix: str) -> tuple[str, Callable[[], None]]:
        """Return a unique path inside the folder and a callback that deletes it early."""
        path = f"{self._path}/{prefix}-{uuid.uuid4().hex[:12]}"

        def remove() -> None:
            fs, hadoop_path = _get_filesystem_and_path(self._spark, path)
            fs.delete(hadoop_path, True)

        return path, remove
