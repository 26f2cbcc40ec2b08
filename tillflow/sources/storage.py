"""Path utilities for Hadoop-compatible file systems (local, HDFS, object stores) and the shared working folder."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from posixpath import dirname

from pyspark.sql import SparkSession

from tillflow.functions.csv_text import BYTE_ORDER_MARK


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can reach, as named in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillflow-"))
    return sc.getCheckpointDir()


def generate_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path in the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/tillflow/{purpose}-{uuid.uuid4().hex}"
    )


def generate_timestamped_name() -> str:
    """Return a unique name that sorts by creation time, to the second."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a temporary folder that is deleted on exit: hidden under ``parent`` if given, else in the shared folder."""
    folder = (
        f"{parent}/_{purpose}-{uuid.uuid4().hex}"
        if parent
        else generate_temp_path(spark, purpose)
    )
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    try:
        yield folder
    finally:
        fs.delete(path, True)


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists. File system errors are raised rather than treated as a missing path."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def require_path(spark: SparkSession, location: str, description: str) -> None:
    """Raise a FileNotFoundError with the description and expected location if the path does not exist."""
    if not exists(spark, location):
        raise FileNotFoundError(f"{description} is absent: expected it at {location}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path: absolute and including its file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return sorted(status.getPath().toString() for status in fs.globStatus(path) or [])


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file."""
    fs, path = _get_fs_and_path(spark, location)
    fs.create(path).close()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)


def move_into(spark: SparkSession, location: str, folder: str) -> None:
    """Move a file or folder into an existing folder, keeping its name."""
    fs, source = _get_fs_and_path(spark, location)
    _, target = _get_fs_and_path(spark, f"{folder}/{source.getName()}")
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not move {location} into {folder}")


def prepare_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the output path ``folder/name``, first moving any existing data to a backup in ``folder/_replaced``."""
    location = f"{folder}/{name}"
    if exists(spark, location):
        backup_folder = dirname(
            f"{folder}/_replaced/{generate_timestamped_name()}/{name}"
        )
        make_folder(spark, backup_folder)
        move_into(spark, location, backup_folder)
    return location


def list_data_files(spark: SparkSession, location: str) -> dict[str, int]:
    """Return a path-to-size mapping for a file or a folder's entries, excluding those Spark treats as hidden."""
    fs, path = _get_fs_and_path(spark, location)
    files = ((status.getPath(), status.getLen()) for status in fs.listStatus(path))
    return {
        file.toString(): size
        for file, size in files
        if not file.getName().startswith(("_", "."))
    }


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def read_first_line(spark: SparkSession, location: str) -> str:
    """Return the first non-empty line of a plain or compressed text file, or an empty string if there is none."""
    fs, path = _get_fs_and_path(spark, location)
    codec = _get_jvm_class(
        spark, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )(fs.getConf()).getCodec(path)
    stream = fs.open(path)
    stream_reader = _get_jvm_class(spark, "java.io.InputStreamReader")(
        codec.createInputStream(stream) if codec else stream, "UTF-8"
    )
    with closing(
        _get_jvm_class(spark, "java.io.BufferedReader")(stream_reader)
    ) as reader:
        lines = (
            line.removeprefix(BYTE_ORDER_MARK) for line in iter(reader.readLine, None)
        )
        return next(filter(None, lines), "")


def _get_fs_and_path(spark: SparkSession, location: str):
    path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark.sparkContext._jvm, class_name)
