"""File operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can read and write.
"""

import re
import uuid

from pyspark.sql import SparkSession

_SPARK_OUTPUT_GLOB = "{part-*,.part-*,_SUCCESS,._SUCCESS.crc,_temporary}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?,])", r"\\\1", path)


def find_last_filename(spark: SparkSession, directory: str, pattern: str) -> str | None:
    """Return the last name in sort order that matches a glob in ``directory``, or ``None``."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(directory)}/{pattern}")
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def check_safe_to_overwrite(spark: SparkSession, directory: str) -> None:
    """Raise ``FileExistsError`` if ``directory`` contains anything other than Spark output."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return
    output_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
        _SPARK_OUTPUT_GLOB
    )
    if len(fs.listStatus(hadoop_path, output_filter)) < len(fs.listStatus(hadoop_path)):
        raise FileExistsError(
            f"{directory} holds other files than Spark's output and is left alone"
        )


def depth(spark: SparkSession, directory: str) -> int:
    """Return the depth of ``directory`` relative to the file system root."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.makeQualified(hadoop_path).depth()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, so that it resolves the same way everywhere."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file_atomically(
    spark: SparkSession, directory: str, name: str, text: str
) -> None:
    """Create a small text file atomically. Raise ``FileExistsError`` rather than overwrite."""
    fs, final_path = _get_fs_and_path(spark, f"{directory}/{name}")
    _, temp_path = _get_fs_and_path(spark, f"{directory}/.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(final_path) or not fs.rename(temp_path, final_path):
        raise FileExistsError(f"{directory}/{name}")


def create_temp_dir(spark: SparkSession, directory: str) -> None:
    """Create a new directory that is deleted recursively when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if fs.exists(hadoop_path):
        raise FileExistsError(directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths this application created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
