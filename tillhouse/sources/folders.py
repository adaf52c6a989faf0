"""Hadoop file system utilities and management of scratch tables in the shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Makes Spark delete a query's shuffle files when the query finishes instead of waiting for garbage collection.
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_in_scope: ContextVar[list[str]] = ContextVar("scratch_in_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`, which every executor reaches and which outlives each of them."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tillhouse-{purpose}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame, partition_by: Sequence[str] = (), max_records_per_file: int = 0
) -> DataFrame:
    """Write `df` to a scratch table in the checkpoint directory and read it back.

    This truncates lineage in a way that survives executor loss, and lets Spark plan with the table's actual
    size. The scratch table is deleted when the application ends or, if it was created inside a
    `scratch_scope`, when that scope exits.
    """
    spark = df.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    df.write.option("maxRecordsPerFile", max_records_per_file).partitionBy(
        *partition_by
    ).parquet(scratch_dir)
    _scratch_in_scope.get([]).append(scratch_dir)
    fs, path = _get_fs_and_path(spark, scratch_dir)
    fs.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df` and clean up its intermediate scratch tables and shuffle files."""
    outer_scratch_dirs = _scratch_in_scope.get([])
    previous_cleanup_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, True)
    try:
        with scratch_scope(spark):
            result = materialize(build_df())
            outer_scratch_dirs.append(_scratch_in_scope.get().pop())
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_cleanup_setting)
    return result


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables `materialize` created in this scope, so streams don't accumulate them."""
    scratch_dirs: list[str] = []
    token = _scratch_in_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_in_scope.reset(token)
        for scratch_dir in scratch_dirs:
            remove(spark, scratch_dir)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    # Check the parent first: HDFS raises an error for a path nested under a file.
    return fs.isDirectory(path.getParent()) and fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.isDirectory(path)


def is_same(spark: SparkSession, left: str, right: str) -> bool:
    fs_paths = [_get_fs_and_path(spark, location) for location in (left, right)]
    return len({fs.makeQualified(path).toString() for fs, path in fs_paths}) == 1


def touch(spark: SparkSession, location: str) -> None:
    fs, path = _get_fs_and_path(spark, location)
    fs.createNewFile(path)


def remove(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Use only on directories created by the current run."""
    fs, path = _get_fs_and_path(spark, directory)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted names of the files and directories that match a glob pattern."""
    fs, path = _get_fs_and_path(spark, pattern)
    return sorted(status.getPath().getName() for status in fs.globStatus(path) or ())


def list_completed_subfolders(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain a `_SUCCESS` marker."""
    fs, path = _get_fs_and_path(spark, f"{directory}/*/_SUCCESS")
    return sorted(
        marker.getPath().getParent().getName() for marker in fs.globStatus(path) or ()
    )


def set_folder_permissions(
    spark: SparkSession, directory: str, mode: str, group: str | None = None
) -> None:
    """Create `directory` if it doesn't exist, then set its octal permissions and, optionally, its group."""
    fs, path = _get_fs_and_path(spark, directory)
    permission = spark._jvm.org.apache.hadoop.fs.permission.FsPermission(mode)
    fs.mkdirs(path)
    fs.setPermission(path, permission)
    if group:
        fs.setOwner(path, None, group)


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
