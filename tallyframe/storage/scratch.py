"""Persist intermediate results to shared storage so that they survive executor loss."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import default_settings
from tallyframe.storage.folders import Folder

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The shared folder that the session names in `spark.checkpoint.dir`.

    Only a session that runs on a single machine may leave it unset; it gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="tallyframe-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared scratch folder that is deleted when its scope or the application exits."""
    root = Folder(spark, get_scratch_root(spark))
    name = f"{label}-{uuid.uuid4().hex}"
    return root.create_temporary(name, _scope.get())


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created within the context."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to truncate its lineage, preserving partitions and row order."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))
    return df.checkpoint()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to scratch Parquet and reload it, so readers of a wide table can prune columns.

    The upstream shuffle files are never read again, so Spark is set to delete them immediately.
    """
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, label))


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `build`, then delete the scratch folders that `build` created."""
    folder = create_scratch_folder(spark, label)
    with scratch_scope():
        return _write_and_reload(build(), folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache `df` for repeated reads within the context and unpersist it on exit."""
    df.cache()
    try:
        yield df
    finally:
        df.unpersist()


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
