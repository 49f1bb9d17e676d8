"""Python worker setup for operators that run vectorized code in their tasks."""

import io
import uuid
import weakref
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

import tallyframe
from tallyframe.storage.folders import Folder
from tallyframe.storage.scratch import get_scratch_root

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Hashing a batch of text takes roughly 30 times its size in working memory.
BATCH_BYTES = 2 * 2**20

_prepared_sessions = weakref.WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers once, and limit the Arrow batch size unless already set.

    If the library was imported from an archive, it is assumed to have been shipped via `--py-files`.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    sc = spark.sparkContext
    package_dir = Path(tallyframe.__file__).parent
    if sc in _prepared_sessions or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.write(module_path, module_path.relative_to(package_dir.parent))
    # Executors added later also fetch the archive, so it must outlive any scratch scope.
    name = f"code-{uuid.uuid4().hex}"
    folder = Folder(
        spark, Folder(spark, get_scratch_root(spark)).create_temporary(name)
    )
    folder.create_bytes(f"{name}.zip", zip_buffer.getvalue())
    sc.addPyFile(folder.child(f"{name}.zip"))
    _prepared_sessions.add(sc)
