"""Distributes this library to the Python workers of a session that was started without it."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from adledger.sources.scratch import create_scratch_dir

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()

# The JVM and the Python worker each hold several copies of an Arrow batch (64 MB by default).
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6_000_000


def ship_library(spark: SparkSession) -> None:
    """Zip this library into a shared scratch directory and add it to the executors' import path.

    Skipped if the library was loaded from an archive, as `--py-files` has already distributed it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
    scratch_dir = create_scratch_dir(spark, _PACKAGE_DIR.name)
    zip_path = scratch_dir / f"{scratch_dir.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    sc.addPyFile(str(zip_path))
    _shipped_contexts.add(sc)


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the workers and cap the Arrow batch size unless it is already set."""
    ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
