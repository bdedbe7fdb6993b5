"""Scratch directories for intermediate results, under the cluster's shared checkpoint directory.

Intermediate results are written as Parquet rather than cached, so they survive executor loss and
Spark has accurate size statistics when choosing between a broadcast join and a shuffle.
"""

import atexit
import logging
import shutil
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from adledger.sources.files import Location, TempLocation

log = logging.getLogger(__name__)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="adledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(f"file://{temp_dir}")
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> TempLocation:
    """A new folder under `spark.checkpoint.dir`, for results that are read after the job.

    It is removed when this process ends, since no other knows of it.
    """
    folder = Location(spark, _get_checkpoint_dir(spark)).fresh(prefix)
    atexit.register(_remove_at_exit, folder)
    return folder


def _remove_at_exit(folder: TempLocation) -> None:
    try:
        folder.remove()
    except Exception as error:
        log.debug("%s is left behind: %s", folder, error)


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[Location]:
    """Like `create_scratch_dir`, but remove the directory when the context exits."""
    folder = Location(spark, _get_checkpoint_dir(spark)).fresh(prefix)
    try:
        yield folder
    finally:
        folder.remove()


def materialize(
    rows: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `rows` to a new directory as Parquet and return a DataFrame that reads them back."""
    rows.write.parquet(str(folder), partitionBy=list(partition_by))
    return folder.spark.read.schema(rows.schema).parquet(str(folder))


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics to `rows`, to be collected by the job that writes them.

    Do not shuffle the result: tasks recomputed after an executor loss would be counted twice.
    """
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_cols), observation


def stash_measured(
    rows: DataFrame, folder: Location, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also collect aggregate metrics in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows, folder), observation.get
