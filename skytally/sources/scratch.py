"""Intermediate results stored in the cluster's shared checkpoint folder.

Results do not depend on executor memory or local disk, so they survive executor loss.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from skytally.session import is_local_mode
from skytally.sources.filesystem import ScratchFolder

log = logging.getLogger(__name__)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="skytally-"))
    return sc.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, target: str | None, job_name: str
) -> str:
    """Return a job's output folder: ``target``, or a unique path under the checkpoint folder."""
    if target is None:
        target = f"{get_checkpoint_folder(spark)}/{job_name}-{uuid.uuid4().hex}"
        log.info("%s has no target and writes to %s", job_name, target)
    return str(target).rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage. Cheapest for small results and in loops."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that is deleted when the application exits.

    Unlike a checkpoint, the table is compressed, supports column pruning and has size statistics,
    which Spark uses to decide whether to broadcast it.
    """
    spark = rows.sparkSession
    folder = ScratchFolder(spark, get_checkpoint_folder(spark))
    folder.remove_when_application_ends()
    return _write_and_read(spark, rows, folder)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like :func:`materialize`, but clean up when the ``with`` block exits.

    This stops temporary files from accumulating in long-running jobs. The staged DataFrame is bound
    to ``spark``. For a streaming micro-batch, that restores adaptive query execution, which Spark
    disables in the stream's own session.
    """
    folder = ScratchFolder(spark, get_checkpoint_folder(spark))
    try:
        yield _write_and_read(spark, rows, folder)
    finally:
        folder.remove()


def _write_and_read(
    spark: SparkSession, rows: DataFrame, folder: ScratchFolder
) -> DataFrame:
    rows.write.mode("append").parquet(str(folder))
    return spark.read.schema(rows.schema).parquet(str(folder))
