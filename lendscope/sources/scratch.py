"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lendscope.session import adjusted
from lendscope.sources.filesystem import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _create_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    folder = f"{parent}/lendscope-{purpose}-{uuid.uuid4().hex}"
    Location(spark, folder).create_temporary_folder()
    return folder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it on the Spark context if needed.

    It must be configured except in local mode, which falls back to a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach."
            )
        folder = _create_folder(spark, f"file:{tempfile.gettempdir()}", "shared")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty subfolder of the checkpoint folder. It is deleted when the application exits."""
    return _create_folder(spark, get_checkpoint_folder(spark), purpose)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that downstream actions and retries see identical data."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame, **write_options: str | int) -> DataFrame:
    """Materialize ``rows`` as Parquet, which is smaller and faster to rescan than ``checkpoint`` for large inputs."""
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'table')}/rows"
    rows.write.options(**write_options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def in_bounded_tasks(rows: DataFrame, rows_per_task: int) -> Iterator[DataFrame]:
    """Yield a Parquet checkpoint limited to ``rows_per_task`` rows per task within the block, without a shuffle."""
    spark = rows.sparkSession
    checkpointed_df = checkpoint_to_parquet(rows, maxRecordsPerFile=rows_per_task)
    # Set the file open cost to the maximum partition size so that Spark never packs two files into one task.
    with adjusted(
        spark,
        {
            "spark.sql.files.openCostInBytes": spark.conf.get(
                "spark.sql.files.maxPartitionBytes"
            )
        },
    ):
        yield checkpointed_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
