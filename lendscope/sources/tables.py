"""Read the lender's Parquet tables with their declared schemas."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lendscope.schema import TABLE_SCHEMAS
from lendscope.sources.filesystem import Location
from lendscope.sources.outputs import resolve_current_path

# Limit the input size of each micro-batch when a stream is processing a backlog.
_MAX_BYTES_PER_TRIGGER = 64 << 30


def _path(tables: str, name: str) -> str:
    return f"{tables.rstrip('/')}/{name}.parquet"


def repartition_for_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Increase the parallelism of the table at ``path`` for expensive per-row processing.

    Repartition across all cores only if the table is a single file with too few row groups to use
    half of them. Other tables are returned without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    source_path = Location(df.sparkSession, path)
    if not source_path.is_folder() and 2 * source_path.row_groups() < parallelism:
        return df.repartition(parallelism, df.columns[0])
    return df


def read_table(
    spark: SparkSession, tables: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<tables>/<name>.parquet``: a file, a folder of files or a published output folder."""
    path = resolve_current_path(spark, _path(tables, name))
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    return repartition_for_parallelism(df, path) if spread else df


def read_tables(spark: SparkSession, tables: str, *names: str) -> list[DataFrame]:
    """Read each table in ``names`` with ``read_table``."""
    return [read_table(spark, tables, name) for name in names]


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a file stream reader that does not skip old files."""
    # By default, Spark skips files modified more than a week before the newest file it has seen.
    return spark.readStream.options(
        maxFileAge="36500d", maxBytesPerTrigger=_MAX_BYTES_PER_TRIGGER
    )


def read_table_stream(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read ``<tables>/<name>.parquet`` as a stream of existing and newly added files."""
    path = _path(tables, name)
    if not Location(spark, path).is_folder():
        # The file source requires a folder or a glob pattern, so pass a single file as a glob.
        path = _path(tables, f"{{{name}}}")
    return create_file_stream_reader(spark).schema(TABLE_SCHEMAS[name]).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with known size statistics from a few Python rows, such as names or coefficients."""
    struct, rows = StructType.fromDDL(schema), list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(struct.names)
    }
    return spark.createDataFrame(pa.table(columns), struct)
