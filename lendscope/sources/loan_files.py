"""Read and write folders of headerless loan CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.delimited import CSV_OPTIONS, sanitize_for_csv
from lendscope.schema import FIELD_TYPES
from lendscope.sources.outputs import OutputFolder, resolve_current_path
from lendscope.sources.tables import create_file_stream_reader

_BYTE_ORDER_MARK = "\ufeff"
_LINES_PER_PART = 1_000_000


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the files in ``folder`` as ``file_path`` and ``raw_line`` rows, including blank lines."""
    lines = spark.read.text(
        resolve_current_path(spark, folder), recursiveFileLookup=True
    )
    return lines.select("_metadata.file_path", F.col("value").alias("raw_line"))


def write_loan_files(loans: DataFrame, folder: str) -> str:
    """Publish the loan fields as headerless CSV, one line per row, and return the output path."""
    fields = [
        sanitize_for_csv(F.col(name), data_type).alias(name)
        for name, data_type in FIELD_TYPES.items()
    ]
    with OutputFolder(loans.sparkSession, folder).publishing() as path:
        loans.select(*fields).write.options(**CSV_OPTIONS).csv(path)
    return path


def _escape_leading_bom() -> Column:
    # The reader strips a BOM at the start of a file. Double it so the line stays invalid at any position.
    line = F.col("raw_line")
    return F.when(
        line.startswith(_BYTE_ORDER_MARK), F.concat(F.lit(_BYTE_ORDER_MARK), line)
    ).otherwise(line)


def restore_lines(lines: DataFrame, folder: str) -> str:
    """Write the ``loan_lines`` rows to ``folder`` as evenly sized text files and return the folder path."""
    lines.select(_escape_leading_bom().alias("raw_line")).write.mode("append").text(
        folder
    )
    return folder


def restore_deliveries(lines: DataFrame, folder: str) -> str:
    """Restore lines like ``restore_lines``, but write each ``file_name`` to separate partitions.

    Large source files are split into several partitions for parallelism. File names can have arbitrary
    characters and length, so each partition folder ``lines/part=<id>`` uses a short id, which the
    ``names`` lookup table maps back to the file name.
    """
    part_id = F.md5(
        F.concat_ws(" ", F.floor(F.col("line_no") / _LINES_PER_PART), "file_name")
    )
    keyed_lines = lines.withColumn("part", part_id)
    keyed_lines.select("part", "file_name").distinct().write.parquet(f"{folder}/names")
    repartitioned = keyed_lines.repartitionByRange("part", "line_id").select(
        "part", _escape_leading_bom().alias("raw_line")
    )
    repartitioned.write.partitionBy("part").text(f"{folder}/lines")
    return folder


def watch_restored_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Stream a folder written by ``restore_deliveries``, with the same columns as ``watch_lines``."""
    lines = (
        create_file_stream_reader(spark)
        .schema("value STRING, part STRING")
        .text(f"{folder}/lines")
    )
    file_names = spark.read.schema("part STRING, file_name STRING").parquet(
        f"{folder}/names"
    )
    return lines.join(file_names, "part").select(
        "file_name", F.col("value").alias("raw_line")
    )


def watch_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files arriving in ``folder`` as ``file_name`` and ``raw_line`` rows."""
    name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    return (
        create_file_stream_reader(spark)
        .text(folder)
        .select(name.alias("file_name"), F.col("value").alias("raw_line"))
    )
