"""Append-only ingestion jobs: typed loans from incoming files, and features from application messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendscope.functions.loans import derived_features, is_employment_anomaly
from lendscope.operators.parsing import LINE_ERROR_COLUMNS, parse_lines
from lendscope.schema import LOAN_FIELDS, LOAN_SCHEMA, RATIOS
from lendscope.sources.outputs import (
    ACCEPTED,
    QUARANTINED,
    STATUS,
    ValidationResult,
    split_by_status,
    with_status,
)
from lendscope.streaming.base import StreamJob, deduplicate_stream


class FileLoader(StreamJob):
    """Appends valid lines from incoming files to a typed table and quarantines invalid lines.

    Both outputs are partitions of one file sink, so each batch commits to them atomically.
    """

    def writer(self, lines: DataFrame) -> DataStreamWriter:
        """Build the writer for the ``file_name`` and ``raw_line`` stream from ``sources.loan_files.watch_lines``."""
        parsed_df = with_status(parse_lines(lines), LINE_ERROR_COLUMNS)
        return (
            parsed_df.writeStream.format("parquet")
            .partitionBy(STATUS)
            .option("path", f"{self.folder}/lines")
        )

    def _written(self) -> DataFrame:
        string_ddl = ", ".join(
            f"{name} STRING" for name in ("file_name", *LINE_ERROR_COLUMNS, STATUS)
        )
        return self.spark.read.schema(f"{LOAN_SCHEMA.toDDL()}, {string_ddl}").parquet(
            f"{self.folder}/lines"
        )

    def outputs(self) -> ValidationResult:
        """Return the typed loans and quarantined lines written so far, each with its ``file_name``."""
        return split_by_status(
            self._written(),
            ["file_name", *LOAN_FIELDS],
            ["file_name", *LINE_ERROR_COLUMNS],
        )

    def result(self) -> DataFrame:
        """Return per-file counts of valid and invalid lines, and of defaults and employment anomalies in valid ones."""
        return (
            self._written()
            .groupBy("file_name")
            .agg(
                F.count_if(F.col(STATUS) == ACCEPTED).alias("n_good"),
                F.count_if(F.col(STATUS) == QUARANTINED).alias("n_bad"),
                F.count_if(F.col("target") == 1).alias("defaults"),
                F.count_if(is_employment_anomaly()).alias("n_anomalous"),
            )
        )


class FeatureWriter(StreamJob):
    """Appends derived features for each deduplicated message, using the same expressions as training."""

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the writer for the application message stream."""
        feature_cols = (expr.alias(name) for name, expr in derived_features().items())
        features = deduplicate_stream(
            messages.select("message_id", "loan_id", *feature_cols), "message_id"
        )
        return features.writeStream.format("parquet").option(
            "path", f"{self.folder}/features"
        )

    def result(self) -> DataFrame:
        """Return the feature table, with one row per message."""
        schema = (
            "message_id BIGINT, loan_id BIGINT, age DOUBLE, age_bucket INT, days_employed_anom BOOLEAN, "
            "days_employed INT, " + ", ".join(f"{name} DOUBLE" for name in RATIOS)
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/features")
