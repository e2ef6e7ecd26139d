"""Versioned output folders with atomic publishing.

Each run writes to a new subfolder and commits it by creating an empty marker file. Readers use the
markers, so they see the previous version until the new one is complete and ignore output from
interrupted runs. Nothing is ever deleted, so a mistyped path cannot cause data loss::

    scores/_published/v000001-5f0c2a9e
    scores/_published/v000002-c41d07b3
    scores/v000001-5f0c2a9e/part-*.parquet
    scores/v000002-c41d07b3/part-*.parquet    <- current
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.sources.filesystem import Location

_VERSION_NAME = re.compile(r"v(?P<number>\d+)-[0-9a-f]{8}")

STATUS = "status"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"


class OutputVersion(NamedTuple):
    """The version number and path of one run's output."""

    number: int
    path: str


class OutputFolder:
    """A folder of numbered output versions, where the latest published version is current."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._markers = Location(spark, f"{self.folder}/_published")

    def exists(self) -> bool:
        """Return whether any run has started writing to this folder."""
        return self._markers.is_folder()

    def versions(self) -> list[OutputVersion]:
        """Return the published versions, oldest first."""
        return sorted(
            OutputVersion(int(match["number"]), f"{self.folder}/{match[0]}")
            for match in map(_VERSION_NAME.fullmatch, self._markers.names())
            if match
        )

    def current(self) -> OutputVersion:
        """Return the latest published version."""
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(f"Nothing has been published in {self.folder}.")
        return versions[-1]

    @contextmanager
    def publishing(self, number: int | None = None) -> Iterator[str]:
        """Yield a new version path to write to, and publish it if the block succeeds.

        Callers that track their own versions can pass ``number`` to avoid listing the existing ones.
        """
        self._markers.create_folder()
        if number is None:
            number = max((version.number for version in self.versions()), default=0) + 1
        version_name = f"v{number:06d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.folder}/{version_name}"
        Location(self.spark, f"{self.folder}/_published/{version_name}").create_text("")


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the current version's path if ``path`` is an output folder, otherwise ``path`` itself."""
    output = OutputFolder(spark, path)
    return output.current().path if output.exists() else path


def publish_table(df: DataFrame, folder: str) -> DataFrame:
    """Publish ``df`` as a new Parquet version in ``folder`` and read it back."""
    spark = df.sparkSession
    with OutputFolder(spark, folder).publishing() as path:
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current version of an output folder."""
    return spark.read.parquet(OutputFolder(spark, folder).current().path)


class ValidationResult(NamedTuple):
    """Rows that passed validation, and quarantined rows with their rejection reasons."""

    accepted: DataFrame
    quarantined: DataFrame


def with_status(
    validated_df: DataFrame, quarantine_columns: Sequence[str]
) -> DataFrame:
    """Mark rows with a ``reason`` as quarantined. Mark the rest as accepted and null their ``quarantine_columns``."""
    is_rejected = F.isnotnull("reason")
    quarantine_exprs = {
        name: F.when(is_rejected, F.col(name)) for name in quarantine_columns
    }
    return validated_df.withColumns(
        {
            **quarantine_exprs,
            STATUS: F.when(is_rejected, QUARANTINED).otherwise(ACCEPTED),
        }
    )


def split_by_status(
    df: DataFrame, accepted_columns: Sequence[str], quarantine_columns: Sequence[str]
) -> ValidationResult:
    """Split a status-partitioned table into accepted and quarantined rows, selecting the given columns for each."""
    return ValidationResult(
        df.where(F.col(STATUS) == ACCEPTED).select(*accepted_columns),
        df.where(F.col(STATUS) == QUARANTINED).select(*quarantine_columns),
    )


def publish_with_quarantine(
    validated_df: DataFrame, folder: str, quarantine_columns: Sequence[str]
) -> ValidationResult:
    """Publish accepted and quarantined rows in a single write, partitioned by status.

    The input is computed once, and both outputs always come from the same run. Quarantined rows
    are returned with ``quarantine_columns``, and accepted rows with the remaining columns.
    """
    spark = validated_df.sparkSession
    status_df = with_status(validated_df, quarantine_columns)
    with OutputFolder(spark, folder).publishing() as path:
        status_df.write.partitionBy(STATUS).parquet(path)
    accepted_columns = [
        name for name in validated_df.columns if name not in quarantine_columns
    ]
    return split_by_status(
        spark.read.schema(status_df.schema).parquet(path),
        accepted_columns,
        quarantine_columns,
    )
