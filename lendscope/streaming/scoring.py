"""Streaming scoring of loan applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendscope.models.terms import StoredModels
from lendscope.operators.loans import engineer
from lendscope.schema import MESSAGE_ORDER
from lendscope.streaming.base import StreamJob, deduplicate_stream
from lendscope.streaming.sink import StreamTable

_SCORE_SCHEMA = (
    "model_name STRING, loan_id BIGINT, submitted_at TIMESTAMP_NTZ, message_id BIGINT, n_versions BIGINT, "
    "probability DOUBLE, prediction INT"
)


def _latest_with_count(scores: DataFrame) -> DataFrame:
    latest_score = F.max(F.struct(*MESSAGE_ORDER, "probability", "prediction")).alias(
        "current"
    )
    latest_df = scores.groupBy("model_name", "loan_id").agg(
        latest_score, F.sum("n_versions").alias("n_versions")
    )
    return latest_df.select("model_name", "loan_id", "n_versions", "current.*")


class LiveScores(StreamJob):
    """Maintains each stored model's score for the latest message per loan, regardless of arrival order."""

    def __init__(
        self, spark: SparkSession, folder: str, model_terms: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self._models = StoredModels(model_terms)
        self._scores = StreamTable(
            spark, f"{folder}/scores", _SCORE_SCHEMA, _latest_with_count
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the writer for the application message stream."""
        features = engineer(messages).select(
            "loan_id", *MESSAGE_ORDER, *self._models.inputs()
        )
        return deduplicate_stream(features, "message_id").writeStream.foreachBatch(
            self._absorb
        )

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        scores = self._models.score(batch_df, ["loan_id", *MESSAGE_ORDER]).withColumn(
            "n_versions", F.lit(1)
        )
        self._scores.upsert(_latest_with_count(scores), batch_id)

    def result(self) -> DataFrame:
        """Return the score table: one row per model and loan, with the loan's version count."""
        return self._scores.read().select(
            "model_name",
            "loan_id",
            "message_id",
            "n_versions",
            "probability",
            "prediction",
        )
