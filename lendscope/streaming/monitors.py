"""Streaming metrics for monitoring outcomes, applications and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendscope.functions.loans import age, is_employment_anomaly
from lendscope.functions.numeric import finite_or_null, percent
from lendscope.operators.columns import (
    to_double_array,
    complete_column_summary,
    unpivot_columns,
)
from lendscope.operators.loans import (
    get_latest_outcomes,
    filter_labelled,
    filter_valid_scores,
    with_labels,
)
from lendscope.operators.metrics import (
    CONFUSION_MATRIX_CELLS,
    accuracy,
    confusion_count_aggs,
)
from lendscope.operators.profile import grand_total, summary_stat_aggs
from lendscope.schema import AGE_EDGES, NUMERIC_FIELDS, REPORT_ORDER, TABLE_SCHEMAS
from lendscope.streaming.base import StreamJob, deduplicate_stream
from lendscope.streaming.sink import SEED, StreamTable, add_counts, append, keep_latest


class ClassDistribution(StreamJob):
    """Tracks each loan's class from its latest valid report, and the number of loans per class."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = TABLE_SCHEMAS["loan_outcomes"].toDDL()
        latest_per_loan = keep_latest(["loan_id"], REPORT_ORDER)
        self._loans = StreamTable(
            spark, f"{folder}/loans", schema, latest_per_loan, "loan_id"
        )
        self._counts = StreamTable(
            spark, f"{folder}/counts", "target INT, n BIGINT", add_counts(["target"])
        )

    def writer(self, reports: DataFrame) -> DataStreamWriter:
        """Build the writer for the outcome report stream."""
        return reports.writeStream.foreachBatch(self._absorb)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self._loans.upsert_with_changes(
            get_latest_outcomes(batch_df), batch_id
        )
        self._counts.upsert(
            changes.groupBy("target").agg(F.sum("sign").alias("n")), batch_id
        )

    def result(self) -> DataFrame:
        """Return the loan count ``n`` and ``percentage`` for each non-empty class."""
        counts = self._counts.read().where(F.col("n") > 0)
        return counts.withColumn("percentage", percent("n", grand_total(counts, "n")))


class FieldProfile(StreamJob):
    """Tracks missing-value counts and summary statistics for the numeric fields across all messages."""

    FIELDS = tuple(name for name in NUMERIC_FIELDS if name != "target")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        stats_ddl = (
            "n BIGINT, mean DOUBLE, stddev DOUBLE, min_value DOUBLE, max_value DOUBLE"
        )
        schema = f"position INT, n_missing BIGINT, {stats_ddl}"
        # Counts increase monotonically, so the row with the highest counts is the latest.
        self._profile = StreamTable(
            spark,
            f"{folder}/profile",
            schema,
            keep_latest(["position"], ["n", "n_missing"]),
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the writer for the application message stream."""
        deduplicated_df = deduplicate_stream(
            messages.select("message_id", *self.FIELDS), "message_id"
        )
        profile = (
            unpivot_columns(deduplicated_df, to_double_array(self.FIELDS))
            .withColumn("value", finite_or_null("value"))
            .groupBy("position")
            .agg(
                F.count_if(F.isnull("value")).alias("n_missing"),
                *summary_stat_aggs("value"),
            )
        )
        return profile.writeStream.outputMode("update").foreachBatch(
            self._profile.upsert
        )

    def result(self) -> DataFrame:
        """Return the profile, with one row per numeric field."""
        return complete_column_summary(
            self._profile.read(), self.FIELDS, ["n_missing", "n"]
        )


class DailyIntake(StreamJob):
    """Counts messages, employment anomalies, invalid ages and late arrivals per branch and day."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "branch_id BIGINT, intake_date DATE, n BIGINT, n_anomalous BIGINT, n_bad_age BIGINT, n_late BIGINT"
        self._days = StreamTable(
            spark, f"{folder}/days", schema, add_counts(["branch_id", "intake_date"])
        )

    def writer(self, messages: DataFrame) -> DataStreamWriter:
        """Build the writer for the application message stream."""
        delay = F.col("received_at") - F.col("submitted_at")
        indicators = messages.select(
            "message_id",
            "branch_id",
            F.coalesce("submitted_at", "received_at").cast("date").alias("intake_date"),
            F.lit(1).alias("n"),
            F.when(is_employment_anomaly(), 1).otherwise(0).alias("n_anomalous"),
            F.when((age() > 0) & (age() <= AGE_EDGES[-1]), 0)
            .otherwise(1)
            .alias("n_bad_age"),
            F.when(delay > F.make_dt_interval(hours=F.lit(24)), 1)
            .otherwise(0)
            .alias("n_late"),
        )
        return (
            deduplicate_stream(indicators, "message_id")
            .drop("message_id")
            .writeStream.foreachBatch(self._absorb)
        )

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.upsert(self._days.combine(batch_df), batch_id)

    def result(self) -> DataFrame:
        """Return one row per branch and submission date, falling back to the received date when it is null."""
        return self._days.read()


class RollingAccuracy(StreamJob):
    """Tracks each scorer's confusion matrix over sliding windows of ``days`` days, starting every midnight."""

    def __init__(
        self, spark: SparkSession, folder: str, loans: DataFrame, days: int = 7
    ) -> None:
        super().__init__(spark, folder)
        self._loans, self._days = loans, days
        schema = "scorer STRING, window_start DATE, " + ", ".join(
            f"{cell} BIGINT" for cell in CONFUSION_MATRIX_CELLS
        )
        self._labels = StreamTable(
            spark, f"{folder}/labels", "loan_id BIGINT, target INT", append, "loan_id"
        )
        self._windows = StreamTable(
            spark, f"{folder}/windows", schema, add_counts(["scorer", "window_start"])
        )

    def writer(self, scores: DataFrame) -> DataStreamWriter:
        """Build the writer for the score log stream, seeding the label lookup table on the first run in this folder."""
        if not self._labels.has_batch(SEED):
            self._labels.upsert(
                filter_labelled(self._loans).select("loan_id", "target"), SEED
            )
        return filter_valid_scores(scores).writeStream.foreachBatch(self._absorb)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by day so that daily counts, not individual scores, are exploded into windows.
        day = F.col("scored_at").cast("date").alias("day")
        daily_counts = (
            with_labels(batch_df, self._labels.read(near=batch_df))
            .groupBy("scorer", day)
            .agg(*confusion_count_aggs())
        )
        window_start = F.explode(
            F.sequence(F.date_sub("day", self._days - 1), "day")
        ).alias("window_start")
        self._windows.upsert(
            self._windows.combine(
                daily_counts.select("scorer", window_start, *CONFUSION_MATRIX_CELLS)
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return one row per scorer and non-empty window, with its ``accuracy``."""
        return self._windows.read().select("*", accuracy())
