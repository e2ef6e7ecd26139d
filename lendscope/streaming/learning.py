"""Streaming jobs that join applications and outcomes into training examples and update the model incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendscope.functions.loans import is_usable
from lendscope.models.online import OnlineModel
from lendscope.models.settings import FitSettings, convergence_settings
from lendscope.operators.joins import join_many_to_many
from lendscope.operators.loans import filter_labelled, prepare_training_rows
from lendscope.schema import (
    APPLICATION_FIELDS,
    MESSAGE_ORDER,
    REPORT_ORDER,
    TABLE_SCHEMAS,
)
from lendscope.sources.outputs import OutputFolder
from lendscope.streaming.base import StreamJob, deduplicate_within_batches
from lendscope.streaming.sink import SEED, StreamTable, append, keep_latest

_MESSAGE_SCHEMA = TABLE_SCHEMAS["application_feed"]
_MESSAGE_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in _MESSAGE_SCHEMA
)
_EVENT_SCHEMA = (
    f"{_MESSAGE_DDL}, report_id BIGINT, reported_at TIMESTAMP_NTZ, label INT"
)
_EXAMPLE_SCHEMA = f"{_EVENT_SCHEMA}, days_to_report INT"


class LabelledExamples(StreamJob):
    """Joins each message to every valid report on its loan in the next ``days`` days and appends the matches.

    Either side may arrive first and arbitrarily late, so neither can be evicted. To avoid holding full
    applications in unbounded join state, the job stores them in Parquet, and each batch reads only
    the buckets that contain its loan IDs.
    """

    def __init__(self, spark: SparkSession, folder: str, days: int = 180) -> None:
        super().__init__(spark, folder)
        self._days = days
        # Sort messages before reports so that a scan for one event type can skip the other.
        is_report = F.isnull("message_id")
        self._arrivals = StreamTable(
            spark,
            f"{folder}/arrivals",
            _EVENT_SCHEMA,
            append,
            "loan_id",
            sort_first=[is_report],
        )
        self._examples = StreamTable(
            spark, f"{folder}/examples", _EXAMPLE_SCHEMA, append
        )

    def writer(self, messages: DataFrame, reports: DataFrame) -> DataStreamWriter:
        """Build the writer for the application message and outcome report streams."""
        valid_messages = deduplicate_within_batches(
            messages.where(F.isnotnull("submitted_at")), "message_id"
        )
        valid_reports = deduplicate_within_batches(
            filter_labelled(reports).withColumnRenamed("target", "label"), "report_id"
        )
        events = valid_messages.unionByName(
            valid_reports, allowMissingColumns=True
        ).dropDuplicates(["message_id", "report_id"])
        return events.writeStream.foreachBatch(self._absorb)

    def _match(self, message_events: DataFrame, report_events: DataFrame) -> DataFrame:
        messages = message_events.where(F.isnotnull("message_id")).select(
            *_MESSAGE_SCHEMA.names
        )
        reports = report_events.where(F.isnotnull("report_id")).select(
            "loan_id", *REPORT_ORDER, "label"
        )
        delay = F.col("reported_at") - F.col("submitted_at")
        in_window = (F.col("reported_at") >= F.col("submitted_at")) & (
            delay <= F.make_dt_interval(F.lit(self._days))
        )
        matches = join_many_to_many(messages, reports, ["loan_id"]).where(in_window)
        return matches.withColumn("days_to_report", F.extract(F.lit("DAY"), delay))

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_events = self._arrivals.upsert(batch_df, batch_id)
        prior_events = self._arrivals.read(before=batch_id, near=new_events)
        # Each pair is emitted exactly once, in the batch where the second of its two events arrives.
        matches = self._match(new_events, new_events.unionByName(prior_events))
        if prior_events.inputFiles():
            matches = matches.unionByName(self._match(prior_events, new_events))
        return self._examples.upsert(matches, batch_id)

    def result(self) -> DataFrame:
        """Return the example table: the message columns plus ``report_id``, ``label`` and ``days_to_report``."""
        return self._examples.read()


class ModelUpdater(LabelledExamples):
    """Incrementally updates the model in ``<folder>/model`` as applications are labelled.

    The model is fitted once on historical loans. After that, each loan contributes only its latest example:
    an amended application or corrected label retracts the previous example, and a historical loan's first
    example retracts its historical record. Categories stay fixed after the initial fit. Every batch
    publishes a new version, which the scoring job can load like any saved model.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: DataFrame,
        settings: FitSettings = convergence_settings(),
    ) -> None:
        super().__init__(spark, folder)
        self._history, self._settings = history, settings
        self._models = OutputFolder(spark, f"{folder}/model")
        latest_per_loan = keep_latest(["loan_id"], [*REPORT_ORDER, *MESSAGE_ORDER])
        self._counted = StreamTable(
            spark, f"{folder}/counted", _EXAMPLE_SCHEMA, latest_per_loan, "loan_id"
        )

    def writer(self, messages: DataFrame, reports: DataFrame) -> DataStreamWriter:
        """Build the writer for both streams, fitting the initial model on the first run in this folder."""
        if not self._counted.has_batch(SEED):
            model = OnlineModel.train(
                prepare_training_rows(self._history), self._settings
            )
            self._publish(model, batches=0)
            seed_df = self._history.where(is_usable()).withColumnRenamed(
                "target", "label"
            )
            self._counted.upsert(
                seed_df.select("loan_id", "label", *APPLICATION_FIELDS),
                SEED,
                at_most=model.first.n,
            )
        return super().writer(messages, reports)

    def _memory_after(self, batches: int) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.folder}/memory/after={batches}")

    def _publish(self, model: OnlineModel, batches: int) -> None:
        with self._memory_after(batches).publishing() as path:
            model.write(self.spark, path)
        with self._models.publishing(number=batches) as path:
            model.current.scorecard().write(self.spark, path)

    def _model_after(self, batches: int) -> OnlineModel:
        return OnlineModel.read(self.spark, self._memory_after(batches).current().path)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        examples = super()._absorb(batch_df, batch_id)
        changes = self._counted.upsert_with_changes(
            self._counted.combine(examples), batch_id, at_most=examples.count()
        )
        training_df = prepare_training_rows(
            changes.withColumnRenamed("label", "target")
        )
        # Start from the model state before this batch so that replays are idempotent.
        self._publish(self._model_after(batch_id).updated(training_df), batch_id + 1)
        return examples

    def result(self) -> DataFrame:
        """Return each feature's current and initial coefficient, with the model's ``n_examples`` and ``drift``."""
        model = self._model_after(self._models.current().number)
        initial_scorecard = model.first.scorecard()
        coef_df = model.current.scorecard().coefficient_table(
            self.spark,
            initial_coefficient=[
                initial_scorecard.intercept,
                *initial_scorecard.coefficients,
            ],
        )
        return coef_df.withColumns(
            {
                "n_examples": F.lit(model.current.n).cast("bigint"),
                "drift": F.lit(model.drift()),
            }
        )
