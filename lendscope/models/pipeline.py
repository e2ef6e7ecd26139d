"""Models as standard Spark ML pipelines, which any Spark application can load and apply to engineered loans."""

import math
import warnings
from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import (
    Bucketizer,
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.defects import is_false_or_null
from lendscope.functions.loans import is_scorable
from lendscope.functions.scores import predict
from lendscope.models.scorecard import Scorecard
from lendscope.models.settings import (
    ConstantModelWarning,
    FitSettings,
    require_both_labels,
)
from lendscope.models.slots import get_feature_slots
from lendscope.operators.encoding import Vocabulary, sort_by_frequency, count_categories
from lendscope.operators.loans import engineer
from lendscope.schema import (
    AGE_EDGES,
    CATEGORY_FIELDS,
    INDEXED_FIELDS,
    MODEL_FEATURES,
    ONE_HOT_FIELDS,
)
from lendscope.sources.scratch import cached, in_bounded_tasks
from lendscope.sources.tables import create_local_dataframe

# Spark ML stores a task's rows as one block, about 20x their Parquet size, and rereads it on every pass.
MAX_VALUES_PER_TASK = 16_000_000


def _get_vocabulary(indexer: StringIndexerModel) -> Vocabulary:
    return dict(
        zip(indexer.getInputCols(), map(list, indexer.labelsArray), strict=True)
    )


def _build_indexer(spark: SparkSession, vocabulary: Vocabulary) -> StringIndexerModel:
    # ``from_arrays_of_labels`` would pad the lists to equal length, which shifts the index of unseen categories.
    gateway = spark.sparkContext._gateway
    labels = gateway.new_array(gateway.jvm.String, len(vocabulary), 0)
    for i, categories in enumerate(vocabulary.values()):
        labels[i] = field_labels = gateway.new_array(
            gateway.jvm.String, len(categories)
        )
        field_labels[:] = categories
    indexer = StringIndexerModel(
        gateway.jvm.org.apache.spark.ml.feature.StringIndexerModel(labels)
    )
    index_cols = [f"{field}_index" for field in vocabulary]
    return (
        indexer.setInputCols(list(vocabulary))
        .setOutputCols(index_cols)
        .setHandleInvalid("keep")
    )


def _build_one_hot_encoder(
    spark: SparkSession, last_index: dict[str, int]
) -> Transformer:
    input_cols = [f"{field}_no" for field in last_index]
    encoder = OneHotEncoder(
        inputCols=input_cols,
        outputCols=[f"{field}_vec" for field in last_index],
        dropLast=True,
    )
    # The encoder only learns each field's maximum index, so fit it on one row to avoid scanning the loans.
    return encoder.fit(
        create_local_dataframe(
            spark,
            [tuple(last_index.values())],
            ", ".join(f"{name} INT" for name in input_cols),
        )
    )


def feature_stages(spark: SparkSession, vocabulary: Vocabulary) -> list[Transformer]:
    """Build the stages that produce the ``features`` vector for engineered, scorable loans."""
    last_index = {
        field: len(vocabulary[field]) - 1
        for field in ONE_HOT_FIELDS
        if len(vocabulary[field]) > 1
    }

    # Pass indices as continuous features so that trees can split them at any cardinality. In a one-hot
    # field, an unseen category maps to the last index, whose slot the encoder then drops.
    index_exprs = [
        *(f"double({field}_index) AS {field}_no" for field in INDEXED_FIELDS),
        *(
            f"least({field}_index, {last}) AS {field}_no"
            for field, last in last_index.items()
        ),
    ]
    encoded_cols = {
        "age_bucket": "age_index",
        **{field: f"{field}_no" for field in INDEXED_FIELDS},
        **{field: f"{field}_vec" for field in last_index},
    }
    input_cols = [
        encoded_cols.get(name, name)
        for name in MODEL_FEATURES
        if name in encoded_cols or name not in ONE_HOT_FIELDS
    ]
    return [
        Bucketizer(splits=list(AGE_EDGES), inputCol="age", outputCol="age_index"),
        _build_indexer(spark, vocabulary),
        SQLTransformer(statement=f"SELECT *, {', '.join(index_exprs)} FROM __THIS__"),
        *([_build_one_hot_encoder(spark, last_index)] if last_index else []),
        VectorAssembler(inputCols=input_cols, outputCol="features"),
    ]


@dataclass(frozen=True)
class FittedPipeline:
    """Feature stages and a classifier as one ``PipelineModel``."""

    model: PipelineModel

    def score_usable(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to engineered, scorable loans."""
        default_probability = vector_to_array(F.col("probability"))[1].alias(
            "probability"
        )
        scored = self.model.transform(rows).select(*rows.columns, default_probability)
        return scored.withColumn("prediction", predict("probability"))

    def score(self, loans: DataFrame) -> DataFrame:
        """Engineer features and score the loans. Unscorable loans get null scores."""
        scored = self.score_usable(engineer(loans.where(is_scorable())))
        return scored.unionByName(
            engineer(loans.where(is_false_or_null(is_scorable()))),
            allowMissingColumns=True,
        )

    def scorecard(self) -> Scorecard:
        """Extract a logistic pipeline's vocabulary, coefficients and intercept as a ``Scorecard``."""
        indexer = next(
            stage
            for stage in self.model.stages
            if isinstance(stage, StringIndexerModel)
        )
        regression = self.model.stages[-1]
        return Scorecard(
            _get_vocabulary(indexer),
            regression.coefficients.toArray().tolist(),
            regression.intercept,
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory at ``path``."""
        self.model.write().session(spark).save(path)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "FittedPipeline":
        """Load a model saved by ``write``."""
        return cls(PipelineModel.read().session(spark).load(path))


def fit_pipeline(
    rows: DataFrame, classifier: Estimator, dense: bool = False
) -> FittedPipeline:
    """Build the vocabulary from engineered, scorable loans and fit ``classifier`` on their features.

    Set ``dense`` if the classifier stores a value for every one-hot slot, not just the non-zero ones.
    """
    inputs = rows.select("label", *MODEL_FEATURES)
    counts = count_categories(
        inputs.withColumn("task", F.spark_partition_id()),
        ["task", "label", *CATEGORY_FIELDS],
    )
    require_both_labels(counts["label"]["0"], counts["label"]["1"])
    vocabulary = {field: sort_by_frequency(counts[field]) for field in CATEGORY_FIELDS}
    stages = feature_stages(rows.sparkSession, vocabulary)

    rows_per_task = math.ceil(
        MAX_VALUES_PER_TASK
        / len(get_feature_slots(vocabulary) if dense else MODEL_FEATURES)
    )
    if max(counts["task"].values()) <= rows_per_task:
        with cached(inputs):
            return FittedPipeline(Pipeline(stages=[*stages, classifier]).fit(inputs))
    vectors = PipelineModel(stages).transform(inputs).select("label", "features")
    with in_bounded_tasks(vectors, rows_per_task) as training:
        return FittedPipeline(PipelineModel([*stages, classifier.fit(training)]))


def fit_logistic_pipeline(
    rows: DataFrame, settings: FitSettings = FitSettings()
) -> FittedPipeline:
    """Fit an elastic-net logistic regression, and warn if the penalty shrinks all coefficients to zero."""
    regression = LogisticRegression(
        regParam=settings.penalty,
        elasticNetParam=settings.l1_share,
        maxIter=settings.max_iterations,
        family="binomial",
    )
    fitted = fit_pipeline(rows, regression)
    if not any(fitted.scorecard().coefficients):
        warnings.warn(
            f"All coefficients are zero at penalty {settings.penalty}: every loan gets the overall "
            "default rate. A smaller penalty, such as 0.01, lets features in.",
            ConstantModelWarning,
            stacklevel=2,
        )
    return fitted


def fit_boosted_trees(
    rows: DataFrame, trees: int = 16, depth: int = 2
) -> FittedPipeline:
    """Fit gradient-boosted trees, in ``trees`` times ``depth`` passes over the binned rows.

    Default risk is mostly a sum of many small effects, which boosted shallow trees capture better than
    a forest of deep ones. The learning rate is high because a rare positive class gives small gradients.
    """
    classifier = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.7, minInstancesPerNode=40, seed=0
    )
    return fit_pipeline(rows, classifier, dense=True)
