"""A fitted logistic model stored as plain data. Scoring uses one column expression, with no Python UDFs."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.loans import is_scorable
from lendscope.functions.scores import score_columns
from lendscope.models.slots import INTERCEPT, get_feature_slots
from lendscope.models.terms import Term, compute_margin
from lendscope.operators.encoding import Vocabulary
from lendscope.operators.loans import engineer
from lendscope.schema import INDEXED_FIELDS
from lendscope.sources.filesystem import Location
from lendscope.sources.tables import create_local_dataframe

SCORECARD_FILE = "scorecard.json"


@dataclass(frozen=True)
class Scorecard:
    """The vocabulary, one coefficient per slot on the original feature scale, and the intercept."""

    vocabulary: Vocabulary
    coefficients: Sequence[float]
    intercept: float

    def terms(self) -> list[Term]:
        """Convert the model to terms, omitting slots with a zero coefficient.

        An indexed field's weights are relative to the unseen-category index, whose contribution is
        added to the intercept, so unseen categories need no term.
        """
        intercept, terms = self.intercept, []
        for (feature, category), weight in zip(
            get_feature_slots(self.vocabulary), self.coefficients, strict=True
        ):
            if weight and feature in INDEXED_FIELDS:
                categories = self.vocabulary[feature]
                intercept += weight * len(categories)
                terms += [
                    Term(feature, value, weight * (index - len(categories)))
                    for index, value in enumerate(categories)
                ]
            elif weight:
                terms.append(Term(feature, category, weight))
        return [Term(*INTERCEPT, intercept), *terms]

    def margin(self) -> Column:
        """Return the log-odds of default for an engineered, scorable loan."""
        return compute_margin(self.terms())

    def score_usable(self, rows: DataFrame) -> DataFrame:
        """Add ``probability`` and ``prediction`` to engineered, scorable loans."""
        return rows.withColumns(score_columns(self.margin()))

    def score(self, loans: DataFrame) -> DataFrame:
        """Engineer features and score the loans. Unscorable loans get null scores."""
        margin = F.when(is_scorable(), self.margin())
        return (
            engineer(loans)
            .withColumn("_margin", margin)
            .withColumns(score_columns("_margin"))
            .drop("_margin")
        )

    def coefficient_table(
        self, spark: SparkSession, **extra_columns: Sequence[float]
    ) -> DataFrame:
        """Return the named coefficients, with the intercept as slot -1. ``extra_columns`` must be in the same order."""
        slots = [INTERCEPT, *get_feature_slots(self.vocabulary)]
        columns = {"coefficient": [self.intercept, *self.coefficients], **extra_columns}
        rows = zip(
            range(-1, len(slots) - 1), *zip(*slots), *columns.values(), strict=True
        )
        double_fields = ", ".join(f"{name} DOUBLE" for name in columns)
        return create_local_dataframe(
            spark, rows, f"slot INT, feature STRING, category STRING, {double_fields}"
        )

    def write(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory at ``path``."""
        Location(spark, f"{path}/{SCORECARD_FILE}").create_text(
            json.dumps(asdict(self), indent=1)
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Scorecard":
        """Load a model saved by ``write``."""
        return cls(
            **json.loads(Location(spark, f"{path}/{SCORECARD_FILE}").read_text())
        )
