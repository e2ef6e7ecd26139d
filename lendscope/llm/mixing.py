"""Mix sources to target weights by upsampling and downsampling documents, using only DataFrame operations."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.sql_text import constant
from lendscope.llm.rows import deterministic_uniform, look_up, unpack_row
from lendscope.llm.words import WORD_PATTERN
from lendscope.operators.running import running_totals
from lendscope.sources.scratch import checkpoint

# Adds a ``weight`` column to a DataFrame that has one row per ``source``, with its ``source_size``.
Weights = Callable[[DataFrame], DataFrame]


def word_count(text: str = "text") -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def weights_by_name(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weights:
    """Return a transform that assigns weights by source name, defaulting to ``others``."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(float(others))))

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Return a transform that assigns ``weights`` round-robin to sources in code-point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = running_totals(
            sources.withColumn("n", F.lit(1)), [], [F.asc_nulls_last("source")], ["n"]
        )
        weight_index = (F.col("n_before") % len(weights)).cast("int")
        return ranked.select(
            *sources.columns,
            F.get(constant(map(float, weights)), weight_index).alias("weight")
        )

    return add_weights


def _words_per_weight(sources: DataFrame, budget: float, cap: Column) -> float:
    """Compute words per unit of weight, redistributing excess budget until no additional source exceeds its cap."""
    scale = 0.0
    while True:
        is_capped = F.col("weight") * scale > cap
        remaining_budget = budget * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        new_scale = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()[0]
        if new_scale is None or new_scale <= scale:
            return scale
        scale = new_scale


def source_targets(
    documents: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_repeats: float = 3.0,
) -> DataFrame:
    """Compute the ``source_size``, ``weight``, ``target`` word count and sampling ``rate`` of each ``source``.

    A total of ``budget`` times the corpus word count is allocated by weight. Each source is capped at
    ``max_repeats`` times its size, and the excess is redistributed by weight to the others, up to their caps.
    Null is treated as its own source. Sources with no words or no positive weight get a target and rate of 0.
    """
    sizes = documents.groupBy(F.col("source").cast("string")).agg(
        F.sum(word_count()).alias("source_size")
    )
    sources = checkpoint(
        weights(checkpoint(sizes)).withColumn(
            "weight", F.greatest("weight", F.lit(0.0))
        )
    )
    cap = F.col("source_size") * float(max_repeats)
    target = F.least(F.col("weight") * _words_per_weight(sources, budget, cap), cap)
    return sources.withColumns(
        {
            "target": target,
            "rate": F.coalesce(F.try_divide(target, "source_size"), F.lit(0.0)),
        }
    )


def mix(
    documents: DataFrame, targets: DataFrame, seed: int = 0, keep_untaken: bool = False
) -> DataFrame:
    """Emit floor(rate) copies of each document, plus one with probability equal to the rate's fractional part.

    ``targets`` is the output of ``source_targets``. Adds ``source_size``, ``target``, ``copies`` (the number
    of copies) and ``copy`` (a 1-based index), replacing any existing columns with those names. With
    ``keep_untaken``, each unsampled document is kept as a single row with a null ``copy``.

    Sampling uses a hash of ``doc_id``, ``text`` and ``seed``, so it is deterministic across reruns and task
    retries. Duplicate rows count separately and get the same random value. Null and empty texts are also
    sampled at their source's rate. Empty input produces empty output.
    """
    with_rates = look_up(documents, targets, {"source": F.col("source").cast("string")})
    base = F.floor("rate")
    copies = base + (
        deterministic_uniform("row.doc_id", "row.text", seed=seed)
        < F.col("rate") - base
    ).cast("long")
    with_copies = with_rates.withColumn("copies", copies.cast("int"))
    copy_ids = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    exploded = with_copies.withColumn(
        "copy", F.explode_outer(copy_ids) if keep_untaken else F.explode(copy_ids)
    )
    return unpack_row(
        exploded,
        {name: F.col(name) for name in ("source_size", "target", "copies", "copy")},
    )
