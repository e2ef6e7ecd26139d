"""Ordered validation rules and the ``(reason, bad_field)`` struct that reports the first failure."""

from collections.abc import Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendscope.functions.sql_text import literal


class ValidationRule(NamedTuple):
    """A rule that rejects rows where ``holds`` is false or null, with a ``reason`` and an optional ``bad_field``."""

    holds: Column
    reason: str
    bad_field: str | Column | None = None

    def defect(self) -> Column:
        """Build the ``(reason, bad_field)`` error struct for this rule."""
        if isinstance(self.bad_field, Column):
            return F.struct(
                F.lit(self.reason).alias("reason"), self.bad_field.alias("bad_field")
            )
        bad_field = (
            "string(NULL)" if self.bad_field is None else literal(self.bad_field)
        )
        return F.expr(
            f"struct({literal(self.reason)} AS reason, {bad_field} AS bad_field)"
        )


def is_false_or_null(condition: Column) -> Column:
    """Check whether the condition is false or null, which matches exactly the rows a filter on it would drop."""
    return ~condition.eqNullSafe(True)


def all_rules_pass(rules: Sequence[ValidationRule]) -> Column:
    """Check whether all rules pass. Unlike ``first_validation_error``, filtering on this allows predicate pushdown."""
    return reduce(and_, (rule.holds for rule in rules))


def first_validation_error(rules: Sequence[ValidationRule]) -> Column:
    """Return the error struct of the first failing rule, or null if all rules pass."""
    first_rule, *remaining_rules = rules
    error = F.when(is_false_or_null(first_rule.holds), first_rule.defect())
    for rule in remaining_rules:
        error = error.when(is_false_or_null(rule.holds), rule.defect())
    return error
