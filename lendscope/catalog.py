"""Registry of the built-in reports, by module and by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from lendscope.plans import (
    deliveries,
    estimates,
    features,
    modelling,
    profiling,
    risk,
    scorers,
    scoring,
    streams,
)

Report = Callable[..., DataFrame]

REPORT_MODULES = (
    deliveries,
    profiling,
    estimates,
    risk,
    features,
    modelling,
    scoring,
    scorers,
    streams,
)


def get_module_reports(module: ModuleType) -> dict[str, Report]:
    """Return the public functions defined in a ``lendscope.plans`` module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_reports() -> dict[str, Report]:
    """Return the reports from all report modules, keyed by name."""
    return {
        name: report
        for module in REPORT_MODULES
        for name, report in get_module_reports(module).items()
    }
