"""Every report with a SQL equivalent matches the DuckDB result on both typical and edge-case tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from lendscope.catalog import REPORT_MODULES, get_module_reports
from lendscope.models.settings import MissingLabel
from lendscope.plans.deliveries import explore_train_evaluate, train_default_model
from tests.comparing import assert_matches_sql

REPORT_SQL_CASES = [
    pytest.param(report, sql, id=name)
    for module in REPORT_MODULES
    if find_spec(f"{module.__name__}_sql")
    for name, report in get_module_reports(module).items()
    if (sql := getattr(import_module(f"{module.__name__}_sql"), name.upper(), None))
]


@pytest.mark.filterwarnings("ignore::lendscope.models.settings.ConstantModelWarning")
@pytest.mark.parametrize("data", ["small", "awkward"])
@pytest.mark.parametrize(("report", "sql"), REPORT_SQL_CASES)
def test_report_matches_sql_on_populated_tables(spark, request, report, sql, data):
    tables_dir = request.getfixturevalue(data)
    assert_matches_sql(report(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("data", ["lone", "hollow", "empty"])
@pytest.mark.parametrize(("report", "sql"), REPORT_SQL_CASES)
def test_report_handles_degenerate_tables(spark, request, report, sql, data):
    tables_dir = request.getfixturevalue(data)
    if report in (train_default_model, explore_train_evaluate):
        with pytest.raises(MissingLabel):
            report(spark, tables_dir)
    else:
        assert_matches_sql(report(spark, tables_dir), tables_dir, sql)
