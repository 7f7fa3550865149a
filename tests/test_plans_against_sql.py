"""Tests that analyses match their reference SQL and avoid physical operators that scale poorly."""

import importlib
import os
import pkgutil

import pytest

import pixlex.plans
from tests.support import assert_same_rows, get_data_folder, recorded_events, run_sql


def discover_plans_with_sql():
    """Yield a test case for each plan function whose uppercased name is a constant in the sibling `_sql` module."""
    for module_info in pkgutil.walk_packages(pixlex.plans.__path__, "pixlex.plans."):
        if module_info.name.endswith("_sql"):
            statements = vars(importlib.import_module(module_info.name))
            module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, analysis in vars(module).items():
                if (
                    name.upper() in statements
                    and getattr(analysis, "__module__", None) == module.__name__
                ):
                    yield pytest.param(analysis, statements[name.upper()], id=name)


@pytest.fixture(scope="module")
def dirtiest_dir(data_dir):
    """Return the data directory with injected nulls and duplicates, falling back to `data_dir`."""
    return get_data_folder("odd") if os.path.isdir(get_data_folder("odd")) else data_dir


@pytest.mark.parametrize(("analysis", "sql"), list(discover_plans_with_sql()))
def test_analysis_matches_reference_sql(spark, dirtiest_dir, analysis, sql):
    with recorded_events(spark, "SQLExecutionStart") as executions:
        result = analysis(spark, dirtiest_dir).toArrow()
    expected = run_sql(sql, dirtiest_dir)
    assert expected.num_rows > 0
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
    physical_plans = "".join(
        execution["physicalPlanDescription"] for execution in executions
    )
    assert "Scan" in physical_plans
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in physical_plans
