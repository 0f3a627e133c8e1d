"""Every plan with a reference SQL query returns exactly the same result as that query."""

import importlib
import pkgutil

import pytest

from tallymill import plans
from tests.support.sql_check import assert_matches_sql


def _discover_sql_test_cases():
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if not module_info.name.endswith("_sql") or module_info.name.endswith(
            "cells_sql"
        ):
            continue
        sql_module = importlib.import_module(module_info.name)
        plan_module = importlib.import_module(module_info.name.removesuffix("_sql"))
        for name, plan_fn in vars(plan_module).items():
            is_defined_in_module = (
                getattr(plan_fn, "__module__", None) == plan_module.__name__
            )
            if is_defined_in_module and hasattr(sql_module, name.upper()):
                yield pytest.param(plan_fn, getattr(sql_module, name.upper()), id=name)


@pytest.mark.parametrize(("run", "sql"), list(_discover_sql_test_cases()))
def test_plan_matches_reference_sql(spark, awkward_dir, run, sql):
    assert_matches_sql(run(spark, awkward_dir), sql, awkward_dir)
