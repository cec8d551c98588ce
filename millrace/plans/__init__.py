"""Plans that run the jobs against a directory of stored tables.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. Plans that stream or
write use scratch storage and return the stored output. Where a plan's result can be expressed in
SQL, a DuckDB reference query follows the plan, and the tests verify the plan against it.
"""

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

PLAN_MODULES = (
    "feed",
    "figures",
    "messages",
    "nested",
    "orders",
    "people",
    "person_files",
    "residents",
    "staff",
    "trains",
    "users",
    "words",
)


def get_plans() -> dict[str, Callable]:
    """Return all plans by name: the public functions of the modules in ``PLAN_MODULES``."""
    modules = (
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in PLAN_MODULES
    )
    return {
        name: plan
        for module in modules
        for name, plan in get_public_functions(module).items()
    }


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
