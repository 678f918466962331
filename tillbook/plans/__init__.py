"""Job entry points. Each job reads a source folder, composes operators and returns a DataFrame.

Every job is a function of `(spark, source)` plus options, exposed as a `python -m tillbook` command. Jobs that write
output take a `target` folder, which defaults to a scratch folder that is deleted when the application exits.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_MODULES = (
    "reports",
    "customers",
    "products",
    "checks",
    "ledger",
    "changes",
    "warehouse",
    "streams",
    "predictions",
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name: the public functions of the modules in `JOB_MODULES`, in definition order."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in JOB_MODULES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
