"""Job discovery for lookup by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from docsync import jobs


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions that take `spark` and `source_dir` first, by name."""
    jobs_by_name = {}
    for module in pkgutil.iter_modules(jobs.__path__, prefix=f"{jobs.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            leading_params = list(inspect.signature(function).parameters)[:2]
            if leading_params == ["spark", "source_dir"] and not name.startswith("_"):
                jobs_by_name[name] = function
    return dict(sorted(jobs_by_name.items()))
