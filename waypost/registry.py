"""Job discovery and lookup by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from waypost import jobs, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs in `waypost.jobs` and `waypost.streaming`, keyed by name.

    A job is a public function whose first two parameters are ``spark`` and ``data_dir``.
    """
    jobs_by_name = {}
    for package in (jobs, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, func in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(func).parameters)[:2]
                is_public_definition = (
                    func.__module__ == module_info.name and not name.startswith("_")
                )
                if is_public_definition and leading_params == ["spark", "data_dir"]:
                    jobs_by_name[name] = func
    return dict(sorted(jobs_by_name.items()))
