"""Discovery of the jobs and reports that run on a directory of Parquet tables."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayside import plans


def discover_table_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public `(spark, data_dir)` functions, keyed by feed and name, e.g. `retail.get_top_products`."""
    jobs = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        feed = module_info.name.split(".")[2]
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if (
                required == ["spark", "data_dir"]
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                jobs[f"{feed}.{name}"] = function
    return dict(sorted(jobs.items()))
