"""Discovery and lookup of built-in jobs by name."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from dataclasses import is_dataclass, replace
from importlib import import_module

from pyspark.sql import DataFrame

from cohortwise import plans
from cohortwise.errors import InvalidParameterError
from cohortwise.plans import inputs

Job = Callable[..., DataFrame]


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return has_job_params and signature.return_annotation == DataFrame.__name__


def jobs() -> dict[str, Job]:
    """Discover public plan functions that take ``spark, data_dir`` and return a DataFrame."""
    module_infos = pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    modules = [
        import_module(info.name)
        for info in module_infos
        if info.name != inputs.__name__
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def publishes_outputs(job: Job) -> bool:
    """Return whether the job writes outputs in addition to returning a DataFrame."""
    return "output_dir" in inspect.signature(job).parameters


def settings(job: Job) -> list[str]:
    """Return the names of the parameters that affect what the job computes."""
    return [
        name
        for name in list(inspect.signature(job).parameters)[2:]
        if name != "output_dir"
    ]


def coerce_setting(job: Job, name: str, value: object) -> object:
    """Apply ``value`` as field overrides if the default is a dataclass; otherwise return it."""
    default = inspect.signature(job).parameters[name].default
    try:
        return replace(default, **value) if is_dataclass(default) else value
    except TypeError as error:
        raise InvalidParameterError(
            f"{name} takes some of {list(vars(default))}."
        ) from error
