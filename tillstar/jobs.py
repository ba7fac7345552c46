"""Job discovery.

A job is a public function whose first two parameters are ``spark`` and its source directory, ``raw_dir`` or
``landing_dir``. It returns a DataFrame, and all its other parameters have defaults.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "ingest",
    "warehouse",
    "history",
    "quality",
    "marts",
    "streaming",
    "graphs",
    "sketches",
    "ml",
)


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in package order."""
    registry = {}
    for package in (
        importlib.import_module(f"{__package__}.{name}") for name in PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            registry |= {
                name: member
                for name, member in members.items()
                if _is_job(member, module_info.name)
            }
    return registry


def _is_job(member: object, module_name: str) -> bool:
    if (
        not inspect.isfunction(member)
        or member.__module__ != module_name
        or member.__name__.startswith("_")
    ):
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required in (["spark", "raw_dir"], ["spark", "landing_dir"])
