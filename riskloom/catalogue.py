"""Job discovery: map job names to their functions."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from riskloom.plans import (
    countries,
    evaluation,
    explanation,
    exploration,
    lifecycle,
    loading,
    preparation,
    profiles,
    resampling,
    screening,
    training,
)
from riskloom.streaming import feed, monitors

_MODULES = (
    loading,
    countries,
    preparation,
    profiles,
    exploration,
    resampling,
    training,
    evaluation,
    explanation,
    lifecycle,
    screening,
    monitors,
    feed,
)


def discover_jobs(
    modules: Sequence[ModuleType] = _MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Collect the modules' public functions whose first parameters are ``spark`` and ``inputs``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "inputs"]
    }
