"""The catalogue of runnable jobs.

A job is a function of ``(spark, data_dir)`` that returns a DataFrame. Its settings are keyword
arguments with defaults, and a job that stores anything takes a ``workspace`` to store it in.
"""

import functools
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from crankwatch.sources.inputs import LiveInputs

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("crankwatch.plans", "crankwatch.streaming", "crankwatch.learning")
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Offer a function on the command line, and have it read what its workspace maintains."""
    signature = inspect.signature(function)

    @functools.wraps(function)
    def on_live_inputs(*positional: object, **named: object) -> DataFrame:
        arguments = signature.bind(*positional, **named).arguments
        if workspace := arguments.get("workspace"):
            arguments["data_dir"] = LiveInputs(str(arguments["data_dir"]), workspace)
        return function(**arguments)

    _JOBS[function.__name__] = on_live_inputs
    return on_live_inputs


def all_jobs() -> dict[str, Job]:
    """Every job of the library, by name."""
    for name in _JOB_PACKAGES:
        for module in pkgutil.iter_modules(importlib.import_module(name).__path__):
            importlib.import_module(f"{name}.{module.name}")
    return dict(sorted(_JOBS.items()))
