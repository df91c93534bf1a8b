"""Job registry that exposes every built-in job as an attribute of this module.

A job is a public function in one of the packages below that requires only ``spark`` and
``data_dir`` and returns a DataFrame. Jobs that write output also accept ``out_dir``, which defaults
to a new directory under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterator
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = (
    "plans",
    "warehouse",
    "quality",
    "marts",
    "risk",
    "accounts",
    "models",
    "streaming",
)


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation == "DataFrame"
    )


def _discover_jobs(package: str) -> Iterator[tuple[str, Job]]:
    for module in iter_modules(import_module(package).__path__, f"{package}."):
        for name, value in vars(import_module(module.name)).items():
            if (
                inspect.isfunction(value)
                and not name.startswith("_")
                and _is_job(value)
            ):
                yield name, value


JOBS = dict(
    job for package in _PACKAGES for job in _discover_jobs(f"{__package__}.{package}")
)
__all__ = list(JOBS)


def __getattr__(name: str) -> Job:
    if name not in JOBS:
        raise AttributeError(f"there is no job {name}")
    return JOBS[name]
