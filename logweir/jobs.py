"""Job registry that exposes each job by name, such as ``jobs.client_sessions``.

A job is a public function in ``plans`` or ``streaming`` that takes ``spark`` and ``data_dir`` as
its first parameters and returns a DataFrame. Jobs are discovered automatically, so this module,
the CLI and the tests need no explicit registration.

Jobs that write tables also take a ``work_dir``. Rerunning with the same directory resumes from its
saved state. If it is omitted, they use a new directory under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable, Iterator
from importlib import import_module
from pkgutil import walk_packages
from types import ModuleType

from pyspark.sql import DataFrame

from logweir import plans, streaming

Job = Callable[..., DataFrame]


def _discover_jobs(package: ModuleType) -> Iterator[Job]:
    for module in walk_packages(package.__path__, f"{package.__name__}."):
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        ):
            is_public = function.__module__ == module.name and not name.startswith("_")
            if is_public and [*inspect.signature(function).parameters][:2] == [
                "spark",
                "data_dir",
            ]:
                yield function


def _build_job_registry(*packages: ModuleType) -> dict[str, Job]:
    registry = {}
    for job in (job for package in packages for job in _discover_jobs(package)):
        if registry.setdefault(job.__name__, job) is not job:
            raise ImportError(f"two jobs are named {job.__name__}")
    return registry


_JOBS = _build_job_registry(plans, streaming)

__all__ = sorted(_JOBS)


def __getattr__(name: str) -> Job:
    if name not in _JOBS:
        raise AttributeError(f"there is no job named {name}")
    return _JOBS[name]


def __dir__() -> list[str]:
    return __all__
