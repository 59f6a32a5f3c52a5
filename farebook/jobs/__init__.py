"""Ready-made jobs. Each takes a session and a data folder, and returns a DataFrame.

Every public function of the subpackages is a job, and is offered here under its own name. Jobs that
store tables put them in a new scratch warehouse, unless they are given a ``warehouse_dir``. A
``.sql`` file beside a job states its result independently; see ``statements``.
"""

from collections.abc import Callable, Iterator
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import walk_packages


def _find_jobs() -> Iterator[tuple[str, Callable]]:
    for module in walk_packages(__path__, f"{__name__}."):
        if module.name.rpartition(".")[0] != __name__:
            for name, function in getmembers(import_module(module.name), isfunction):
                if function.__module__ == module.name and not name.startswith("_"):
                    yield name, function


_JOBS = dict(_find_jobs())
globals().update(_JOBS)
__all__ = sorted(_JOBS)
