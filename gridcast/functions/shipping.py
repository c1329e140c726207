"""Make the modules that run inside Python workers travel with the task.

Functions used by ``mapInPandas`` / ``applyInPandas`` are normally pickled
by reference, which requires the package to be installed on every executor.
Registering their modules for pickling by value ships the code with the
task instead, so a job also runs where the package is only on the driver.
"""

from __future__ import annotations

from types import ModuleType

_registered: set[str] = set()


def ship_with_tasks(*modules: ModuleType) -> None:
    from pyspark import cloudpickle

    for m in modules:
        if m.__name__ in _registered:
            continue
        cloudpickle.register_pickle_by_value(m)
        _registered.add(m.__name__)
