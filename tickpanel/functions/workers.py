"""Make Python code that runs inside Spark tasks available to the Python workers.

Functions passed to ``applyInPandas``, ``mapInPandas`` and streaming state
functions are pickled on the driver. By default a module-level function is
pickled as a reference that the worker re-imports, which fails when the
package is not installed on the executors. Modules registered here are
pickled by value instead, so their code travels with the task.
"""

from __future__ import annotations

from types import ModuleType

from pyspark import cloudpickle


def ship_to_workers(module: ModuleType) -> None:
    """Pickle ``module``'s functions and classes by value when they are sent to workers."""
    try:
        cloudpickle.register_pickle_by_value(module)
    except ValueError:
        pass
