"""Ship task-side helpers with the tasks that use them.

Functions that run inside Python tasks (pandas UDFs, partition loggers) are pickled by
value, so executors need neither this package installed nor a matching import path.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the named module's functions by value when they are sent to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
