"""Sending executor-side Python to the cluster.

Modules whose functions run inside Arrow tasks register here so their code
is serialised by value with the task, and executors do not need the package
installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialise the named module's functions by value in Python tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
