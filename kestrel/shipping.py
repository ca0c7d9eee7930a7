"""Shipping worker-side Python code with its closures.

The few functions that run in Python workers (image descriptors, socket
delivery) live in modules registered here, so Spark pickles
them by value and executors need only NumPy and pandas, not this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
