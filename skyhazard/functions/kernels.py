"""Serialisation support for the NumPy kernels that run on executors."""

import sys

from pyspark import cloudpickle


def register_pickle_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so executors can run its kernels without the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
