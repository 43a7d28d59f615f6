"""Serialization of Python functions that run on executors."""

import sys
from collections.abc import Callable

from pyspark import cloudpickle


def runs_in_tasks(function: Callable) -> Callable:
    """Register the function's module for pickling by value, so executors do not need this package installed.

    The function may depend on its own module and installed libraries, but not on other modules in
    this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
