"""Make helper modules of Python UDFs available on executors without installing the package."""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Serialize the module's functions by value when Spark pickles a UDF that uses them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
