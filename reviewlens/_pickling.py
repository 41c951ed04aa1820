"""Shipping of UDF helper code to executors.

Functions that run inside Python UDFs are pickled with the UDF. Registering
their modules for pickling by value sends the code itself, so executors do not
need this package on their path.
"""

from __future__ import annotations

import sys
from types import ModuleType

from pyspark import cloudpickle


def ship_by_value(*modules: ModuleType | str) -> None:
    """Pickle functions of ``modules`` by value when a UDF refers to them."""
    for module in modules:
        mod = sys.modules[module] if isinstance(module, str) else module
        cloudpickle.register_pickle_by_value(mod)
