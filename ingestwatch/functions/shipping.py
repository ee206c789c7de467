"""Shipping Python helpers to executors.

Python functions used inside Spark tasks (pandas UDFs, ``mapInPandas``
senders) are pickled by value, so executors run them without having this
package installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value when sent to tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
