"""Shipping worker-side Python code with the tasks that run it.

Pandas UDFs and ``mapInPandas`` functions are pickled into each task.  A
module registered here is pickled by value, so executors run it without the
package being installed on them.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


ship_by_value(__name__)  # modules shipped whole hold this function too
