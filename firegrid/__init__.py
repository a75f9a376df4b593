"""firegrid: satellite fire detections joined with daily weather on a regular grid, on Spark."""

import sys

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle firegrid functions by value, so executors need not have the package installed.

    The few functions that run inside tasks (grouped union-find, fetching,
    landing) then travel with the task instead of being imported on workers.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
