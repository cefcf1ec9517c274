"""Ship this package's worker-side functions with the job.

A few operators run Python on executors (``mapInPandas``,
``applyInPandasWithState``). Their functions are normally pickled by
reference, which needs the package installed on every executor. Registering
the defining modules for by-value pickling sends the code with the task
instead, so the job also runs where the package is only on the driver.
"""

from __future__ import annotations

import sys


def ship_with_tasks(*module_names: str) -> None:
    """Pickle the functions of these modules by value when tasks are sent."""
    from pyspark import cloudpickle

    for name in module_names:
        module = sys.modules.get(name)
        if module is not None:
            cloudpickle.register_pickle_by_value(module)
