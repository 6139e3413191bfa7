"""Objects that the tasks of one Python worker process share."""

import sys
import types
from collections.abc import Callable, Hashable
from typing import Any


def shared(key: Hashable, make: Callable[[], Any]) -> Any:
    """``make()``, called once in each worker process for each key.

    The package's functions reach a worker anew with every task, so their own
    globals don't last; this store does, as long as Spark reuses the worker.
    """
    store = sys.modules.setdefault("sapor_worker_store", types.ModuleType("sapor_worker_store")).__dict__
    if key not in store:
        store[key] = make()
    return store[key]
