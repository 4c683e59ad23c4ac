"""Prepare Python workers for the thousands of short numeric tasks needed to train an ensemble."""

from __future__ import annotations

import gc
import pickle
import sys
from collections.abc import Callable
from functools import cache

import numpy as np
from pyspark import SparkContext, cloudpickle

WORKING_BYTES = 30 << 20


def prepare_worker() -> None:
    """Reduce the per-task garbage collection and memory allocation overhead in this process.

    PySpark runs garbage collection after each task, scanning every object of every imported library unless they are
    frozen. The C allocator also only retains memory for reuse up to the size of the largest array it has freed.
    """
    _prepare(len(sys.modules))


@cache
def _prepare(n_modules: int) -> None:
    """Freeze live objects and warm up the allocator. Cached on ``n_modules``, so it reruns after new imports."""
    gc.collect()
    gc.freeze()
    np.empty(WORKING_BYTES, np.uint8)


def broadcast_function(sc: SparkContext, func: Callable) -> Callable:
    """Wrap ``func`` in a broadcast variable. Otherwise each task includes one copy of it per use in the lineage."""
    pickled_func = sc.broadcast(cloudpickle.dumps(func))
    return lambda *args: pickle.loads(pickled_func.value)(*args)
