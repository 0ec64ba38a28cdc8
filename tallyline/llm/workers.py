"""Memory of Python workers, which Spark keeps from one task to the next."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def returns_memory(task: Task) -> Task:
    """``task``, giving what it has freed back to the system when it ends.

    Allocators keep freed memory for the same process, so without this every
    worker stays as large as its largest task.
    """
    @wraps(task)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from task(batches)
        finally:
            gc.collect()
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
            if trim:
                trim(0)
    return run
