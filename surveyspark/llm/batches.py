"""What Python workers hold: how many rows at once, and which model between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame

TEXTS_PER_BATCH = 512
BYTES_PER_BATCH = 16_000_000

_held: list[tuple] = []


def small_batches(docs: DataFrame) -> DataFrame:
    """`docs`, with Arrow batches of its session limited to `TEXTS_PER_BATCH` rows and `BYTES_PER_BATCH`.

    A batch holds whole texts, on both sides of the pipe to each worker; with the usual 10,000
    rows, long texts would fill an executor's memory.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))
    return docs


def worker_model(build: Callable, *source):
    """`build(*source)`, kept for this worker's next tasks in place of any model it held before."""
    if not _held or _held[0][:2] != (build, source):
        release_model()
        _held.append((build, source, build(*source)))
    return _held[0][2]


def release_model() -> None:
    """Free the model of an earlier step, in workers whose next step needs the memory itself.

    Both allocators keep freed memory for themselves unless told to return it to the system.
    """
    _held.clear()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
