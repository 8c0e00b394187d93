"""Helpers for running array kernels in Spark tasks and broadcasting their models."""

import gzip
import io
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.arrays import iter_chunk_slices

CHUNK_BYTES = 2 << 20


class _CallOnUnpickle:
    """Wrapper that unpickles to the result of ``function(argument)``."""

    def __init__(self, function: Callable, argument: object):
        self._call = function, (argument,)

    def __reduce__(self) -> tuple:
        return self._call


def broadcast_model(model: object) -> Broadcast:
    """Broadcast a model of bounded size. Executors can load it without this package installed.

    The model is compressed during serialization to avoid a second full copy in memory or on disk.
    """
    buffer = io.BytesIO()
    with gzip.open(buffer, "wb", compresslevel=1) as stream:
        cloudpickle.dump(model, stream)
    payload = _CallOnUnpickle(
        pickle.load,
        _CallOnUnpickle(gzip.open, _CallOnUnpickle(io.BytesIO, buffer.getvalue())),
    )
    return SparkSession.active().sparkContext.broadcast(payload)


def collect_lookup_table(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect a bounded DataFrame of two numeric columns as key and value arrays sorted by key."""
    keys, values = (np.array(column) for column in df.toArrow().columns)
    pa.default_memory_pool().release_unused()
    order = np.argsort(keys)
    return keys[order], values[order]


def sanitize_text(text_col: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, as kernels expect."""
    return F.make_valid_utf8(F.coalesce(text_col, F.lit("")))


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` as an Arrow UDF to chunks of whole texts, about ``chunk_bytes`` per call."""

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts, chunk_bytes):
                yield kernel(texts[chunk_slice])
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer doesn't rerun it for each use of its result.
    return F.arrow_udf(run_kernel, return_type).asNondeterministic()(
        sanitize_text(text_col)
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` in a string or binary ``column``."""
    for batch in batches:
        for chunk_slice in iter_chunk_slices(batch[column], chunk_bytes):
            yield batch[chunk_slice]
        pa.default_memory_pool().release_unused()
