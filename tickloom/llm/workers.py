"""Helpers for sending text batches and models to Python workers."""

import ctypes
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.llm.arrays import SLICE_BYTES, slices
from tickloom.session import use_small_batches

Batches = Iterator[pa.RecordBatch]


@contextmanager
def lean_memory() -> Iterator[None]:
    """Make Arrow share the system allocator with NumPy in a worker, and release free memory to the OS afterwards.

    Workers are reused across tasks and would otherwise retain the peak memory of both allocators until they exit.
    """
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def map_text_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with small batches and reduced memory use, for rows that contain full documents."""

    def wrapper(batches: Batches) -> Batches:
        with lean_memory():
            yield from func(batches)

    use_small_batches(df.sparkSession)
    return df.mapInArrow(wrapper, schema)


def text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create a UDF that applies ``func`` to slices of a string or binary column, regardless of Spark's batch size."""

    def apply_to_slices(batch: pa.Array) -> pa.Array:
        with lean_memory():
            return pa.concat_arrays(
                [func(chunk) for chunk in slices(batch, slice_bytes)]
            )

    use_small_batches(SparkSession.active())
    return F.arrow_udf(apply_to_slices, result_type)


class _CloudpickleWrapper:
    """Serialize an object with cloudpickle to include its class definitions. Unpickles as the wrapped object."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size. Workers cache it across tasks and do not need its code installed."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))
