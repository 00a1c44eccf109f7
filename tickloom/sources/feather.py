"""Read and write Feather (Arrow IPC) files, for which Spark has no built-in data source.

Files are opened inside tasks, so they must be on storage shared by all executors.
"""

import faulthandler
import math
import os
import pickle
import resource
import signal
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import feather
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tickloom.filesystem import (
    FILE_DOES_NOT_EXIST,
    StoragePath,
    arrow_location,
    require_path_exists,
)

DEFAULT_SPLIT_BYTES = 128 << 20

_VERSION_1_MAGIC = b"FEA1"

# A forked child can deadlock on an inherited lock. After this timeout it is killed and the task is retried.
_SUBPROCESS_TIMEOUT_SECONDS = 600

# Arrow types that Spark does not support, mapped to the closest types that hold all their values.
_WIDER_TYPES = {
    "uint8": pa.int16(),
    "uint16": pa.int32(),
    "uint32": pa.int64(),
    "uint64": pa.decimal128(20, 0),
    "halffloat": pa.float32(),
    "date64[ms]": pa.date32(),
}


def open_feather(
    source: pa.NativeFile, piece: int = 0, pieces: int = 1
) -> pa.RecordBatchReader:
    """Stream one of ``pieces`` equal splits of a file's record batches. A V1 file is read entirely by split 0."""
    if source.read_at(len(_VERSION_1_MAGIC), 0) == _VERSION_1_MAGIC:
        return (
            _read_version_1(source.read_at(source.size(), 0))
            if piece == 0
            else pa.table({})
        ).to_reader()
    reader = pa.ipc.open_file(source, options=pa.ipc.IpcReadOptions(use_threads=False))
    start, end = (
        reader.num_record_batches * boundary // pieces
        for boundary in (piece, piece + 1)
    )
    return pa.RecordBatchReader.from_batches(
        reader.schema, map(reader.get_batch, range(start, end))
    )


def _read_version_1(content: bytes) -> pa.Table:
    """Decode a V1 file in a subprocess, since Arrow does not validate V1 metadata and crashes if it is corrupt."""
    read_fd, write_fd = os.pipe()
    if (child_pid := os.fork()) == 0:
        try:
            faulthandler.disable()
            signal.alarm(_SUBPROCESS_TIMEOUT_SECONDS)
            resource.setrlimit(resource.RLIMIT_CORE, (0, 0))
            with open(write_fd, "wb") as pipe:
                pickle.dump(_read_validated_table(content), pipe)
        finally:
            os._exit(0)
    os.close(write_fd)
    with open(read_fd, "rb") as pipe:
        payload = pipe.read()
    exit_code = os.waitstatus_to_exitcode(os.waitpid(child_pid, 0)[1])
    if -exit_code in (signal.SIGKILL, signal.SIGALRM):
        raise RuntimeError(
            "the process that decoded a Feather file ran out of memory or time"
        )
    if exit_code:
        raise pa.ArrowInvalid("the Feather file is damaged")
    if isinstance(result := pickle.loads(payload), Exception):
        raise result
    return result


def _read_validated_table(content: bytes) -> pa.Table | Exception:
    try:
        table = feather.read_table(pa.BufferReader(content), use_threads=False)
        table.validate(full=True)
        return pa.table(table.columns, table.column_names)
    except Exception as error:
        return error


def read_feather(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    piece_bytes: int = DEFAULT_SPLIT_BYTES,
) -> DataFrame:
    """Read a Feather file, directory or glob using the first file's schema, optionally selecting only ``columns``.

    Large files are read in parallel, in splits of about ``piece_bytes`` aligned to record batch boundaries.
    """
    require_path_exists(spark, path)
    files = (
        spark.read.format("binaryFile")
        .load(path, recursiveFileLookup=True)
        .select("path", "length")
    )
    files = files.withColumn("pieces", F.ceil(F.col("length") / piece_bytes))
    totals = files.agg(
        F.min("path").alias("path"),
        F.sum("pieces").alias("pieces"),
        F.sum("length").alias("length"),
    )
    summary = (
        totals.dropna()
        .withColumn("schema", F.arrow_udf(_read_embedded_schemas, "binary")("path"))
        .first()
    )
    if summary is None:
        raise FileNotFoundError(f"{FILE_DOES_NOT_EXIST}: no Feather data at {path}")

    file_schema = pa.ipc.read_schema(pa.py_buffer(summary.schema))
    fields = [file_schema.field(name) for name in columns or file_schema.names]
    schema = from_arrow_schema(
        pa.schema(
            [(field.name, _to_spark_compatible_type(field.type)) for field in fields]
        ),
        True,
    )
    arrow_schema = to_arrow_schema(schema)

    def read_splits(
        split_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for split in chain.from_iterable(batch.to_pylist() for batch in split_batches):
            filesystem, location = arrow_location(split["path"])
            with filesystem.open_input_file(location) as source:
                for batch in open_feather(source, split["piece"], split["pieces"]):
                    yield pa.record_batch(
                        [
                            _safe_cast(batch[field.name], field.type)
                            for field in arrow_schema
                        ],
                        arrow_schema,
                    )

    num_tasks = min(
        summary.pieces,
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(summary.length / piece_bytes),
        ),
    )
    splits = files.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
    )
    return splits.repartition(num_tasks).mapInArrow(read_splits, schema)


def write_feather(
    df: DataFrame, output_dir: str, compression: str | None = "lz4"
) -> None:
    """Write one Feather V2 file per partition to ``output_dir``, which must not already exist.

    Each task writes a hidden temporary file and then renames it, so a retry overwrites the previous attempt.
    ``_SUCCESS`` marks the output as complete. An empty DataFrame produces one empty file to preserve the schema.
    """
    spark = df.sparkSession
    if StoragePath(spark, output_dir).matches():
        raise FileExistsError(f"{output_dir} exists already")
    output_dir = StoragePath(spark, output_dir).qualified()
    schema = to_arrow_schema(df.schema)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        filesystem, location = arrow_location(output_dir)
        filesystem.create_dir(location)
        file_name = f"part-{task_context.partitionId():06d}.feather"
        temp_path = f"{location}/.{file_name}.{task_context.taskAttemptId()}"
        options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
        with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, schema, options=options
        ) as writer:
            for batch in batches:
                # Readers split files by record batch, so halve each batch to keep even small files splittable.
                writer.write_table(
                    pa.table(batch).cast(schema),
                    max_chunksize=math.ceil(batch.num_rows / 2),
                )
        filesystem.move(temp_path, f"{location}/{file_name}")
        yield pa.record_batch({"file": [file_name]})

    if df.mapInArrow(write_partition, "file string").count() == 0:
        spark.range(1, numPartitions=1).where("id < 0").mapInArrow(
            write_partition, "file string"
        ).count()
    StoragePath(spark, f"{output_dir}/_SUCCESS").create("")


def _read_embedded_schemas(paths: pa.Array) -> pa.Array:
    schemas = []
    for filesystem, location in map(arrow_location, paths.to_pylist()):
        with filesystem.open_input_file(location) as source:
            schemas.append(open_feather(source).schema.serialize().to_pybytes())
    return pa.array(schemas, pa.binary())


def _to_spark_compatible_type(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_dictionary(data_type):
        return _to_spark_compatible_type(data_type.value_type)
    return _WIDER_TYPES.get(str(data_type), data_type)


def _safe_cast(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    """Apply a checked cast, but allow times to be truncated to Spark's microsecond precision."""
    return pc.cast(
        values, options=pc.CastOptions(target_type, allow_time_truncate=True)
    )
