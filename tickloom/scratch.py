"""Store intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tickloom.filesystem import StoragePath
from tickloom.session import preferring

_cleanups: ContextVar[ExitStack | None] = ContextVar("cleanups", default=None)


def _get_checkpoint_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="tickloom-")
        atexit.register(shutil.rmtree, root, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create a directory on shared storage that is deleted when its :func:`scratch_scope` or the application exits."""
    path = StoragePath(spark, _get_checkpoint_root(spark)).make_temporary_child(
        f"tickloom-{prefix}-{uuid.uuid4().hex}"
    )
    if (cleanups := _cleanups.get()) is not None:
        cleanups.callback(StoragePath(spark, path).remove)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created within this block on exit. Results must be persisted elsewhere."""
    with ExitStack() as cleanups:
        cleanups.callback(_cleanups.reset, _cleanups.set(cleanups))
        yield


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of this block. Lineage is preserved, so lost partitions are recomputed."""
    # Without this setting, a small table keeps all its shuffle partitions and every write produces one file for each.
    with preferring(
        rows.sparkSession,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning",
        "true",
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to truncate lineage, preserving partitioning and the order within each partition."""
    _get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning, and gives Spark size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
