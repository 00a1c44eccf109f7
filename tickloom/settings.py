"""Session settings that tune execution plans. None of them affects results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting that can be overridden with ``--conf`` or ``spark.conf.set``."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups with fewer rows than this are never split, since a single task sorts them in a fraction of a second.
MIN_SLICE_ROWS = Setting("spark.tickloom.minSliceRows", 65_536)

# Target rows per task when choosing the partition count of a large shuffle. This bounds per-task memory.
TASK_ROWS = Setting("spark.tickloom.taskRows", 400_000)

# Maximum row count for broadcasting a lookup table, such as the per-file layouts.
MAX_BROADCAST_ROWS = Setting("spark.tickloom.maxBroadcastRows", 500_000)

# Maximum total knot count for broadcasting curves, at 16 bytes per knot.
MAX_BROADCAST_KNOTS = Setting("spark.tickloom.maxBroadcastKnots", 2_000_000)

# Number of hash buckets for a new stored table that is read by ticker or by curve. Aim for a few gigabytes per bucket.
STORE_BUCKETS = Setting("spark.tickloom.storeBuckets", 16)
