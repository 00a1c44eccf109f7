"""Base class for streaming jobs.

Market data can be corrected years later, so these jobs use no watermark and never drop late data. State is
persisted in stored tables. Each table writes a micro-batch in a single commit tagged with the batch ID and
skips IDs it has already committed, so reprocessing a batch after a restart is idempotent. A job that writes
to several tables commits its state table last.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.filesystem import StoragePath
from tickloom.operators.arrivals import split_into_batches
from tickloom.scratch import create_scratch_folder, scratch_scope
from tickloom.sources.tables import TABLES, get_schema_ddl

# By default, Spark ignores files whose modification time is more than a week older than the newest file's.
UNLIMITED_FILE_AGE = "36500d"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``folder``. Reuse the same folder to resume."""

    input_table: str
    """Name of the table in ``TABLES`` that defines the job's input schema."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's output as of the last processed batch."""

    def watch(self, landing_dir: str) -> DataFrame:
        """Read the Parquet files in ``landing_dir`` as a stream, using the declared input schema."""
        reader = self.spark.readStream.schema(get_schema_ddl(self.input_table))
        return reader.load(landing_dir, "parquet", maxFileAge=UNLIMITED_FILE_AGE)

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the job on any stream with the input columns. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        has_tables = StoragePath(self.spark, f"{self.folder}/*").matches()
        if has_tables and not StoragePath(self.spark, self.checkpoint).matches():
            # Batch IDs would restart at 0, and the tables would skip those batches as already committed.
            raise ValueError(
                f"{self.folder} is not empty but has no checkpoint; restore that, or use a new folder"
            )
        writer = stream_df.writeStream.foreachBatch(scratch_scope()(self.absorb))
        return (writer.trigger(**trigger) if trigger else writer).start(
            checkpointLocation=self.checkpoint
        )

    def catch_up(self, landing_dir: str) -> None:
        """Process all new files in ``landing_dir``, then stop."""
        self.start(self.watch(landing_dir), availableNow=True).awaitTermination()

    def replay(
        self, history_df: DataFrame, arrival_col: str, num_batches: int = 3
    ) -> DataFrame:
        """Replay historical data through a new job in roughly equal batches by ``arrival_col`` and return the output.

        Each batch is fully written before the stream resumes from its checkpoint, so batch order is preserved
        regardless of how many files a batch contains.
        """
        landing_dir = create_scratch_folder(self.spark, "landing")
        for batch_df in split_into_batches(
            history_df.select(*TABLES[self.input_table]),
            F.col(arrival_col),
            num_batches,
        ):
            batch_df.write.parquet(landing_dir, mode="append")
            self.catch_up(landing_dir)
        return self.read()
