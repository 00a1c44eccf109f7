"""Streaming jobs that upsert corrections and price files into stored panels, regardless of arrival order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.numbering import add_row_numbers
from tickloom.plans.files.layout import PRICE_FILE_COLUMNS
from tickloom.plans.prices.corrections import (
    BAR_KEY,
    BAR_VALUE_COLUMNS,
    VERSION_ORDER,
    has_bar_key,
    updates_to_versions,
)
from tickloom.scratch import cached
from tickloom.sources.deliveries import decode_files, file_records, file_reports
from tickloom.sources.lines import plain_path
from tickloom.sources.store import KeyedTable
from tickloom.streaming.job import UNLIMITED_FILE_AGE, StreamJob


class UpdateStream(StreamJob):
    """Keep the latest update for each bar. Withdrawals are kept as tombstones so older updates cannot undo them."""

    input_table = "price_updates"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.quarantine = KeyedTable(spark, f"{folder}/quarantine", ["update_no"])
        self._updates = KeyedTable(spark, f"{folder}/updates", BAR_KEY, VERSION_ORDER)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.merge(batch_df.filter(~has_bar_key()), batch_id)
        self._updates.merge(updates_to_versions(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._updates.read()


class FileIngest(StreamJob):
    """Upsert CSV, Parquet and Feather files into a panel, keeping each bar's last record from the highest ``file_id``.

    ``files`` tracks each file's ingestion status, and ``keyless_records`` holds records missing a ticker or date.
    """

    input_table = "price_files"
    _RECORD = ("file_id", "record_no")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.files = KeyedTable(spark, f"{folder}/files", ["file_id"])
        self.keyless_records = KeyedTable(
            spark, f"{folder}/keyless_records", self._RECORD
        )
        self._panel = KeyedTable(spark, f"{folder}/panel", BAR_KEY, self._RECORD)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(decode_files(batch_df, PRICE_FILE_COLUMNS)) as decoded:
            records = file_records(decoded).select(
                *BAR_KEY, *BAR_VALUE_COLUMNS, *self._RECORD
            )
            self.files.merge(file_reports(decoded), batch_id)
            self.keyless_records.merge(records.filter(~has_bar_key()), batch_id)
            self._panel.merge(records.filter(has_bar_key()), batch_id)

    def read(self) -> DataFrame:
        return self._panel.read()

    def failed_files(self) -> DataFrame:
        return (
            self.files.read()
            .filter(F.col("status") != "ok")
            .select("file_id", "file_path", "status")
        )


class FolderIngest(FileIngest):
    """A :class:`FileIngest` that reads raw price files directly from a landing directory.

    File IDs are assigned by batch, then by modification time and path. Spark's file listing ignores names starting
    with a dot or an underscore, so producers should write under such a name and rename the file once it is complete.
    """

    _LISTING = "path string, modificationTime timestamp, length bigint, content binary"
    _FILE_NUMBER_BITS = 32

    def watch(self, landing_dir: str) -> DataFrame:
        """Return a stream of the file paths found recursively under ``landing_dir``. Tasks read the contents later."""
        reader = self.spark.readStream.schema(self._LISTING)
        files = reader.load(
            landing_dir,
            "binaryFile",
            recursiveFileLookup=True,
            maxFileAge=UNLIMITED_FILE_AGE,
        )
        return files.select("modificationTime", F.col("path").alias("file_path"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        numbered = add_row_numbers(
            self._landed(batch_id), ["modificationTime", "file_path"], "nth"
        )
        super().absorb(
            numbered.withColumn(
                "file_id", F.col("nth") + (batch_id << self._FILE_NUMBER_BITS)
            ),
            batch_id,
        )

    def _landed(self, batch_id: int) -> DataFrame:
        """List a batch's files from the checkpoint's source log, since the batch itself omits zero-byte files."""
        log_entries = self.spark.read.json(
            f"{self.checkpoint}/sources/0/{{{batch_id},{batch_id}.compact}}",
            "path string, timestamp bigint, batchId bigint",
        )
        files = log_entries.filter(F.col("batchId") == batch_id)
        return files.select(
            F.col("timestamp").alias("modificationTime"),
            plain_path(F.col("path")).alias("file_path"),
        )
