"""Streaming job that interpolates rates from static curves for incoming maturity requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.lookup import Lookup
from tickloom.plans.curves.interpolation import CurveLookup
from tickloom.scratch import materialize, create_scratch_folder
from tickloom.session import preferring
from tickloom.sources.store import KeyedTable, StoredTable, hash_bucket_expr
from tickloom.sources.tables import TABLES
from tickloom.streaming.job import StreamJob

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class RateService(StreamJob):
    """Append exactly one response per ``request_id``, no matter how late a retry arrives."""

    input_table = "rate_requests"

    def __init__(self, spark: SparkSession, folder: str, knots: DataFrame):
        super().__init__(spark, folder)
        self._answers = StoredTable(spark, f"{folder}/answers")
        self._book = CurveLookup(knots)
        if self._book.is_broadcast:
            self._book.store()
        else:
            columns = list(TABLES["curve_knots"])
            bucket_expr = hash_bucket_expr(spark, "curve_id")
            self._knots = KeyedTable(
                spark,
                create_scratch_folder(spark, "knots"),
                columns,
                bucket=bucket_expr,
            )
            self._knots.create(knots.select(*columns).distinct())

    def start(self, stream_df: DataFrame, **trigger: object) -> StreamingQuery:
        """Start the job, deduplicating retries by ``request_id`` in Spark's state store.

        IDs are never evicted, so state is kept on disk in RocksDB unless the session configures another provider.
        """
        with preferring(self.spark, _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER):
            return super().start(stream_df.dropDuplicates(["request_id"]), **trigger)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._answers.batches():
            # The state store only records IDs as the batch is consumed, so a reprocessed batch must be consumed too.
            batch_df.write.format("noop").mode("append").save()
            return
        curve_lookup = self._book
        if not curve_lookup.is_broadcast:
            # The full set of curves is too large to broadcast, but the subset a batch needs is usually small enough.
            batch_df = materialize(batch_df)
            requested_curve_ids = Lookup(
                batch_df.select("curve_id").distinct(), "curve_id"
            )
            curve_lookup = CurveLookup(
                materialize(self._knots.read_matching(requested_curve_ids))
            )
        responses = curve_lookup.interpolate(batch_df, "request_id")
        self._answers.append(
            responses.select(*TABLES[self.input_table], "zero_rate"), batch_id
        )

    def read(self) -> DataFrame:
        return self._answers.read()
