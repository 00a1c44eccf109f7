"""Test helpers for building small DataFrames, collecting Spark metrics and comparing results."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.catalog import Query, load_sql_definition
from tickloom.filesystem import StoragePath
from tickloom.settings import MAX_BROADCAST_KNOTS, MAX_BROADCAST_ROWS, MIN_SLICE_ROWS
from tickloom.sources.tables import TABLES, get_schema_ddl

# Force small test tables to use the query plans intended for large, skewed data.
LARGE_DATA_SETTINGS = {
    MIN_SLICE_ROWS.key: "3",
    MAX_BROADCAST_KNOTS.key: "0",
    MAX_BROADCAST_ROWS.key: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_at(table: str, commit: int, committed: bool = False) -> Iterator[None]:
    """Inject a failure after the data files of a table's n-th commit are written.

    The job fails just before writing the commit marker, or just after if ``committed`` is true.
    """
    original_create = StoragePath.create

    def create_or_fail(path: StoragePath, text: str) -> None:
        is_target_commit = f"/{table}/{commit:010d}-" in path.qualified()
        if committed or not is_target_commit:
            original_create(path, text)
        if is_target_commit:
            raise InterruptedError("stopped by the test")

    with mock.patch.object(StoragePath, "create", create_or_fail):
        yield


@contextmanager
def _capture_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the stage metrics of the jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield stages
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Spark evicts skipped stages first once it hits its retention limit. They read no data, so they are safe to omit.
    stages += [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


@contextmanager
def rows_scanned(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Count the rows read from files by jobs in the block. The count is available as ``rows`` on exit."""
    metrics = SimpleNamespace()
    with _capture_stages(spark) as stages:
        yield metrics
    metrics.rows = sum(stage.inputRecords() for stage in stages)


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Collect shuffle metrics for jobs in the block.

    On exit, ``rows`` and ``bytes`` hold the shuffle write totals, and ``most`` holds the maximum
    number of shuffle records read by a single task.
    """
    metrics = SimpleNamespace()
    sc = spark.sparkContext
    with _capture_stages(spark) as stages:
        yield metrics
    status_store = sc._jsc.sc().statusStore()
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.most = max(
        status_store.taskSummary(stage.stageId(), stage.attemptId(), quantiles)
        .get()
        .shuffleReadMetrics()
        .readRecords()
        .head()
        for stage in stages
        if stage.shuffleReadRecords()
    )


@contextmanager
def busiest_task(spark: SparkSession) -> Iterator[SimpleNamespace]:
    """Measure shuffle skew for jobs in the block.

    On exit, ``share`` holds the largest fraction that a single task read of any shuffle with at least 1,000 rows.
    AQE partition coalescing and skew join handling are disabled so that the result reflects only the query plan.
    """
    metrics = SimpleNamespace()
    sc = spark.sparkContext
    aqe_overrides = {
        f"spark.sql.adaptive.{feature}.enabled": "false"
        for feature in ("coalescePartitions", "skewJoin")
    }
    with configured(spark, aqe_overrides), _capture_stages(spark) as stages:
        yield metrics
    status_store = sc._jsc.sc().statusStore()
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    metrics.share = max(
        status_store.taskSummary(stage.stageId(), stage.attemptId(), quantiles)
        .get()
        .shuffleReadMetrics()
        .readRecords()
        .head()
        / stage.shuffleReadRecords()
        for stage in stages
        if stage.shuffleReadRecords() >= 1000
    )


def midnight_bar_time(day: str) -> str:
    """Return the timestamp string for a daily bar at midnight EST (UTC-05:00)."""
    return f"{day} 00:00:00-05:00"


def create_price_lines_df(
    spark: SparkSession, files: Mapping[str, Sequence[str]]
) -> DataFrame:
    rows = [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_df(spark, "price_lines", rows)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame. ``schema`` is a DDL string or the name of a table in ``TABLES``."""
    struct = StructType.fromDDL(get_schema_ddl(schema) if schema in TABLES else schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def table_to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns]))


def run_queries_concurrently(
    spark: SparkSession, queries: Mapping[str, Query], data_dir: str
) -> dict[str, Future[pa.Table]]:
    """Run queries in a thread pool, since a single query on small tables leaves most cores idle."""

    def run_query(query: Query) -> pa.Table:
        return query(spark, data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run SQL in DuckDB with each Parquet file in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return pa.table(connection.sql(sql))


def expected_result(name: str, data_dir: str | Path) -> pa.Table:
    return run_sql(load_sql_definition(name), data_dir)


def _sort_key(row: Sequence) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(
    actual: object, expected: object, absolute: float, relative: float
) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        return len(actual) == len(expected) and all(
            _values_match(a, e, absolute, relative) for a, e in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=relative, abs_tol=absolute
        )
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | pa.Table,
    expected: Iterable[Sequence],
    absolute: float = 1e-12,
    relative: float = 1e-10,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within the given tolerances."""
    actual_rows = sorted(table_to_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, absolute, relative
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list<{data_type.value_type}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def assert_tables_equal(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, column types and rows match, ignoring row order."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_schema, expected_schema = (
        [(field.name, _type_name(field.type)) for field in table.schema]
        for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"found {actual_schema}, expected {expected_schema}"
    assert_rows_equal(actual, table_to_rows(expected))
