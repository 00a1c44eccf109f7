"""Apply a user-supplied pandas function to each ordered series in a DataFrame."""

import pickle
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, DataType, StructField, StructType

from tickloom.operators.series import OrderedSeries

SeriesFunction = Callable[[pd.Series], Sequence]


@dataclass(frozen=True)
class Recurrence:
    """A stateful series function that captures all prior values in a small state, initially None.

    ``resume(state, values)`` computes the results for ``values`` starting from ``state``. ``summarise(values)``
    summarises a slice's effect on any state, and ``advance(state, summary)`` returns the state after that slice.
    """

    resume: Callable[[Any, pd.Series], Sequence]
    summarise: Callable[[pd.Series], Any]
    advance: Callable[[Any, Any], Any]


def grouped_transform(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    column: str,
    func: SeriesFunction | Recurrence,
    output_col: str,
    output_type: DataType | str = "double",
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to each key's ``column`` values, sorted by ``order``.

    The function must return one value per input value, or the job fails. Integers are passed as a nullable pandas
    dtype to avoid precision loss. NaN results become null. Rows with a null key are skipped and get a null result.

    There is no limit on series length, and history is never truncated. A :class:`Recurrence` processes the slices of
    a long series in parallel, each from its exact initial state. Any other function gets the full series in one task.
    """
    field = StructField(
        output_col,
        DataType.fromDDL(output_type) if isinstance(output_type, str) else output_type,
    )
    schema = StructType([*df.schema, field])
    arrow_type = to_arrow_type(field.dataType)
    input_cols = df.columns
    is_recurrence = isinstance(func, Recurrence)

    def transform(table: pa.Table, state: Any = None) -> pa.Table:
        table = _sort_table(table, order).select(input_cols)
        values = (
            func.resume(state, _column_to_pandas(table, column))
            if is_recurrence
            else func(_column_to_pandas(table, column))
        )
        if len(values) != table.num_rows:
            raise ValueError(
                f"the function must keep the length: it made {len(values)} values of {table.num_rows}"
            )
        return table.append_column(
            output_col, pa.array(values, arrow_type, from_pandas=True)
        )

    keyed_df = df.where(F.col(key).isNotNull())
    series = (
        OrderedSeries.measure(keyed_df, [key], order)
        if is_recurrence
        else OrderedSeries((key,), tuple(order))
    )
    if series.cuts is None:
        transformed = keyed_df.groupBy(key).applyInArrow(
            lambda table: transform(table), schema
        )
    else:
        states = _compute_initial_states(
            series, keyed_df.select(*dict.fromkeys([key, *order, column])), column, func
        )
        cogrouped = (
            series.slices(keyed_df)
            .groupBy(*series.partition)
            .cogroup(states.groupBy(*series.partition))
        )
        transformed = cogrouped.applyInArrow(
            lambda table, state_table: transform(
                table, *map(pickle.loads, state_table["_state"].to_pylist())
            ),
            schema,
        )
    return transformed.unionByName(
        df.where(F.col(key).isNull()), allowMissingColumns=True
    )


def _compute_initial_states(
    series: OrderedSeries, df: DataFrame, column: str, recurrence: Recurrence
) -> DataFrame:
    """Return the pickled initial ``_state`` of each slice of a split series, gathering only one summary per slice."""
    partition_cols = list(series.partition)
    order = series.order

    def summarise_slice(table: pa.Table) -> pa.Table:
        summary = recurrence.summarise(
            _column_to_pandas(_sort_table(table, order), column)
        )
        return table.select(partition_cols)[:1].append_column(
            "_state", pa.array([cloudpickle.dumps(summary)])
        )

    def accumulate_states(summaries: pa.Table) -> pa.Table:
        summaries = _sort_table(summaries, partition_cols)
        states = accumulate(
            [None, *map(pickle.loads, summaries["_state"].to_pylist()[:-1])],
            recurrence.advance,
        )
        return summaries.select(partition_cols).append_column(
            "_state", pa.array(map(cloudpickle.dumps, states))
        )

    slices = series.slices(df, only_cut=True)
    schema = slices.select(*partition_cols).schema.add("_state", BinaryType())
    summaries = slices.groupBy(*partition_cols).applyInArrow(summarise_slice, schema)
    return summaries.groupBy(*series.keys).applyInArrow(accumulate_states, schema)


def _sort_table(table: pa.Table, order: Sequence[str]) -> pa.Table:
    return table.sort_by([(name, "ascending") for name in order])


def _column_to_pandas(table: pa.Table, column: str) -> pd.Series:
    return table[column].to_pandas(
        types_mapper=lambda dtype: (
            pd.Int64Dtype() if pa.types.is_integer(dtype) else None
        )
    )
