"""Pack features into a single array column and aggregate them with NumPy on the executors.

Using one array instead of dozens of columns keeps query plans and generated code small, and allows zero-copy
conversion to a NumPy matrix.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from crescendo.functions.sql import quote

VECTOR_COLUMN = "_features"
MERGE_FAN_IN = 128

_PARTIAL_SCHEMA = "part bigint, numbers binary"

MergeFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_module_by_value(__name__)


def is_packed(df: DataFrame, features: Sequence[str]) -> bool:
    """Return whether ``VECTOR_COLUMN`` already contains exactly these features."""
    return VECTOR_COLUMN in df.columns and df.schema[VECTOR_COLUMN].metadata.get(
        "features"
    ) == list(features)


def pack_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Pack the feature columns into ``VECTOR_COLUMN``, an array of doubles with the feature names as metadata."""
    if is_packed(df, features):
        return df
    elements_sql = ", ".join(f"double({quote(feature)})" for feature in features)
    return with_vector(df, expr(f"array({elements_sql})"), features)


def with_vector(df: DataFrame, vector: Column, features: Sequence[str]) -> DataFrame:
    """Set ``VECTOR_COLUMN`` to the array ``vector`` and record the feature names in its metadata."""
    return df.drop(VECTOR_COLUMN).select(
        "*", vector.alias(VECTOR_COLUMN, metadata={"features": list(features)})
    )


def unpack_features(df: DataFrame) -> DataFrame:
    """Replace ``VECTOR_COLUMN`` with one column per feature."""
    features = df.schema[VECTOR_COLUMN].metadata["features"]
    return df.selectExpr(
        "*",
        *(f"{VECTOR_COLUMN}[{i}] AS {quote(name)}" for i, name in enumerate(features)),
    ).drop(VECTOR_COLUMN)


def reduce_batches(
    df: DataFrame,
    aggregate_batch: Callable[..., np.ndarray],
    merge: MergeFunction = np.add,
    fan_in: int = MERGE_FAN_IN,
) -> np.ndarray | None:
    """Tree-reduce a DataFrame to one flat, fixed-size array, or return None if it is empty.

    ``aggregate_batch`` receives one NumPy argument per column: a matrix for an array column, otherwise a vector.
    Partial aggregates are merged on the executors, ``fan_in`` at a time and always in partition order, so the same
    partitions produce bitwise-identical results.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = partition_id = None
        for batch in filter(len, batches):
            partial = aggregate_batch(*map(_to_numpy, batch.columns[:-1]))
            acc = partial if acc is None else merge(acc, partial)
            partition_id = batch.columns[-1][0].as_py()
        if acc is not None:
            yield from _serialize_partial(partition_id, acc).to_batches()

    def merge_adjacent_partials(partials: pa.Table) -> pa.Table:
        return _serialize_partial(
            partials["part"][0].as_py() // fan_in, _merge_partials(partials, merge)
        )

    partials_df = df.select("*", spark_partition_id()).mapInArrow(
        aggregate_partition, _PARTIAL_SCHEMA
    )
    n_partials = df.rdd.getNumPartitions()
    while n_partials > fan_in:
        partials_df = partials_df.groupBy(expr(f"part DIV {fan_in}")).applyInArrow(
            merge_adjacent_partials, _PARTIAL_SCHEMA
        )
        n_partials = math.ceil(n_partials / fan_in)
    collected_partials = partials_df.toArrow()
    return (
        _merge_partials(collected_partials, merge)
        if collected_partials.num_rows
        else None
    )


def _to_numpy(column: pa.Array) -> np.ndarray:
    is_matrix = pa.types.is_nested(column.type)
    values = (column.flatten() if is_matrix else column).to_numpy(zero_copy_only=False)
    if column.null_count or not np.isfinite(values).all():
        raise ValueError(
            "Only complete rows can be summarised: drop or fill missing values first"
        )
    return values.reshape(len(column), -1) if is_matrix else values


def _serialize_partial(partition_id: int, values: np.ndarray) -> pa.Table:
    return pa.table(
        {"part": [partition_id], "numbers": [values.astype(float).tobytes()]}
    )


def _merge_partials(partials: pa.Table, merge: MergeFunction) -> np.ndarray:
    return reduce(
        merge, map(np.frombuffer, partials.sort_by("part")["numbers"].to_pylist())
    )
