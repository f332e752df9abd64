"""Compare Spark results with independently computed reference tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from crescendo.sources.schemas import SCHEMAS


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats within ``tolerance``."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert [_normalize_type_name(dtype) for dtype in actual.schema.types] == [
        _normalize_type_name(dtype) for dtype in expected.schema.types
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name, dtype in zip(actual.column_names, actual.schema.types):
        if pa.types.is_floating(dtype):
            assert (
                actual[name].is_null().to_pylist()
                == expected[name].is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual[name].to_pylist(), expected[name].to_pylist())
                if pair[0] != pair[1]
            ]
            assert not mismatches[:5], name


def column(df: DataFrame, name: str, *order_by: str) -> list:
    """Collect one column's values, sorted by ``order_by`` (``seq`` by default)."""
    return [row[0] for row in df.orderBy(*(order_by or ["seq"])).select(name).collect()]


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan that Spark would start executing, as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_row_counts(
    spark: SparkSession, action: Callable[[], object]
) -> dict[str, int]:
    """Run an action and return its total input (``read``) and shuffle write (``shuffled``) record counts."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    stages = [
        jvm_context.statusStore().lastStageAttempt(stage_id)
        for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}
    ]
    return {
        "read": sum(stage.inputRecords() for stage in stages),
        "shuffled": sum(stage.shuffleWriteRecords() for stage in stages),
    }


def _normalize_type_name(dtype: pa.DataType) -> str:
    return (
        f"list<{dtype.value_type}>"
        if pa.types.is_list(dtype)
        else str(dtype).replace("large_", "")
    )


def _sort_table(table: pa.Table) -> pa.Table:
    fields = sorted(
        (field for field in table.schema if not pa.types.is_nested(field.type)),
        key=lambda field: pa.types.is_floating(field.type),
    )
    return table.sort_by([(field.name, "ascending") for field in fields])
