"""Find tables in a data folder and read them with their declared column types.

A table may be stored as ``<name>.parquet``, ``<name>.csv`` or a Parquet folder ``<name>``, each as a single file or
a folder of part files. Optional feeds and columns may be missing; readers return those that are present.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from crescendo.functions.numeric import finite_or_null_sql
from crescendo.functions.sql import quote
from crescendo.session import map_concurrently
from crescendo.sources import storage
from crescendo.sources.schemas import COLUMN_TYPES, FEEDS, STREAMS, schema_ddl

log = logging.getLogger(__name__)

SUFFIXES = (".parquet", ".csv", "")

# Quotes within a field are doubled (RFC 4180).
CSV_READ_OPTIONS = {"header": True, "escape": '"'}
SINGLE_LINE_CSV_SETTING = "spark.crescendo.singleLineCsv"

# Cap the rows per part file so that a CSV parsed by a single task can be read in parallel downstream.
_PARSED_ROWS_PER_FILE = 1_000_000


def find_table(
    spark: SparkSession, folder: str, table: str, suffixes: Sequence[str] = SUFFIXES
) -> str | None:
    """Return the path of a table in ``folder``, or None if it does not exist."""
    paths = (storage.join_path(folder, table + suffix) for suffix in suffixes)
    return next((path for path in paths if storage.exists(spark, path)), None)


def require_table(
    spark: SparkSession, folder: str, table: str, suffixes: Sequence[str] = SUFFIXES
) -> str:
    """Return the path of a required table, raising ``FileNotFoundError`` if it is missing."""
    path = find_table(spark, folder, table, suffixes)
    if path is None:
        raise FileNotFoundError(f"No {table} table in {folder}")
    return path


def read_csv_text(
    spark: SparkSession, path: str, single_line: bool = False
) -> DataFrame:
    """Parse a CSV table once and stage it in the shared folder as compressed Parquet with string columns.

    Name fields may contain line breaks, and multiline CSV files are not splittable. If there are no multiline
    records, set ``single_line`` or the ``singleLineCsv`` setting to split each file across tasks.
    """
    single_line = (
        single_line
        or spark.conf.get(SINGLE_LINE_CSV_SETTING, "false").lower() == "true"
    )
    raw_df = spark.read.options(**CSV_READ_OPTIONS, multiLine=not single_line).csv(path)
    if not raw_df.columns:
        return raw_df
    staging_path = storage.output_folder(spark, None, "parsed")
    raw_df.write.option("maxRecordsPerFile", _PARSED_ROWS_PER_FILE).parquet(
        staging_path, compression="zstd"
    )
    return spark.read.schema(raw_df.schema).parquet(staging_path)


def read_path(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV or Parquet table and cast known columns to their declared types."""
    if not path.endswith(".csv"):
        return cast_to_schema(spark.read.parquet(path))
    raw_df = read_csv_text(spark, path)
    return cast_to_schema(raw_df, infer_csv_column_types(raw_df))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a required table from a data folder."""
    return read_path(spark, require_table(spark, folder, table))


def read_tables(
    spark: SparkSession, folder: str, tables: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Read required tables concurrently, returning DataFrames under the same keys as ``tables``."""
    return dict(
        zip(
            tables,
            map_concurrently(
                lambda table: read_table(spark, folder, table), tables.values()
            ),
        )
    )


def read_feeds(
    spark: SparkSession, folder: str, feeds: Sequence[str] = FEEDS
) -> dict[str, DataFrame]:
    """Read the available ``feeds`` into a dict keyed by name. Only the streams feed is required.

    A header-only CSV file for an optional feed is a placeholder and is treated as missing.
    """

    def read_feed(feed: str) -> DataFrame | None:
        if feed == STREAMS:
            return read_table(spark, folder, feed)
        path = find_table(spark, folder, feed)
        df = read_path(spark, path) if path else None
        if df is None or (path.endswith(".csv") and df.isEmpty()):
            log.warning("Skipping %s: it is absent from %s", feed, folder)
            return None
        return df

    return {
        feed: df
        for feed, df in zip(feeds, map_concurrently(read_feed, feeds))
        if df is not None
    }


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` as a streaming source that picks up new files."""
    require_table(spark, folder, table, (".parquet",))
    reader = spark.readStream.schema(schema_ddl(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a literal path to a single file, but accepts a glob that matches it.
    return cast_to_schema(
        reader.parquet(storage.join_path(folder, f"{{{table}.parquet}}"))
    )


def cast_to_schema(df: DataFrame, types: Mapping[str, str] = COLUMN_TYPES) -> DataFrame:
    """Cast known columns to their declared types without rounding. Unparseable and non-finite numbers become null."""
    return df.selectExpr(
        *(
            f"{cast_sql(name, dtype, types.get(name, dtype))} AS {quote(name)}"
            for name, dtype in df.dtypes
        )
    )


def infer_csv_column_types(raw_df: DataFrame) -> dict[str, str]:
    """Return each column's declared type. Undeclared columns are numeric if all values parse, and string otherwise."""
    undeclared = [
        name
        for name in raw_df.columns
        if name not in COLUMN_TYPES and name not in ("week", "date")
    ]
    type_exprs = [
        f"CASE WHEN count({quote(name)}) = 0 OR any({is_unparseable_sql(name, 'double')}) THEN 'string'"
        f" WHEN any({is_unparseable_sql(name, 'bigint')}) THEN 'double' ELSE 'bigint' END"
        for name in undeclared
    ]
    inferred = (
        dict(zip(undeclared, raw_df.selectExpr(*type_exprs).first()))
        if undeclared
        else {}
    )
    return {
        name: COLUMN_TYPES.get(name, inferred.get(name, "string"))
        for name in raw_df.columns
    }


def cast_sql(name: str, source_type: str, target_type: str) -> str:
    """Return SQL that casts a column from ``source_type`` to ``target_type``."""
    value = quote(name)
    if target_type == "bigint" and source_type.startswith(
        ("string", "double", "float", "decimal")
    ):
        # Exports write integers as 12.0 when a column has nulls. Accept those, but do not truncate 12.7 to 12.
        decimal_cast = f"try_cast({value} AS DECIMAL(38, 18))"
        lossless_cast = f"CASE WHEN {decimal_cast} % 1 = 0 THEN try_cast({decimal_cast} AS BIGINT) END"
        # A failed cast incurs exception overhead, so skip the direct cast for strings with a decimal point.
        direct_cast = f"try_cast(IF(contains({value}, '.'), NULL, {value}) AS BIGINT)"
        return (
            f"coalesce({direct_cast}, {lossless_cast})"
            if source_type == "string"
            else lossless_cast
        )
    if source_type.startswith("timestamp") and target_type == "string":
        return f"string(date({value}))"
    if source_type != target_type:
        value = f"try_cast({value} AS {target_type})"
    return finite_or_null_sql(value) if target_type == "double" else value


def is_unparseable_sql(name: str, target_type: str) -> str:
    """Return a SQL predicate for strings that cannot be parsed as the numeric ``target_type``.

    Empty and non-finite values count as missing rather than unparseable.
    """
    value = quote(name)
    is_missing = f"coalesce({value} = '' OR abs(try_cast({value} AS DOUBLE)) >= double('inf'), {value} IS NULL)"
    return f"({cast_sql(name, 'string', target_type)} IS NULL AND NOT {is_missing})"
