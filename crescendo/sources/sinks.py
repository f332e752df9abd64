"""Result writers. Each replaces any existing output at its path, backing it up to a sibling ``_replaced`` folder.

Tables that scale with the input are written by the executors as folders of part files. Documents and summaries
whose size depends only on the job options, such as one line per model, are written as single files.
"""

from __future__ import annotations

import csv
import io
import json
from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crescendo.sources import storage

CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Write CSV part files with a header, optionally gzipped. All values round-trip unchanged."""
    _prepare_writer(df, path).options(
        **CSV_WRITE_OPTIONS, **(_GZIP_OPTIONS if gzip else {})
    ).csv(path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads from it."""
    _prepare_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row."""
    _prepare_writer(df, path).option("ignoreNullFields", False).json(path)


def write_json_document(spark: SparkSession, path: str, document: Any) -> None:
    """Write a single small JSON file."""
    storage.write_text(
        spark, path, json.dumps(document, indent=2, ensure_ascii=False) + "\n"
    )


def read_document(spark: SparkSession, path: str) -> Any:
    """Read a file written by ``write_json_document``."""
    return json.loads(storage.read_text(spark, path))


def write_records_csv(
    spark: SparkSession, path: str, schema: str, records: Iterable[Mapping[str, Any]]
) -> None:
    """Write a small set of records to a single CSV file, keeping only the columns in ``schema``."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer,
        StructType.fromDDL(schema).names,
        extrasaction="ignore",
        lineterminator="\n",
    )
    writer.writeheader()
    writer.writerows(records)
    storage.write_text(spark, path, buffer.getvalue())


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of records, such as model weights. Missing fields become null."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )


def _prepare_writer(df: DataFrame, path: str) -> DataFrameWriter:
    storage.move_to_backup(df.sparkSession, path)
    return df.write
