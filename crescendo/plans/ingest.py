"""Ingest CSV feeds into typed Parquet tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from crescendo.operators.frames import get_existing_columns, union_by_name
from crescendo.operators.weeks import find_date_column, with_week
from crescendo.session import map_concurrently
from crescendo.sources import storage
from crescendo.sources.feeds import (
    cast_to_schema,
    infer_csv_column_types,
    find_table,
    read_csv_text,
    require_table,
    cast_sql,
    is_unparseable_sql,
)
from crescendo.sources.schemas import ACCOUNTS, FEEDS, STREAMS
from crescendo.sources.sinks import (
    records_to_dataframe,
    write_records_csv,
    write_parquet,
)

log = logging.getLogger(__name__)

REJECTED_FOLDER = "rejected"
REJECTION_REASON_COLUMN = "rejected_for"
STATUS_FILE = "row_status.csv"

_LOADED_SCHEMA = "feed string, artist_id bigint, week string, artist_name string"
_COUNTS_SCHEMA = "feed string, status string, n_rows bigint"


def ingest_csv_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feeds: Sequence[str] = FEEDS,
    date_format: str | None = None,
    single_line: bool = False,
) -> DataFrame:
    """Write each available CSV feed as a typed Parquet table and return a per-feed ingestion report.

    Weekly feeds get an ISO week column. Their dates must match ``YYYY-MM-DD`` exactly, unless ``date_format`` sets a
    Spark pattern such as ``yyyy-MM-dd HH:mm:ss``. Invalid values are never coerced: the raw row is quarantined in
    ``rejected`` with ``rejected_for`` set to ``no_artist``, ``bad_date`` or ``bad_number``, and counted in
    ``row_status.csv``. Set ``single_line`` if no field contains a line break, so files can be split across tasks.

    The output directory can be used as ``data_dir`` for any other job. Of ``feeds``, only the streams feed is required.
    """
    if STREAMS in feeds:
        require_table(spark, data_dir, STREAMS, [".csv"])
    output_path = storage.output_folder(spark, output_dir, "ingested")
    input_paths = {
        feed: path
        for feed in feeds
        if (path := find_table(spark, data_dir, feed, [".csv"]))
    }
    for feed in (feed for feed in feeds if feed not in input_paths):
        log.warning("Skipping %s: it is absent from %s", feed, data_dir)
        for stale_path in _get_output_paths(output_path, feed).values():
            storage.move_to_backup(spark, stale_path)

    results = map_concurrently(
        lambda feed: _ingest_feed(
            read_csv_text(spark, input_paths[feed], single_line),
            feed,
            output_path,
            date_format,
        ),
        input_paths,
    )
    status_counts = [
        {"feed": feed, "status": status, "n_rows": n_rows}
        for feed, (_, feed_counts) in sorted(zip(input_paths, results))
        for status, n_rows in sorted(feed_counts.items())
    ]
    write_records_csv(
        spark,
        storage.join_path(output_path, STATUS_FILE),
        _COUNTS_SCHEMA,
        (row for row in status_counts if row["n_rows"]),
    )
    valid_df = union_by_name(
        [records_to_dataframe(spark, [], _LOADED_SCHEMA), *(df for df, _ in results)]
    )
    return _build_ingest_report(
        valid_df, records_to_dataframe(spark, status_counts, _COUNTS_SCHEMA)
    )


def read_ingested_rows(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read all ingested rows of a feed, cast to its schema, with ``status`` set to ``kept`` or the rejection reason."""
    valid_df, rejected_df = map(
        spark.read.parquet, _get_output_paths(data_dir, feed).values()
    )
    rejected_df = cast_to_schema(rejected_df, dict(valid_df.dtypes))
    dated_df = (
        with_week(valid_df).drop("monday") if find_date_column(valid_df) else valid_df
    )
    return union_by_name(
        [
            dated_df.withColumn("status", lit("kept")),
            rejected_df.withColumn("status", col(REJECTION_REASON_COLUMN)).drop(
                REJECTION_REASON_COLUMN
            ),
        ]
    )


def _build_ingest_report(valid_df: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute per-feed ingestion metrics, pre-aggregating by artist and by week to avoid distinct counts."""
    grouped_df = valid_df.groupingSets(
        [["feed", "artist_id"], ["feed", "week"]], "feed", "artist_id", "week"
    ).agg(expr("grouping(week) * sum(length(artist_name)) AS chars"))
    metric_exprs = (
        "sum(n_rows) AS rows_read",
        "sum(n_rows) FILTER (WHERE status = 'kept') AS rows_kept",
        "sum(n_rows) FILTER (WHERE status != 'kept') AS rows_rejected",
        "count(artist_id) AS n_artists",
        f"IF(feed = '{ACCOUNTS}', NULL, count(week)) AS n_weeks",
        # String min/max would make Spark sort the artist rows too. collect_set is safe, as weeks have low cardinality.
        "array_min(collect_set(week)) AS first_week",
        "array_max(collect_set(week)) AS last_week",
        "coalesce(sum(chars), 0) AS name_chars",
    )
    return (
        union_by_name([grouped_df, counts])
        .groupBy("feed")
        .agg(*map(expr, metric_exprs))
    )


def _get_output_paths(output_path: str, feed: str) -> dict[bool, str]:
    """Return a feed's output paths, keyed by ``True`` for valid rows and ``False`` for rejected rows."""
    return {
        True: storage.join_path(output_path, f"{feed}.parquet"),
        False: storage.join_path(output_path, REJECTED_FOLDER, f"{feed}.parquet"),
    }


def _build_status_column(rejection_rules: Mapping[str, Column]) -> Column:
    """Build a column with the name of the first matching rejection rule, or ``kept`` if none match."""
    return coalesce(
        *(when(condition, reason) for reason, condition in rejection_rules.items()),
        lit("kept"),
    )


def _ingest_feed(
    raw_df: DataFrame, feed: str, output_path: str, date_format: str | None
) -> tuple[DataFrame, dict[str, int]]:
    """Write a feed's valid and rejected rows. Return the valid rows' report columns and the row counts by status."""
    column_types = infer_csv_column_types(raw_df)
    date_column = None if feed == ACCOUNTS else find_date_column(raw_df)
    df = raw_df.withColumn("_original", struct("*"))
    if date_column or feed == STREAMS:
        df = with_week(df, date_format=date_format)
    elif feed != ACCOUNTS:
        df = df.withColumns(
            {"week_date": lit(None).cast("date"), "week": lit(None).cast("string")}
        )
    unparseable_exprs = [
        is_unparseable_sql(name, dtype)
        for name, dtype in column_types.items()
        if dtype in ("bigint", "double")
    ]
    rejection_rules = {
        "no_artist": expr(cast_sql("artist_id", "string", "bigint")).isNull(),
        "bad_date": lit(False) if feed == ACCOUNTS else isnull("week_date"),
        "bad_number": expr(" OR ".join(unparseable_exprs)),
    }
    destinations = _get_output_paths(output_path, feed)
    observation = Observation()

    count_exprs = (
        count_if(col(REJECTION_REASON_COLUMN) == status).alias(status)
        for status in ("kept", *rejection_rules)
    )
    valid_df = (
        df.withColumn(REJECTION_REASON_COLUMN, _build_status_column(rejection_rules))
        .observe(observation, *count_exprs)
        .where(col(REJECTION_REASON_COLUMN) == "kept")
    )
    if date_column:
        # Normalise dates to YYYY-MM-DD, the format downstream jobs expect.
        valid_df = valid_df.withColumn(date_column, col("week_date").cast("string"))
    valid_df = write_parquet(
        cast_to_schema(
            valid_df.drop("_original", REJECTION_REASON_COLUMN, "week_date", "monday"),
            column_types,
        ),
        destinations[True],
    )
    status_counts = observation.get

    # Rejected rows have a different schema, so they need a second pass. It evaluates only the rules that matched in
    # the first pass, and skips the scan if none did.
    status_column = _build_status_column(
        {
            reason: condition
            for reason, condition in rejection_rules.items()
            if status_counts[reason]
        }
    )
    derived_columns = [
        column
        for column in get_existing_columns(df, ["week_date", "week"])
        if column not in column_types
    ]
    write_parquet(
        df.where(status_column != "kept").select(
            "_original.*",
            *derived_columns,
            status_column.alias(REJECTION_REASON_COLUMN),
        ),
        destinations[False],
    )
    return (
        valid_df.select(
            lit(feed).alias("feed"),
            *get_existing_columns(valid_df, ["artist_id", "week", "artist_name"]),
        ),
        status_counts,
    )
