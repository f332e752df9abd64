"""Streaming tables produce the same results regardless of arrival order, batching and restarts."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import isnotnull

from crescendo.models import create_model
from crescendo.operators.training import TrainingExamples
from crescendo.sources import schemas, storage
from crescendo.sources.feeds import read_stream
from crescendo.sources.versioned import VersionedTable
from crescendo.streaming import latest, scoring, tables_sql, weekly
from tests.compare import assert_same_rows, run_sql
from tests.tables import date_for_week, generate_dirty_tables, write_tables

LIVE_TABLES = {
    weekly.CumulativeStreams: ([schemas.STREAMS], tables_sql.CUMULATIVE_STREAMS),
    weekly.TicketTotals: (
        [schemas.TICKETS_L, schemas.TICKETS_T],
        tables_sql.TICKET_TOTALS,
    ),
    weekly.MarketReach: ([schemas.MARKET_STREAMS], tables_sql.MARKET_REACH),
    weekly.SocialMatches: (
        [schemas.STREAMS, schemas.SOCIAL],
        tables_sql.SOCIAL_MATCHES,
    ),
    latest.LatestFeatures: ([schemas.SOCIAL], tables_sql.LATEST_FEATURES),
    scoring.ErrorMonitor: ([schemas.SAVED_PREDICTIONS], tables_sql.ERROR_MONITOR),
}


@pytest.mark.parametrize("kind", LIVE_TABLES)
def test_matches_sql_after_out_of_order_input_and_batch_replay(spark, tmp_path, kind):
    feeds, expected_sql = LIVE_TABLES[kind]
    tables = generate_dirty_tables()
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "live")
    for feed in feeds:
        random.Random(1).shuffle(tables[feed])

    def stage_input_streams(part: int) -> list:
        write_tables(input_dir, {feed: tables[feed][part::3] for feed in feeds})
        return [
            read_stream(spark, str(input_dir), feed, files_per_batch=1)
            for feed in feeds
        ]

    class FailAfterMerge(kind):
        def merge(self, batch, batch_id):
            super().merge(batch, batch_id)
            raise RuntimeError("stopped before Spark could record the batch")

    kind(spark, output_dir).follow(*stage_input_streams(0))
    with pytest.raises(StreamingQueryException, match="stopped before"):
        FailAfterMerge(spark, output_dir).follow(*stage_input_streams(1))
    assert_same_rows(
        kind(spark, output_dir).follow(*stage_input_streams(2)),
        run_sql(expected_sql, str(input_dir)),
    )


@pytest.mark.parametrize(
    "kind", [kind for kind in LIVE_TABLES if kind is not scoring.ErrorMonitor]
)
def test_single_artist_batch_scans_at_most_one_bucket_and_leaks_no_checkpoints(
    spark, tmp_path, monkeypatch, kind
):
    feeds = LIVE_TABLES[kind][0]
    tables = generate_dirty_tables()
    scanned_buckets = set()

    def ingest(artist_ids: set) -> None:
        batch_tables = {
            feed: [row for row in tables[feed] if row["artist_id"] in artist_ids]
            for feed in feeds
        }
        input_dir = write_tables(tmp_path / "inbox", batch_tables)
        kind(spark, f"{tmp_path}/live").start(
            *(read_stream(spark, input_dir, feed) for feed in feeds)
        ).awaitTermination()

    def scan_spy(table, state, paths, original_scan=VersionedTable._scan):
        paths = list(paths)
        scanned_buckets.update(Path(path).name for path in paths)
        return original_scan(table, state, paths)

    ingest({1, 2, 3, 4, 5})
    monkeypatch.setattr(VersionedTable, "_scan", scan_spy)
    checkpoints = set(Path(storage.shared_folder(spark)).glob("*/rdd-*"))
    ingest({2})
    assert (
        len(scanned_buckets) <= 1
        and set(Path(storage.shared_folder(spark)).glob("*/rdd-*")) <= checkpoints
    )


def test_running_query_picks_up_new_files(spark, tmp_path):
    rows = generate_dirty_tables()[schemas.SAVED_PREDICTIONS]
    input_dir = tmp_path / "inbox"
    stream = read_stream(
        spark,
        write_tables(input_dir, {schemas.SAVED_PREDICTIONS: rows[:10]}),
        schemas.SAVED_PREDICTIONS,
    )
    monitor = scoring.ErrorMonitor(spark, f"{tmp_path}/live")
    query = monitor.start(stream, every="200 milliseconds")
    try:
        query.processAllAvailable()
        write_tables(input_dir, {schemas.SAVED_PREDICTIONS: rows[10:]})
        # Wait twice: the first call may return based on a directory listing that started before the file existed.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(monitor.read(), run_sql(tables_sql.ERROR_MONITOR, str(input_dir)))


def test_late_row_rewrites_only_its_week_and_later_weeks(spark, tmp_path):
    def ingest(*rows):
        records = [
            {
                "artist_id": artist,
                "platform_name": "Spotify",
                "week_start_date": date_for_week(week),
                "number_of_streams": streams,
            }
            for artist, week, streams in rows
        ]
        weekly.stream_cumulative_streams(
            spark,
            write_tables(tmp_path / "inbox", {schemas.STREAMS: records}),
            f"{tmp_path}/live",
        )

    ingest((1, 0, 1), (1, 2, None), (1, 3, 4), (2, 3, 9))
    ingest((1, 1, 2))
    rewritten_df = weekly.CumulativeStreams(spark, f"{tmp_path}/live").table.read(
        only=1
    )
    assert rewritten_df.orderBy("week").select(
        "artist_id", "cumulative_streams"
    ).collect() == [(1, 3), (1, None), (1, 7)]


@pytest.mark.parametrize(
    ("name", "options"),
    [("ridge_regression", {}), ("random_forest_regressor", {"n_estimators": 2})],
)
def test_stream_scoring_is_exactly_once_and_matches_batch(
    spark, tmp_path, name, options
):
    features_df = spark.range(40).selectExpr(
        "id AS artist_id",
        "1L AS seq",
        "'2021-W01' AS week",
        "nullif(id % 7, 3) AS x",
        "double(id % 7) AS y_true",
    )
    model = create_model(name, **options).fit(
        TrainingExamples(features_df.dropna(), ["x"])
    )
    model.save(spark, f"{tmp_path}/model")
    for predicate in ("artist_id < 25", "artist_id >= 25"):
        features_df.where(predicate).write.mode("append").parquet(
            f"{tmp_path}/features"
        )
        scored_df = scoring.score_stream(
            spark, f"{tmp_path}/features", f"{tmp_path}/model", f"{tmp_path}/live"
        )
    assert_same_rows(
        scored_df,
        model.predict(features_df).select(
            "artist_id", "seq", "week", isnotnull("x").alias("scored"), "y_pred"
        ),
    )
