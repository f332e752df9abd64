"""Test the feed quality audit and zero-variance statistics against hand-written expected values."""

from __future__ import annotations

import pytest

from crescendo.plans import audit, audit_sql, outliers, panel_quality
from crescendo.sources import schemas
from tests.compare import assert_same_rows, measure_row_counts, run_sql
from tests.tables import date_for_week, write_tables


def make_stream_row(artist_id: int | None, week: int, streams: int | None) -> dict:
    return {
        "artist_id": artist_id,
        "platform_name": "Spotify",
        "week_start_date": date_for_week(week),
        "number_of_streams": streams,
    }


def test_audit_reports_duplicates_restatements_and_gap_spanning_week_53(
    spark, tmp_path
):
    rows = [
        (1, 10, 5),
        (1, 10, 5),
        (1, 14, 5),
        (1, 14, None),
        (1, 15, 2),
        (2, 3, 1),
        (None, 3, 1),
    ]
    input_dir = write_tables(
        tmp_path / "feeds",
        {schemas.STREAMS: [make_stream_row(*row) for row in rows], schemas.SOCIAL: []},
    )
    report_df = audit.audit_feed_quality(spark, input_dir, str(tmp_path))
    assert sorted(report_df.collect()) == [
        (schemas.STREAMS, 7, 1, 2, 4, 2, 1, 1, 3, 3),
        (schemas.SOCIAL, *[0] * 9),
    ]
    gaps_df = spark.read.parquet(f"{tmp_path}/gaps.parquet")
    assert gaps_df.collect() == [
        (schemas.STREAMS, 1, None, "spotify", "2020-W52", "2021-W01", 3)
    ]
    duplicates_df = spark.read.parquet(f"{tmp_path}/repeated_keys.parquet").select(
        "week", "n_rows", "is_restated"
    )
    assert sorted(duplicates_df.collect()) == [
        ("2020-W51", 2, False),
        ("2021-W02", 2, True),
    ]


def test_audit_of_dirty_feeds_matches_sql(spark, messy_dir):
    assert_same_rows(
        audit.audit_feed_quality(spark, messy_dir),
        run_sql(audit_sql.FEED_AUDIT, messy_dir),
    )


def test_audit_shuffles_each_row_once(spark, tmp_path):
    rows = [
        make_stream_row(artist_id, week, 5)
        for artist_id in range(20)
        for week in range(100)
    ]
    input_dir = write_tables(tmp_path, {schemas.STREAMS: rows})
    assert measure_row_counts(
        spark, lambda: audit.audit_feed_quality(spark, input_dir).collect()
    )["shuffled"] < 1.1 * len(rows)


def test_audit_aggregates_hot_keys_and_invalid_rows_before_shuffle(
    spark, tmp_path, limits
):
    limits(group_rows=100)
    rows = [
        make_stream_row(artist_id, 2 * (i % 2), i)
        for artist_id in (1, None)
        for i in range(1000)
    ]
    input_dir = write_tables(
        tmp_path, {schemas.STREAMS: [*rows, make_stream_row(2, 0, 5)]}
    )
    report = []
    row_counts = measure_row_counts(
        spark,
        lambda: report.extend(audit.audit_feed_quality(spark, input_dir).collect()),
    )
    assert report == [(schemas.STREAMS, 2001, 1000, 2, 3, 2, 2, 1, 1, 1)]
    assert row_counts["shuffled"] < 50


def test_audit_of_dirty_feeds_with_hot_keys_matches_sql(spark, messy_dir, limits):
    limits(group_rows=60)
    assert_same_rows(
        audit.audit_feed_quality(spark, messy_dir),
        run_sql(audit_sql.FEED_AUDIT, messy_dir),
    )


def test_audit_partition_count_scales_with_feed_size(spark, tmp_path, task_bytes):
    rows = [
        make_stream_row(artist_id, week, 5)
        for artist_id in range(500)
        for week in (0, 2)
    ]
    task_bytes(4_000)
    audit.audit_feed_quality(
        spark, write_tables(tmp_path / "feeds", {schemas.STREAMS: rows}), str(tmp_path)
    )
    assert len(list(tmp_path.glob("gaps.parquet/part-*"))) == 16


@pytest.mark.parametrize(
    ("lacking", "figures"),
    [
        ("dma_name", (6, 1, 1, 2, 2, 1, 1, 1, 1)),
        ("artist_id", (6, 0, 1, 3, 2, 1, 0, 0, 0)),
        ("start_date", (6, 6, 0, 0, 0, 0, 0, 0, 0)),
        ("st_order_value", (6, 1, 1, 2, 2, 0, 1, 1, 1)),
    ],
)
def test_audit_handles_special_float_values_and_missing_columns(
    spark, tmp_path, lacking, figures
):
    sales = [
        (1, 0, 0.0),
        (1, 0, -0.0),
        (1, 2, float("nan")),
        (1, 2, None),
        (1, 2, 1.0),
        (None, 1, 1.0),
    ]
    feed_df = spark.createDataFrame(
        [
            (artist_id, 7, "Town", date_for_week(week), value)
            for artist_id, week, value in sales
        ],
        "artist_id bigint, dma_id bigint, dma_name string, start_date string, st_order_value double",
    )
    input_dir = write_tables(tmp_path, {schemas.STREAMS: []})
    feed_df.drop(lacking).write.parquet(
        f"{input_dir}/{schemas.MARKET_TICKETS_L}.parquet"
    )
    assert max(audit.audit_feed_quality(spark, input_dir).collect()) == (
        schemas.MARKET_TICKETS_L,
        *figures,
    )


def test_outlier_removal_returns_no_rows_for_zero_variance_growth(spark, tmp_path):
    rows = [
        make_stream_row(artist_id, week, streams)
        for artist_id in range(50)
        for week, streams in enumerate((10, 39))
    ]
    assert (
        outliers.remove_growth_outliers(
            spark, write_tables(tmp_path, {schemas.STREAMS: rows})
        ).collect()
        == []
    )


def test_constant_column_has_exactly_zero_stddev(spark, tmp_path):
    tables = {
        schemas.STREAMS: [
            make_stream_row(artist_id, week, week)
            for artist_id in range(50)
            for week in range(20)
        ],
        schemas.ACCOUNTS: [
            {"account_id": key, "artist_id": key, "audience_credibility": 0.9}
            for key in range(50)
        ],
    }
    stats_df = panel_quality.describe_panel(spark, write_tables(tmp_path, tables))
    assert stats_df.where("column_name = 'audience_credibility'").select(
        "n", "std"
    ).collect() == [(1000, 0.0)]
