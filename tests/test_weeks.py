from __future__ import annotations

from datetime import date, datetime

import pytest

from crescendo.operators.weeks import filter_platform_rows, with_week
from tests.compare import column
from tests.tables import INVALID_DATES


def compute_iso_weeks(spark, dates, data_type="string", date_col="week_start_date"):
    return column(
        with_week(
            spark.createDataFrame(
                list(enumerate(dates)), f"seq int, {date_col} {data_type}"
            )
        ),
        "week",
    )


def test_weeks_use_iso_year(spark):
    dates = ["2024-12-30", "2021-01-03", "2021-01-04", "2024-02-29"]
    assert compute_iso_weeks(spark, dates) == [
        "2025-W01",
        "2020-W53",
        "2021-W01",
        "2024-W09",
    ]


def test_invalid_or_malformed_dates_yield_null_week(spark):
    invalid_dates = [
        *INVALID_DATES,
        "0000-00-00",
        "2021-01-4T",
        "+021-01-04",
        "02021-1-04",
        "2021/01/04",
        "２０２１-01-04",
        "2021",
    ]
    assert compute_iso_weeks(spark, invalid_dates) == [None] * len(invalid_dates)


def test_supports_typed_dates_and_alternate_date_columns(spark):
    assert compute_iso_weeks(spark, [date(2021, 1, 3)], "date", "date") == ["2020-W53"]
    assert compute_iso_weeks(
        spark, [datetime(2021, 1, 3, 23)], "timestamp_ntz", "week"
    ) == ["2020-W53"]


def test_rejects_feed_without_date_column(spark):
    with pytest.raises(ValueError, match="No date column"):
        with_week(spark.range(1))


def test_platform_filter_is_case_insensitive_and_does_not_trim(spark):
    platforms = ["Spotify", "SPOTIFY", "Spotify ", None, "Other"]
    feed_df = spark.createDataFrame(
        [
            (artist_id, platform, "2021-01-04")
            for artist_id, platform in enumerate(platforms)
        ],
        "artist_id bigint, platform_name string, week_start_date string",
    )
    assert column(filter_platform_rows(feed_df), "artist_id", "artist_id") == [0, 1]
    assert filter_platform_rows(feed_df.drop("platform_name")).count() == len(platforms)
