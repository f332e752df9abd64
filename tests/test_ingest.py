"""Test scan counts and malformed row handling in CSV ingestion. All rows and data quality issues are synthetic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from pathlib import Path

import pytest

from crescendo.operators.weeks import with_week
from crescendo.plans.ingest import (
    REJECTION_REASON_COLUMN,
    STATUS_FILE,
    ingest_csv_feeds,
)
from crescendo.sources.schemas import ACCOUNTS, SOCIAL, STREAMS, TICKETS_L
from tests.compare import column, physical_plan, measure_row_counts

HEADER = "artist_id,artist_name,week_start_date,number_of_streams"


def write_feeds(data_dir: Path, feeds: Mapping[str, Sequence[str]]) -> str:
    for feed, lines in feeds.items():
        Path(data_dir, f"{feed}.csv").write_text("\n".join(lines) + "\n")
    return str(data_dir)


@pytest.mark.parametrize(("broken", "passes"), [([], 3), (["1,A,n/a,5"], 4)])
def test_ingest_runs_extra_scan_only_when_rows_are_rejected(
    spark, tmp_path, broken, passes
):
    lines = [f"{artist_id},A,2021-01-04,5" for artist_id in range(1000)] + broken
    input_dir = write_feeds(tmp_path, {STREAMS: [HEADER, *lines]})
    row_counts = measure_row_counts(
        spark,
        lambda: ingest_csv_feeds(spark, input_dir, f"{input_dir}/typed").collect(),
    )
    assert round(row_counts["read"] / len(lines)) == passes
    rejected_df = spark.read.parquet(f"{input_dir}/typed/rejected/{STREAMS}.parquet")
    assert rejected_df.columns == [
        *HEADER.split(","),
        "week_date",
        "week",
        REJECTION_REASON_COLUMN,
    ]
    assert rejected_df.count() == len(broken)


def test_ingest_report_covers_nulls_duplicates_missing_dates_and_empty_feeds(
    spark, tmp_path
):
    feeds = {
        STREAMS: [
            HEADER,
            "1,Ab,2021-01-03,5",
            "1,Ab,2021-01-03,5",
            "2,,2021-01-04,",
            ",,,",
            "3,C,2021-01-04,1.5",
        ],
        SOCIAL: ["artist_id,week_start_date"],
        ACCOUNTS: ["account_id,artist_id,_status", "1,1,open", "2,,open"],
        TICKETS_L: ["artist_id,st_num_tickets", "1,many", "1,2"],
    }
    report_df = ingest_csv_feeds(
        spark, write_feeds(tmp_path, feeds), f"{tmp_path}/typed"
    )
    assert sorted(report_df.collect()) == [
        (ACCOUNTS, 2, 1, 1, 1, None, None, None, 0),
        (STREAMS, 5, 3, 2, 2, 2, "2020-W53", "2021-W01", 4),
        (SOCIAL, 0, 0, 0, 0, 0, None, None, 0),
        (TICKETS_L, 2, 0, 2, 0, 0, None, None, 0),
    ]
    assert Path(tmp_path, "typed", STATUS_FILE).read_text().splitlines() == [
        "feed,status,n_rows",
        f"{ACCOUNTS},kept,1",
        f"{ACCOUNTS},no_artist,1",
        f"{STREAMS},bad_number,1",
        f"{STREAMS},kept,3",
        f"{STREAMS},no_artist,1",
        f"{TICKETS_L},bad_date,2",
    ]
    assert spark.read.parquet(f"{tmp_path}/typed/{ACCOUNTS}.parquet").collect() == [
        (1, 1, "open")
    ]
    assert spark.read.parquet(f"{tmp_path}/typed/rejected/{STREAMS}.parquet").orderBy(
        REJECTION_REASON_COLUMN
    ).collect() == [
        ("3", "C", "2021-01-04", "1.5", date(2021, 1, 4), "2021-W01", "bad_number"),
        (None, None, None, None, None, None, "no_artist"),
    ]


def test_timestamp_is_parsed_once_when_date_is_reused(spark):
    feed_df = spark.createDataFrame(
        [("2021-01-04 23:30:00",)], "week_start_date string"
    )
    result_df = with_week(feed_df, date_format="yyyy-MM-dd HH:mm:ss").where(
        "week_date IS NOT NULL AND week > '2020'"
    )
    assert physical_plan(result_df).count("gettimestamp(") == 1


def test_only_valid_timestamps_in_years_1_to_9999_parse_to_dates(spark):
    expected_dates = {
        None: None,
        "": None,
        "2021-02-30 23:30:00": None,
        "-5-06-01 12:00:00": None,
        "0-12-31 23:59:59": None,
        "1-01-01 00:00:00": date.min,
        "1969-12-31 23:30:00": date(1969, 12, 31),
        "9999-12-31 23:59:59": date.max,
        "10000-01-01 00:00:00": None,
        "12345-06-01 12:00:00": None,
    }
    feed_df = spark.createDataFrame(
        enumerate(expected_dates), "seq int, week_start_date string"
    )
    assert column(
        with_week(feed_df, date_format="y-MM-dd HH:mm:ss"), "week_date"
    ) == list(expected_dates.values())
