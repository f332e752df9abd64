"""Tests for reading, writing and ingesting feeds, and for versioned table upserts."""

from __future__ import annotations

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col, spark_partition_id

from crescendo.operators.frames import get_existing_columns
from crescendo.plans.ingest import (
    REJECTION_REASON_COLUMN,
    STATUS_FILE,
    ingest_csv_feeds,
    read_ingested_rows,
)
from crescendo.sources import schemas, storage, versioned
from crescendo.sources.feeds import read_csv_text, read_feeds, read_table
from crescendo.sources.sinks import (
    read_document,
    write_csv,
    write_json_document,
    write_parquet,
)
from crescendo.sources.versioned import VersionedTable
from tests.compare import assert_same_rows, column, physical_plan


def make_stub_session(master: str, configured_dir: str | None):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={storage.CHECKPOINT_SETTING: configured_dir}
        ),
        checkpoint_dirs,
    )


def test_shared_folder_is_read_from_session_config():
    session, checkpoint_dirs = make_stub_session("yarn", "hdfs:///shared")
    assert [storage.shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ValueError, match=storage.CHECKPOINT_SETTING):
        storage.shared_folder(make_stub_session(master, None)[0])


def test_overwrite_backs_up_previous_output(spark, tmp_path):
    for size in (5, 2):
        write_parquet(spark.range(size), f"{tmp_path}/table")
        write_json_document(spark, f"{tmp_path}/notes.json", {"größe": size})
    assert spark.read.parquet(f"{tmp_path}/table").count() == 2
    assert read_document(spark, f"{tmp_path}/notes.json") == {"größe": 2}
    (backup_path,) = (tmp_path / storage.BACKUP_FOLDER).glob("table-*")
    assert spark.read.parquet(str(backup_path)).count() == 5


def test_only_streams_feed_is_required(spark, tmp_path):
    for job in (read_feeds, ingest_csv_feeds):
        with pytest.raises(FileNotFoundError, match=schemas.STREAMS):
            job(spark, str(tmp_path))
    Path(tmp_path, f"{schemas.STREAMS}.csv").write_text(
        "number_of_streams,artist_id\n12.0,9007199254740993\nmany,2\n"
    )
    Path(tmp_path, f"{schemas.SOCIAL}.csv").write_text("artist_id,week_start_date\n")
    feeds = read_feeds(spark, str(tmp_path))
    assert list(feeds) == [schemas.STREAMS]
    assert feeds[schemas.STREAMS].orderBy("artist_id").collect() == [
        (None, 2),
        (12, 9007199254740993),
    ]


def test_ingest_preserves_all_rows_and_values(spark, messy_dir, tmp_path):
    feed_names = (schemas.STREAMS, schemas.TICKETS_T, schemas.ACCOUNTS)
    output_dir = f"{tmp_path}/typed"
    for feed in feed_names:
        write_csv(
            spark.read.parquet(f"{messy_dir}/{feed}.parquet"),
            f"{tmp_path}/csv/{feed}.csv",
        )
    ingest_csv_feeds(spark, f"{tmp_path}/csv", output_dir)
    report = {
        row.feed: row
        for row in ingest_csv_feeds(spark, f"{tmp_path}/csv", output_dir).collect()
    }

    assert set(report) == set(feed_names)
    assert report[schemas.ACCOUNTS].n_weeks is None
    for feed in feed_names:
        source_df = read_table(spark, messy_dir, feed).replace("", None)
        valid_df = read_table(spark, output_dir, feed)
        rejected_df = read_table(spark, f"{output_dir}/rejected", feed)
        assert_same_rows(
            valid_df.union(rejected_df.drop("week_date", REJECTION_REASON_COLUMN)).drop(
                "week"
            ),
            source_df,
        )
        assert (report[feed].rows_kept, report[feed].rows_rejected) == (
            valid_df.count(),
            rejected_df.count(),
        )
        assert (
            valid_df.count()
            == valid_df.dropna(
                subset=get_existing_columns(valid_df, ["artist_id", "week"])
            ).count()
        )


def test_unparseable_values_are_rejected_as_raw_text_without_rounding(spark, tmp_path):
    # All lines except the first three are deliberately malformed.
    status_by_line = {
        "1,2021-03-14 02:30:00,120.0,1.5": "kept",
        "2,2021-01-03 23:30:00,,NaN": "kept",
        "3,2021-01-04 00:00:00,1.2e3,2": "kept",
        "7.9,2021-01-04 10:00:00,1,2": "no_artist",
        "4,2021-01-04,1,2": "bad_date",
        "5,2021-1-4 10:00:00,1,2": "bad_date",
        "6,2021-02-30 10:00:00,1,2": "bad_date",
        "8,2021-01-04 10:00:00 ,1,2": "bad_date",
        "9,2021-01-04 10:00:00,12.7,2": "bad_number",
        '10,2021-01-04 10:00:00,"1,200",2': "bad_number",
    }
    header = "artist_id,week_start_date,number_of_streams,fees"
    Path(tmp_path, f"{schemas.STREAMS}.csv").write_text(
        "\n".join([header, *status_by_line])
    )
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ingest_csv_feeds(
            spark, str(tmp_path), f"{tmp_path}/typed", date_format="yyyy-MM-dd HH:mm:ss"
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = read_ingested_rows(spark, f"{tmp_path}/typed", schemas.STREAMS)
    assert column(df, "status", "status") == sorted(status_by_line.values())
    valid_df = (
        df.where("status = 'kept'")
        .orderBy("artist_id")
        .select("week_date", "number_of_streams", "fees")
    )
    expected = [
        (date(2021, 3, 14), 120, 1.5),
        (date(2021, 1, 3), None, None),
        (date(2021, 1, 4), 1200, 2),
    ]
    assert valid_df.collect() == expected
    rejected_df = spark.read.parquet(
        f"{tmp_path}/typed/rejected/{schemas.STREAMS}.parquet"
    )
    assert column(
        rejected_df.where(f"{REJECTION_REASON_COLUMN} = 'bad_number'"),
        "number_of_streams",
        "artist_id",
    ) == ["1,200", "12.7"]
    assert (
        f"{schemas.STREAMS},bad_date,4"
        in Path(tmp_path, "typed", STATUS_FILE).read_text()
    )


def test_csv_in_single_line_mode_is_read_into_multiple_partitions(spark, tmp_path):
    Path(tmp_path, "large.csv").write_text(
        "artist_id,artist_name\n" + f"1,{'n' * 60}\n" * 50_000
    )
    df = read_csv_text(spark, f"{tmp_path}/large.csv", single_line=True)
    assert (
        df.count() == 50_000 and df.select(spark_partition_id()).distinct().count() > 1
    )


def test_read_opens_few_files_after_many_commits(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), bucket_by="id")
    table.commit(0, spark.range(200))
    unchanged_files = set(table.read().inputFiles()) - set(
        table.read(near=spark.range(1)).inputFiles()
    )
    for version in range(1, 41):
        table.commit(version, spark.range(1, numPartitions=1))

    read_calls = []
    original_read = versioned.read_document
    monkeypatch.setattr(
        versioned,
        "read_document",
        lambda *args: read_calls.append(args) or original_read(*args),
    )
    bucket_df = table.read(near=spark.range(1))
    assert (
        len(read_calls) == 1
        and len(bucket_df.inputFiles()) == 5
        and bucket_df.where("id = 0").count() == 41
    )
    assert (
        set(table.read().inputFiles()) - set(bucket_df.inputFiles()) == unchanged_files
        and len(unchanged_files) == 15
    )


@pytest.mark.parametrize("compact_after", [16, 2])
def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path, compact_after):
    table = VersionedTable(
        spark, str(tmp_path), ["key"], "key int, value string", compact_after
    )
    assert table.read().isEmpty()
    versions = [
        [(1, "a"), (1, "b"), (2, "c"), (3, "d")],
        [(1, "e")],
        [],
        [(2, "f"), (2, "f"), (4, "g")],
    ]
    for version, rows in enumerate(versions):
        assert table.commit(
            version, spark.createDataFrame(rows, "key int, value string")
        )
    assert column(table.read(), "value", "value") == ["d", "e", "f", "f", "g"]
    assert column(table.read(only=1), "value", "value") == ["e"]


def test_upsert_replaces_hot_key_rows_without_shuffle(spark, tmp_path, limits):
    limits(group_rows=10)
    schema = "value string, key int"
    table = VersionedTable(spark, str(tmp_path), ["key"], schema)
    unchanged_rows = [*[("old", 2)] * 30, ("old", 4), ("old", None)]
    updates = [*[("new", 1)] * 20, ("new", 3)]
    table.commit(
        0,
        spark.createDataFrame(
            [*[("old", 1)] * 40, ("old", 3), *unchanged_rows], schema
        ),
    )
    table.commit(1, spark.createDataFrame(updates, schema))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = physical_plan(table.read())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    hot_key_branch = plan[plan.index("\n   +- ", plan.index("Union")) :]
    assert "LeftSemi" in hot_key_branch and "hashpartitioning" not in hot_key_branch
    assert_same_rows(
        table.read(), spark.createDataFrame(unchanged_rows + updates, schema)
    )


def test_commits_are_atomic_and_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.commit(0, spark.range(2))
    with pytest.raises(Exception, match="stopped"):
        table.commit(
            1, spark.range(8).where(assert_true(col("id") < 7, "stopped").isNull())
        )
    assert not table.commit(0, spark.range(9))
    assert table.commit(1, spark.range(1))
    assert column(table.read(), "id", "id") == [0, 0, 1]


def test_parsed_csv_checkpoint_is_much_smaller_than_source(spark, tmp_path):
    def list_shared_files() -> set[Path]:
        return {
            Path(dirpath, name)
            for dirpath, _, filenames in os.walk(shared_dir)
            for name in filenames
        }

    shared_dir = storage.shared_folder(spark).removeprefix("file:")
    lines = (f'{index % 997},"Artist\n{index % 991}"\n' for index in range(100_000))
    csv_size = Path(tmp_path, "names.csv").write_text(
        "artist_id,artist_name\n" + "".join(lines)
    )
    existing_files = list_shared_files()
    df = read_csv_text(spark, f"{tmp_path}/names.csv")
    assert df.distinct().count() == 100_000
    assert (
        0
        < sum(path.stat().st_size for path in list_shared_files() - existing_files)
        < csv_size / 10
    )


def test_gzipped_and_uncompressed_csv_return_same_rows(spark, messy_dir, tmp_path):
    feed_df = spark.read.parquet(f"{messy_dir}/{schemas.STREAMS}.parquet")
    write_csv(feed_df, f"{tmp_path}/plain.csv")
    write_csv(feed_df, f"{tmp_path}/packed.csv", gzip=True)
    assert list(tmp_path.glob("packed.csv/*.csv.gz"))
    assert_same_rows(
        *(
            read_csv_text(spark, f"{tmp_path}/{name}.csv")
            for name in ("packed", "plain")
        )
    )
