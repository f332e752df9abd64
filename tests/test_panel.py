"""Tests for building, filling and refreshing the panel, feature selection and train/test splits."""

from __future__ import annotations

import json
from dataclasses import replace

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from crescendo.operators.features import (
    CUMULATIVE_OPTIONS,
    GROWTH_OPTIONS,
    LEAKY_CUMULATIVE_OPTIONS,
    FeatureOptions,
    derive_features,
    select_features,
)
from crescendo.operators.panel import STREAM_COLUMNS, build_panel
from crescendo.operators.series import Series
from crescendo.operators.splits import TimeSplit, split_by_time_boundaries
from crescendo.plans import panel_sql, streams_sql
from crescendo.plans.panel import load_panel, export_panel
from crescendo.plans.refresh import PanelStore, refresh_panel
from crescendo.sources import schemas
from crescendo.sources.feeds import read_feeds
from crescendo.sources.versioned import BUCKETS_SETTING, VersionedTable
from tests.compare import assert_same_rows, column, run_sql
from tests.tables import generate_dirty_tables, write_tables


@pytest.fixture(scope="module")
def panel(spark, messy_dir) -> Series:
    return load_panel(spark, messy_dir).checkpointed()


def test_build_panel_skips_missing_feeds_and_columns(spark, messy_dir, caplog):
    feeds = read_feeds(spark, messy_dir)
    partial_feeds = {
        schemas.STREAMS: feeds[schemas.STREAMS],
        schemas.ACCOUNTS: feeds[schemas.ACCOUNTS].select(
            "artist_id", "engagement_rate"
        ),
        schemas.TICKETS_L: feeds[schemas.TICKETS_L].select("artist_id", "start_date"),
        schemas.TICKETS_T: feeds[schemas.TICKETS_T].select("artist_id", "start_date"),
        schemas.MARKET_TICKETS_T: feeds[schemas.MARKET_TICKETS_T].drop("start_date"),
        schemas.MARKET_STREAMS: feeds[schemas.MARKET_STREAMS].drop("dma_id"),
    }
    panel_df = build_panel(partial_feeds).rows
    assert panel_df.columns == [*STREAM_COLUMNS, "engagement_rate"]
    assert set(column(panel_df, "artist_id")) == {1, 2, 3, 4, 5, 2**40}
    assert f"Skipping {schemas.MARKET_TICKETS_T}" in caplog.text


def test_export_writes_sorted_panel_and_top_artists(spark, messy_dir, tmp_path):
    panel_df = export_panel(spark, messy_dir, str(tmp_path), limit=3)
    csv_pdf = pd.concat(map(pd.read_csv, sorted(tmp_path.glob("panel.csv/part-*"))))
    assert list(csv_pdf) == panel_df.columns
    assert list(zip(csv_pdf["artist_id"], csv_pdf["seq"])) == sorted(
        panel_df.select("artist_id", "seq").collect()
    )
    lines = [
        line
        for part in sorted(tmp_path.glob("artists.json/part-*"))
        for line in part.read_text().splitlines()
    ]
    top_artist_ids = run_sql(
        f"FROM ({streams_sql.TOP_ARTISTS}) ORDER BY rank LIMIT 3", messy_dir
    )["artist_id"].to_pylist()
    assert [json.loads(line)["artist_id"] for line in lines] == top_artist_ids
    assert set(csv_pdf["artist_id"]) == set(top_artist_ids)


@pytest.mark.parametrize(
    ("options", "count"),
    [
        (GROWTH_OPTIONS, 74),
        (CUMULATIVE_OPTIONS, 71),
        (LEAKY_CUMULATIVE_OPTIONS, 74),
        (replace(CUMULATIVE_OPTIONS, lags=(1,), rolling_windows=(4,)), 31),
        (
            replace(
                CUMULATIVE_OPTIONS,
                lags=(1, 2, 4, 8),
                model_lags=(1, 2, 4),
                rolling_windows=(4, 8, 12),
            ),
            81,
        ),
        (replace(GROWTH_OPTIONS, lags=(3, 6)), 58),
        (
            replace(GROWTH_OPTIONS, rolling_columns="all", growth_columns=0),
            16 * (3 + 4),
        ),
        (
            replace(
                GROWTH_OPTIONS,
                key_words=("Following",),
                growth_words=("follow",),
                growth_columns="all",
            ),
            3 + 4 + 11 * 2,
        ),
        (replace(GROWTH_OPTIONS, exclude=(schemas.CUMULATIVE_STREAMS,)), 71),
    ],
)
def test_feature_counts(panel, options, count):
    features = select_features(panel, options).features
    assert len(features) == count
    assert not [feature for feature in features if options.target_col in feature]


@pytest.mark.parametrize(
    "options",
    [
        {"use_cumulative": True, "target_col": "st_num_tickets"},
        {"model_lags": (8,)},
        {"rolling_columns": -1},
    ],
)
def test_invalid_feature_options_are_rejected(options):
    with pytest.raises(ValueError):
        FeatureOptions(**options)


@pytest.mark.parametrize("group_rows", [None, 60])
def test_extra_measures_propagate_to_panel_and_can_be_target(
    spark, messy_dir, panel, limits, group_rows
):
    limits(group_rows=group_rows)
    feeds = read_feeds(spark, messy_dir)
    extra_exprs = {
        schemas.STREAMS: ["number_of_streams AS sales", "'x' AS `note.1`"],
        schemas.SOCIAL: ["max_following AS Sales"],
        schemas.TICKETS_L: ["st_num_tickets AS sales"],
        schemas.TICKETS_T: ["st_num_tickets AS sales"],
    }
    extended_panel = build_panel(
        {
            name: df.selectExpr("*", *extra_exprs.get(name, ()))
            for name, df in feeds.items()
        }
    )
    extended_df = extended_panel.checkpointed().rows
    assert_same_rows(
        extended_df.drop("sales", "note.1", "Sales_social", "sales_ticket"), panel.rows
    )
    matches_source = "sales <=> number_of_streams AND Sales_social <=> max_following AND sales_ticket <=> st_num_tickets"
    assert extended_df.where(f"NOT ({matches_source})").isEmpty()
    assert (
        "sales_lag1"
        in select_features(
            extended_panel, FeatureOptions(target_col="sales_ticket")
        ).features
    )


def test_target_falls_back_to_growth_without_cumulative_column(panel):
    non_cumulative = panel.transform(lambda df: df.drop(schemas.CUMULATIVE_STREAMS))
    assert select_features(non_cumulative, CUMULATIVE_OPTIONS) == select_features(
        non_cumulative, GROWTH_OPTIONS
    )


def test_lagged_features_do_not_leak_current_or_future_rows(panel):
    selection = select_features(panel, FeatureOptions(lag_growth=True))
    measures = panel.rows.drop("artist_id", "seq", "week", "week_date").columns
    perturbed_panel = panel.transform(
        lambda df: df.withColumns(
            {name: expr(f"IF(seq >= 15, 77, {name})") for name in measures}
        )
    )
    before_df, after_df = (
        derive_features(series, selection)
        .where("seq <= 15")
        .select("artist_id", "seq", *selection.features)
        for series in (panel, perturbed_panel)
    )
    assert_same_rows(after_df, before_df, tolerance=0)


@pytest.mark.parametrize(
    ("n_rows", "n_train"),
    [(585, 468), (875, 700), (465, 372), (1, 0), (10**15 + 4, 8 * 10**14 + 3)],
)
def test_train_split_is_80_percent_of_rows(n_rows, n_train):
    assert TimeSplit(n_rows).n_train == n_train


def test_last_fold_ends_at_train_boundary():
    assert TimeSplit(585).boundaries == [78, 156, 234, 312, 390, 468]
    assert not TimeSplit(7).folds


@pytest.mark.parametrize("group_rows", [None, 3])
def test_week_can_span_split_boundary(spark, limits, group_rows):
    limits(group_rows=group_rows)
    df = spark.createDataFrame(
        [(week, seq) for week in ("it's", "later") for seq in range(10, 15)],
        "week string, seq int",
    )
    split_df = split_by_time_boundaries(df, ["week", "seq"], n_folds=2).rows
    assert column(split_df, "block", "week", "seq") == [0, 0, 0, 0, 1, 1, 2, 2, 3, 3]
    assert column(split_df, "split", "week", "seq") == ["train"] * 8 + ["test"] * 2


def test_refresh_rewrites_only_changed_artists_and_recovers_from_failure(
    spark, messy_dir, tmp_path, monkeypatch
):
    initial_tables, late_tables = {}, {}
    for table, rows in generate_dirty_tables().items():
        late_mask = [
            row["artist_id"] in (2, 3) and index % 4 > 0
            for index, row in enumerate(rows)
        ]
        initial_tables[table] = [
            row for row, is_late in zip(rows, late_mask) if not is_late
        ]
        late_tables[table] = [row for row, is_late in zip(rows, late_mask) if is_late]
    first_dir = write_tables(tmp_path / "first", initial_tables)
    second_dir = write_tables(tmp_path / "second", late_tables)
    store_dir = f"{tmp_path}/store"
    assert (
        refresh_panel(spark, first_dir, store_dir)
        .where("artist_id IN (2, 3)")
        .isEmpty()
    )

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "commit", lambda *args, **kwargs: 1 / 0)
        refresh_panel(spark, second_dir, store_dir)
    for batch_dir in (second_dir, second_dir, first_dir):
        assert_same_rows(
            refresh_panel(spark, batch_dir, store_dir),
            run_sql(panel_sql.PANEL, messy_dir),
        )
    assert set(
        column(VersionedTable(spark, f"{store_dir}/panel").read(only=1), "artist_id")
    ) == {2, 3}


def test_new_feed_updates_all_stored_artists(spark, messy_dir, tmp_path):
    feeds = read_feeds(spark, messy_dir, [schemas.STREAMS, schemas.SOCIAL])
    feeds[schemas.SOCIAL] = feeds[schemas.SOCIAL].where("artist_id = 2")
    store = PanelStore(spark, str(tmp_path))
    for name, feed_df in feeds.items():
        store.apply(name, {name: feed_df})
    assert_same_rows(store.read(), build_panel(feeds).rows)


def test_redelivered_accounts_are_upserted(spark, messy_dir, tmp_path):
    feeds = read_feeds(spark, messy_dir, [schemas.STREAMS, schemas.ACCOUNTS])
    store = PanelStore(spark, str(tmp_path))
    store.apply("first", feeds)
    store.apply("same accounts", {schemas.ACCOUNTS: feeds[schemas.ACCOUNTS]})
    assert_same_rows(store.read(), build_panel(feeds).rows)

    accounts_df = feeds[schemas.ACCOUNTS].withColumn(
        "artist_id", expr("IF(account_id = 100, 4, artist_id)")
    )
    store.apply(
        "one changes hands", {schemas.ACCOUNTS: accounts_df.where("account_id = 100")}
    )
    assert_same_rows(
        store.read(), build_panel(feeds | {schemas.ACCOUNTS: accounts_df}).rows
    )


def test_batch_rows_are_written_once(spark, messy_dir, tmp_path):
    feeds = read_feeds(spark, messy_dir, [schemas.STREAMS])
    PanelStore(spark, str(tmp_path)).apply("first", feeds)
    footers = map(pq.read_metadata, tmp_path.rglob("part-*.parquet"))
    rows_written = sum(
        footer.num_rows for footer in footers if "platform_name" in footer.schema.names
    )
    assert rows_written == feeds[schemas.STREAMS].count()


def test_staged_rows_are_readable_after_bucket_count_changes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), bucket_by="id")
    spark.conf.set(BUCKETS_SETTING, 3)
    try:
        staged = table.stage(0, spark.range(20))
    finally:
        spark.conf.unset(BUCKETS_SETTING)
    assert table.version == -1 and table.commit(0, staged)
    assert set(column(table.read(near=spark.range(5)), "id", "id")) >= set(range(5))
