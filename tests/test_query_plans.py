"""Regression tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import pytest

from crescendo.operators.features import derive_features, select_features
from crescendo.plans import followers, markets, streams, tickets
from crescendo.plans.panel import load_panel
from tests.compare import physical_plan


@pytest.mark.parametrize(
    "job",
    [
        streams.momentum_features,
        streams.horizon_targets,
        followers.rolling_features,
        markets.market_series_features,
        tickets.ticket_feeds_merge,
    ],
)
def test_job_shuffles_once_and_prunes_unused_columns(spark, data_dir, job):
    plan = physical_plan(job(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert "IsNotNull(artist_id)" in plan
    assert "artist_name" not in plan and "Python" not in plan


def test_panel_shuffles_streams_feed_once(spark, data_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = physical_plan(load_panel(spark, data_dir).rows)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    downstream_plan, first_scan = plan.split("FileScan")[:2]
    assert "number_of_streams" in first_scan.splitlines()[0]
    assert (
        downstream_plan.count("SortMergeJoin"),
        downstream_plan.count("Exchange"),
    ) == (4, 1)


def test_all_features_share_one_shuffle_and_one_sort(spark, data_dir):
    panel = load_panel(spark, data_dir).checkpointed()
    plan = physical_plan(derive_features(panel, select_features(panel)))
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Window [")) == (
        1,
        1,
        2,
    )


@pytest.mark.parametrize(
    "job", [markets.market_top_artists, tickets.ticket_weeks_dedup]
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, job):
    limit_nodes = [
        line
        for line in physical_plan(job(spark, data_dir)).splitlines()
        if "WindowGroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limit_nodes)
