"""Tables too large for the session's shuffle partition count get more partitions, with the same results."""

from __future__ import annotations

from crescendo.operators.demand import aggregate_market_streams, with_demand_features
from crescendo.operators.features import derive_features, select_features
from crescendo.operators.series import Series
from crescendo.operators.weeks import filter_platform_rows
from crescendo.plans import markets, panel, panel_sql
from crescendo.sources.feeds import read_table
from crescendo.sources.schemas import STREAMS
from tests.compare import assert_same_rows, run_sql


def test_market_series_partitions_scale_with_input_size(spark, messy_dir, task_bytes):
    expected = markets.market_series_features(spark, messy_dir).toArrow()
    task_bytes(5 * expected.num_rows)
    result_df = markets.market_series_features(spark, messy_dir)
    assert result_df.rdd.getNumPartitions() == 13
    assert_same_rows(result_df, expected)


def test_demand_feature_partitions_scale_with_input_size(spark, task_bytes):
    weeks_df = spark.range(1300).selectExpr(
        "id AS artist_id", "1L AS dma_id", "date'2024-01-01' AS monday"
    )
    sales_df = weeks_df.where("artist_id < 100").selectExpr(
        "artist_id", "dma_id", "monday + 7 AS monday", "1D AS demand"
    )
    task_bytes(10_000)
    result_df = with_demand_features(
        sales_df, weeks_df.selectExpr("*", "artist_id AS streams")
    )
    assert result_df.rdd.getNumPartitions() == 12
    assert result_df.where("last_listening = log1p(artist_id)").count() == 100


def count_stream_rows(spark, input_dir: str) -> int:
    return filter_platform_rows(read_table(spark, input_dir, STREAMS)).count()


def test_imputed_panel_export_partitions_scale_with_input_size(
    spark, messy_dir, tmp_path, task_bytes
):
    n_rows = run_sql(panel_sql.PANEL, messy_dir).num_rows
    task_bytes(20 * count_stream_rows(spark, messy_dir))
    panel.export_imputed_panel(spark, messy_dir, str(tmp_path))
    part_files = sorted(tmp_path.glob(f"{panel.PANEL_CSV}/part-*"))
    keys = [
        tuple(map(int, line.split(",")[:2]))
        for path in part_files
        for line in path.read_text().splitlines()[1:]
    ]
    assert len(part_files) > 8 and len(keys) == n_rows and keys == sorted(keys)


def test_stored_panel_feature_partitions_scale_with_input_size(spark, task_bytes):
    panel_df = spark.range(1000).selectExpr(
        "id DIV 10 AS artist_id", "id % 10 + 1 AS seq", "5L AS number_of_streams"
    )
    task_bytes(4_000)
    series = Series.numbered(panel_df, ["artist_id"])
    result_df = derive_features(series, select_features(series))
    assert result_df.rdd.getNumPartitions() == 14
    assert result_df.where("number_of_streams_target = 0").count() == 900


def test_market_stream_aggregation_partitions_scale_with_input_size(spark, task_bytes):
    feed_df = spark.range(1000).selectExpr(
        "id DIV 2 AS artist_id",
        "id DIV 100 AS dma_id",
        "'2024-01-02' AS week_start_date",
        "3L AS number_of_streams",
    )
    task_bytes(4_000)
    result_df = aggregate_market_streams(feed_df)
    assert result_df.rdd.getNumPartitions() == 16
    assert result_df.where("streams = 6").count() == 500
