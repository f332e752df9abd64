"""Test ticket forecasts and market recommendations on synthetic data where local streams drive demand."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from crescendo.plans import touring
from crescendo.plans.feeds_sql import dated_rows_sql
from crescendo.sources import schemas
from tests.brute_force import scores
from tests.compare import assert_same_rows, run_sql
from tests.tables import date_for_week, write_tables

WEEKS = 60
UNPLAYED, JUST_PLAYED, DEAR = 98, 99, 0


def generate_market_data() -> (
    tuple[dict[str, list[dict]], dict[tuple[int, int], float]]
):
    rng = random.Random(5)
    base_demand = {
        (artist, market): 10 ** rng.uniform(1, 3)
        for artist in range(12)
        for market in range(8)
    }
    base_demand |= {(0, UNPLAYED): 20_000, (0, JUST_PLAYED): 20_000}
    tables = {feed: [] for feed in (*schemas.MARKET_FEEDS, schemas.ACCOUNTS)}
    for (artist, market), demand in base_demand.items():
        key = {"artist_id": artist, "dma_id": market}
        for week in range(WEEKS):
            streams = int(100 * demand * rng.uniform(0.8, 1.2))
            tables[schemas.MARKET_STREAMS].append(
                {
                    **key,
                    "week_start_date": date_for_week(week),
                    "number_of_streams": streams,
                }
            )
        for week in {UNPLAYED: [], JUST_PLAYED: [WEEKS - 1]}.get(
            market, rng.sample(range(2, 50), 4)
        ):
            tickets = int(demand * rng.uniform(0.8, 1.2))
            sale = {
                **key,
                "start_date": date_for_week(week),
                "st_num_tickets": tickets,
                "st_order_value": tickets * (150.0 if market == DEAR else 50.0),
            }
            tables[
                rng.choice([schemas.MARKET_TICKETS_L, schemas.MARKET_TICKETS_T])
            ].append(sale)
    tables[schemas.ACCOUNTS] = [
        {
            "account_id": 1,
            "artist_id": 0,
            "num_followers": 1000,
            "engagement_rate": 0.1,
            "audience_credibility": 0.5,
        }
    ]
    return tables, base_demand


def run_forecast(spark, input_dir, tables) -> pd.DataFrame:
    forecast_df = touring.market_ticket_forecast(spark, write_tables(input_dir, tables))
    return forecast_df.orderBy("week", "artist_id", "dma_id").toPandas()


def test_forecast_is_accurate_without_future_data_leakage(spark, tmp_path):
    tables, _ = generate_market_data()
    forecast = run_forecast(spark, tmp_path / "plain", tables)
    holdout = forecast[forecast["split"] == "test"]
    assert scores(holdout["y_true"], holdout["y_pred"])["r2"] > 0.9

    for feed in schemas.MARKET_FEEDS:
        for row in tables[feed]:
            if row.get("start_date", row.get("week_start_date")) >= date_for_week(47):
                row.update(st_num_tickets=1, number_of_streams=1)
    altered = run_forecast(spark, tmp_path / "altered", tables)
    through_cutoff = (
        forecast["week"] <= f"{date.fromisoformat(date_for_week(47)):%G-W%V}"
    )
    assert not np.allclose(
        altered["y_true"][through_cutoff], forecast["y_true"][through_cutoff]
    )
    np.testing.assert_allclose(
        altered["y_pred"][through_cutoff], forecast["y_pred"][through_cutoff], rtol=1e-9
    )


def test_forecast_covers_every_sales_week_in_dirty_feeds(spark, messy_dir):
    feed_queries = (
        f"FROM {dated_rows_sql(feed, 'start_date')}"
        for feed in (schemas.MARKET_TICKETS_L, schemas.MARKET_TICKETS_T)
    )
    expected_sql = f"""
        SELECT artist_id, dma_id, week,
               IF(row_number() OVER (ORDER BY week, artist_id, dma_id) <= count(*) OVER () * 4 // 5, 'train', 'test')
               AS split, ln(1 + greatest(sum(st_num_tickets), 0)) AS y_true
        FROM ({" UNION ALL ".join(feed_queries)}) WHERE dma_id IS NOT NULL GROUP BY artist_id, dma_id, week"""
    forecast_df = touring.market_ticket_forecast(spark, messy_dir)
    assert_same_rows(forecast_df.drop("y_pred"), run_sql(expected_sql, messy_dir))
    assert np.isfinite(forecast_df.toPandas()["y_pred"]).all()


def test_recommendations_reflect_demand_price_and_listeners(spark, tmp_path):
    tables, base_demand = generate_market_data()
    recommendations = touring.touring_market_selection(
        spark, write_tables(tmp_path, tables), markets=3
    ).toPandas()
    assert sorted(zip(recommendations["artist_id"], recommendations["rank"])) == [
        (artist, rank) for artist in range(12) for rank in (1, 2, 3)
    ]
    assert JUST_PLAYED not in set(recommendations["dma_id"])

    top_markets = recommendations[recommendations["rank"] == 1].set_index("artist_id")
    assert top_markets["dma_id"][0] == UNPLAYED
    assert top_markets["local_fans"][0] == pytest.approx(
        50 * top_markets["listener_share"][0]
    )
    for artist in range(1, 12):
        revenue = {
            market: base_demand[artist, market] * (3 if market == DEAR else 1)
            for market in range(8)
        }
        assert revenue[top_markets["dma_id"][artist]] > 0.6 * max(revenue.values())
    played = recommendations[recommendations["dma_id"] != UNPLAYED]
    np.testing.assert_allclose(
        played["expected_price"], np.where(played["dma_id"] == DEAR, 150, 50), rtol=0.05
    )


def test_recommendations_fall_back_to_listeners_without_sales(spark, tmp_path):
    tables, base_demand = generate_market_data()
    tables |= {schemas.MARKET_TICKETS_L: [], schemas.MARKET_TICKETS_T: []}
    for row in touring.touring_market_selection(
        spark, write_tables(tmp_path, tables), markets=1
    ).collect():
        assert base_demand[row.artist_id, row.dma_id] > 0.9 * max(
            demand for key, demand in base_demand.items() if key[0] == row.artist_id
        )


def test_recommendations_ignore_outlier_dates_and_rows_after_as_of_week(
    spark, tmp_path
):
    tables, _ = generate_market_data()
    expected = touring.touring_market_selection(
        spark, write_tables(tmp_path, tables)
    ).toArrow()
    sale = {"artist_id": 1, "dma_id": 2, "st_num_tickets": 9}
    future_sales = [
        {**sale, "start_date": start} for start in (date_for_week(70), "9999-12-31")
    ]
    input_dir = write_tables(tmp_path, {schemas.MARKET_TICKETS_L: future_sales})
    assert_same_rows(touring.touring_market_selection(spark, input_dir), expected)

    future_streams = [
        {**row, "week_start_date": date_for_week(WEEKS)}
        for row in tables[schemas.MARKET_STREAMS][:200]
    ]
    write_tables(tmp_path, {schemas.MARKET_STREAMS: future_streams})
    assert_same_rows(
        touring.touring_market_selection(
            spark, input_dir, as_of_week=expected["as_of_week"][0].as_py()
        ),
        expected,
    )


def test_backtest_scores_past_recommendations_against_holdout_sales(spark, tmp_path):
    tables, base_demand = generate_market_data()
    input_dir = write_tables(tmp_path, tables)
    cutoff = WEEKS - 1 - 25
    backtest = touring.touring_market_backtest(
        spark, input_dir, markets=2, rest_weeks=0, held_out_weeks=25
    ).toPandas()
    week = f"{date.fromisoformat(date_for_week(cutoff)):%G-W%V}"
    recommendations = touring.touring_market_selection(
        spark, input_dir, markets=2, rest_weeks=0, as_of_week=week
    ).toPandas()
    assert (
        len(backtest.merge(recommendations, on=["artist_id", "rank", "dma_id"]))
        == len(backtest)
        == 24
    )

    sales = pd.DataFrame(
        tables[schemas.MARKET_TICKETS_L] + tables[schemas.MARKET_TICKETS_T]
    )
    holdout_tickets = (
        sales[sales["start_date"] > date_for_week(cutoff)]
        .groupby(["artist_id", "dma_id"])["st_num_tickets"]
        .sum()
    )
    for prefix in ("", "baseline_"):
        tickets = holdout_tickets.reindex(
            zip(backtest["artist_id"], backtest[f"{prefix}dma_id"]), fill_value=0
        )
        assert list(backtest[f"{prefix}tickets"]) == list(tickets)
        np.testing.assert_allclose(backtest[f"{prefix}hit_rate"], (tickets > 0).mean())
        np.testing.assert_allclose(
            backtest[f"{prefix}ticket_share"], tickets.sum() / holdout_tickets.sum()
        )
    for row in backtest[backtest["rank"] == 1].itertuples():
        max_demand = max(
            demand for key, demand in base_demand.items() if key[0] == row.artist_id
        )
        assert base_demand[row.artist_id, row.baseline_dma_id] > 0.9 * max_demand
