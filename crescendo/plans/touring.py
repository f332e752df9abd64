"""Jobs that forecast ticket demand by market and recommend touring markets."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, datediff, expr, lit

from crescendo.functions.numeric import total
from crescendo.operators.demand import (
    DEMAND_FEATURES,
    find_last_full_week,
    aggregate_market_streams,
    aggregate_market_sales,
    with_demand_features,
)
from crescendo.operators.frames import union_by_name, with_sql_columns
from crescendo.operators.ranking import top_k_per_group
from crescendo.operators.skew import LookupTable
from crescendo.operators.training import TrainingExamples, TrainingSet
from crescendo.operators.weeks import ARTIST, ARTIST_MARKET
from crescendo.plans.regression import fit_and_predict_all, create_standard_model
from crescendo.session import map_concurrently, run_concurrently
from crescendo.sources import storage
from crescendo.sources.feeds import read_table
from crescendo.sources.schemas import ACCOUNTS, MARKET_FEEDS
from crescendo.sources.sinks import write_json_document

RECOMMENDED_MARKETS = 5
LISTENER_WEIGHT = 0.3
COOLDOWN_WEEKS = 8
LISTENING_HALF_LIFE_WEEKS = 26
HOLDOUT_WEEKS = 52

# Smoothing strength: at this ticket count, the observed price and its prior have equal weight.
PRICE_PRIOR_TICKETS = 20


def market_ticket_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast log ticket sales per artist, market and week from historical sales and market-level streams."""
    sales, streams = _load_sales_and_streams(spark, data_dir)
    played_markets = LookupTable(sales.select(*ARTIST_MARKET).distinct(), ARTIST_MARKET)
    weekly_streams = storage.checkpoint(
        aggregate_market_streams(played_markets.join(streams, "left_semi"))
    )
    training = TrainingSet.prepare(
        with_demand_features(sales, weekly_streams),
        "demand",
        DEMAND_FEATURES,
        outlier_method="none",
        n_folds=0,
        order=["week", *ARTIST_MARKET],
    )
    return fit_and_predict_all(
        create_standard_model("ridge_regression"),
        training,
        output_dir,
        keys=[*ARTIST_MARKET, "week"],
    )


def touring_market_selection(
    spark: SparkSession,
    data_dir: str,
    markets: int = RECOMMENDED_MARKETS,
    listener_weight: float = LISTENER_WEIGHT,
    rest_weeks: int = COOLDOWN_WEEKS,
    as_of_week: str | None = None,
) -> DataFrame:
    """Recommend the top markets for each artist to play in the week after ``as_of_week``.

    ``as_of_week`` uses the format ``YYYY-Www`` and defaults to the last full week in the data. Later rows are ignored.

    Candidates are the markets where the artist has listeners or has sold tickets, excluding those played in the last
    ``rest_weeks``. A candidate's score is a weighted average of its share of the artist's expected revenue (forecast
    tickets times expected price) and ``listener_share``, its share of the artist's time-decayed streams.
    ``local_fans`` is ``listener_share`` times the artist's credible, engaged followers.
    """
    sales, weekly_streams, as_of = _history(spark, data_dir, as_of_week)
    scored = _score_markets(
        spark, data_dir, sales, weekly_streams, as_of, listener_weight, rest_weeks
    )
    return _select_top_markets(scored, F.round("score", 12), markets).selectExpr(
        *ARTIST_MARKET,
        "rank",
        "score",
        "expected_tickets",
        "expected_price",
        "expected_revenue",
        "streams",
        "listener_share",
        "listener_share * fans AS local_fans",
        "last_played",
        f"'{as_of:%G-W%V}' AS as_of_week",
    )


def touring_market_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    markets: int = RECOMMENDED_MARKETS,
    listener_weight: float = LISTENER_WEIGHT,
    rest_weeks: int = COOLDOWN_WEEKS,
    as_of_week: str | None = None,
    held_out_weeks: int = HOLDOUT_WEEKS,
) -> DataFrame:
    """Backtest market recommendations and a streams-only baseline against holdout ticket sales.

    Returns one row per artist and rank, for artists who sold tickets in the holdout period (one year by default).
    ``hit_rate`` is the fraction of rows whose market had ticket sales, and ``ticket_share`` is the fraction of these
    artists' tickets sold in the recommended markets. Both metrics are also written to ``backtest.json``.
    """
    sales, weekly_streams, as_of = _history(spark, data_dir, as_of_week)
    cutoff = as_of - timedelta(weeks=held_out_weeks)
    scored = storage.checkpoint(
        _score_markets(
            spark, data_dir, sales, weekly_streams, cutoff, listener_weight, rest_weeks
        )
    )
    holdout_sales = sales.where((col("monday") > cutoff) & (col("monday") <= as_of))
    actuals = holdout_sales.groupBy(*ARTIST_MARKET).agg(total("tickets"))
    touring_artists = (
        actuals.groupBy(*ARTIST)
        .agg(F.sum("tickets").alias("all_tickets"))
        .where("all_tickets > 0")
    )

    def evaluate_ranking(score: Column, prefix: str) -> DataFrame:
        ranked = (
            _select_top_markets(scored, score, markets)
            .select(*ARTIST_MARKET, "rank")
            .join(actuals, list(ARTIST_MARKET), "left")
        )
        return ranked.selectExpr(
            *ARTIST,
            "rank",
            f"dma_id AS {prefix}dma_id",
            f"coalesce(tickets, 0) AS {prefix}tickets",
        )

    comparison = evaluate_ranking(F.round("score", 12), "").join(
        evaluate_ranking(col("streams"), "baseline_"), [*ARTIST, "rank"]
    )
    results = storage.checkpoint(comparison.join(touring_artists, list(ARTIST)))
    metric_templates = {
        "hit_rate": "avg(double({}tickets > 0))",
        "ticket_share": "try_divide(sum({}tickets), sum(all_tickets) FILTER (WHERE rank = 1))",
    }
    prefixes = ("", "baseline_")
    metric_exprs = (
        f"{sql.format(prefix)} AS {prefix}{name}"
        for prefix in prefixes
        for name, sql in metric_templates.items()
    )
    metrics = results.selectExpr(*metric_exprs).first().asDict()
    write_json_document(
        spark,
        storage.join_path(
            storage.output_folder(spark, output_dir, "backtest"), "backtest.json"
        ),
        metrics,
    )
    results = results.withColumns(
        {name: lit(value).cast("double") for name, value in metrics.items()}
    )
    columns = [
        prefix + name
        for prefix in prefixes
        for name in ("dma_id", "tickets", *metric_templates)
    ]
    return results.select(*ARTIST, "rank", *columns)


def _history(
    spark: SparkSession, data_dir: str, as_of_week: str | None
) -> tuple[DataFrame, DataFrame, date]:
    """Return weekly sales by market, weekly streams by market and the Monday of the as-of week."""
    sales, streams = _load_sales_and_streams(spark, data_dir)
    weekly_streams = storage.checkpoint(aggregate_market_streams(streams))
    as_of = (
        date.fromisoformat(f"{as_of_week}-1")
        if as_of_week
        else find_last_full_week(union_by_name([sales, weekly_streams]))
    )
    # The fallback date is arbitrary: empty input gives an empty result for any week.
    return sales, weekly_streams, as_of or date.fromisocalendar(2000, 1, 1)


def _select_top_markets(
    candidates: DataFrame, score: Column, markets: int
) -> DataFrame:
    return top_k_per_group(candidates, ARTIST, [score.desc(), asc("dma_id")], markets)


def _score_markets(
    spark: SparkSession,
    data_dir: str,
    sales: DataFrame,
    weekly_streams: DataFrame,
    as_of: date,
    listener_weight: float,
    rest_weeks: int,
) -> DataFrame:
    """Score each artist's candidate markets using only the weeks up to and including ``as_of``."""
    sales, weekly_streams = (
        df.where(col("monday") <= as_of) for df in (sales, weekly_streams)
    )
    history = union_by_name([sales, weekly_streams])
    show_week = as_of + timedelta(weeks=1)
    artist_markets, fans = run_concurrently(
        lambda: _aggregate_artist_markets(history, show_week),
        lambda: _load_engaged_fans(spark, data_dir),
    )

    cooldown_elapsed = coalesce(
        col("last_played") < show_week - timedelta(weeks=rest_weeks), lit(True)
    )
    shows = artist_markets.where(cooldown_elapsed).select(
        *ARTIST_MARKET, lit(show_week).alias("monday")
    )
    tickets, prices = run_concurrently(
        lambda: _predict_ticket_sales(sales, weekly_streams, shows, fans),
        lambda: _with_expected_price(artist_markets),
    )
    revenue = expr("coalesce(expected_tickets * expected_price, 0)")
    candidates = storage.checkpoint(
        prices.join(tickets, list(ARTIST_MARKET)).withColumn(
            "expected_revenue", revenue
        )
    )

    revenue_totals = LookupTable(
        candidates.groupBy(*ARTIST).agg(F.sum("expected_revenue").alias("all_revenue")),
        ARTIST,
    )
    revenue_share = expr("coalesce(try_divide(expected_revenue, all_revenue), 0)")
    return revenue_totals.join(candidates).withColumn(
        "score",
        (1 - listener_weight) * revenue_share + listener_weight * col("listener_share"),
    )


def _load_sales_and_streams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    streams, *ticket_feeds = map_concurrently(
        lambda feed: read_table(spark, data_dir, feed), MARKET_FEEDS
    )
    return storage.checkpoint(aggregate_market_sales(ticket_feeds)), streams


def _aggregate_artist_markets(history: DataFrame, show_week: date) -> DataFrame:
    """Aggregate priced sales, total and time-decayed streams, and the last week played per artist and market."""
    decay_weight = F.pow(
        0.5, datediff(lit(show_week), "monday") / (7 * LISTENING_HALF_LIFE_WEEKS)
    )
    totals = history.groupBy(*ARTIST_MARKET).agg(
        total("revenue"),
        total("priced_tickets"),
        total("streams"),
        coalesce(F.sum(col("streams") * decay_weight), lit(0.0)).alias("listening"),
        expr("max(IF(demand IS NULL, NULL, monday)) AS last_played"),
    )
    return storage.checkpoint(totals)


def _load_engaged_fans(spark: SparkSession, data_dir: str) -> LookupTable:
    accounts = read_table(spark, data_dir, ACCOUNTS).where("artist_id IS NOT NULL")
    fans = accounts.selectExpr(
        "artist_id",
        "num_followers * engagement_rate * coalesce(audience_credibility, 1) AS fans",
    )
    return LookupTable(
        fans.where("fans >= 0").groupBy(*ARTIST).agg(total("fans")), ARTIST
    )


def _predict_ticket_sales(
    sales: DataFrame, weekly_streams: DataFrame, shows: DataFrame, fans: LookupTable
) -> DataFrame:
    """Fit the demand model on all historical sales and predict ticket sales for the candidate shows."""
    audience_features = {
        "has_account": "double(fans IS NOT NULL)",
        "audience": "coalesce(log1p(fans), 0)",
    }
    features_df = with_sql_columns(
        fans.join(
            with_demand_features(union_by_name([sales, shows]), weekly_streams), "left"
        ),
        audience_features,
    )
    train = TrainingExamples(
        features_df.where("demand IS NOT NULL"),
        [*DEMAND_FEATURES, *audience_features],
        "demand",
    )
    forecast_df = features_df.where("demand IS NULL")
    forecast_df = (
        create_standard_model("ridge_regression").fit(train).predict(forecast_df)
        if train.n
        else forecast_df.withColumn("y_pred", lit(0.0))
    )
    return forecast_df.selectExpr(
        *ARTIST_MARKET, "fans", "expm1(greatest(y_pred, 0)) AS expected_tickets"
    )


def _with_expected_price(artist_markets: DataFrame) -> DataFrame:
    """Add ``listener_share`` and ``expected_price``.

    Each market's price is smoothed toward the global average. An artist's price in a market is smoothed toward the
    market price times the artist's premium across all markets. In both cases, the observed price gains weight over
    the prior as the ticket count grows.
    """

    def smooth_toward(prior: Column) -> Column:
        return (col("revenue") + PRICE_PRIOR_TICKETS * prior) / (
            col("priced_tickets") + PRICE_PRIOR_TICKETS
        )

    global_price = lit(
        artist_markets.selectExpr(
            "try_divide(sum(revenue), sum(priced_tickets))"
        ).first()[0]
    ).cast("double")
    market_totals = artist_markets.groupBy("dma_id").agg(
        total("revenue"), total("priced_tickets")
    )
    priced_df = LookupTable(
        market_totals.select(
            "dma_id", smooth_toward(global_price).alias("market_price")
        ),
        ["dma_id"],
    ).join(artist_markets)
    artist_totals = priced_df.groupBy(*ARTIST).agg(
        F.sum(col("revenue") / col("market_price")).alias("revenue"),
        total("priced_tickets"),
        total("listening"),
    )
    premiums = artist_totals.select(
        *ARTIST,
        smooth_toward(lit(1.0)).alias("premium"),
        col("listening").alias("all_listening"),
    )
    price = smooth_toward(expr("premium * market_price"))
    share = expr("coalesce(try_divide(listening, all_listening), 0)")
    return (
        LookupTable(premiums, ARTIST)
        .join(priced_df)
        .withColumns({"expected_price": price, "listener_share": share})
    )
