"""Jobs that process the weekly resale ticket feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crescendo.operators.encoding import encode_category
from crescendo.operators.scaling import fit_quantile_scalings
from crescendo.operators.splits import split_by_global_sort
from crescendo.operators.tickets import deduplicate_ticket_records, merge_ticket_feeds
from crescendo.sources.feeds import read_table, read_tables
from crescendo.sources.schemas import TICKET_SALES, TICKET_SOURCES, TICKETS_L


def ticket_feeds_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both ticket feeds, summing their measures per artist and ISO week."""
    return merge_ticket_feeds(
        read_tables(spark, data_dir, TICKET_SOURCES).values()
    ).drop("monday")


def ticket_weeks_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ticket records by artist and week, taking all values from the first record."""
    return deduplicate_ticket_records(read_tables(spark, data_dir, TICKET_SOURCES))


def minmax_robust_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply min-max and robust scaling to weekly ticket sales, fitting both on the earliest 80% of rows."""
    sales = merge_ticket_feeds(
        read_tables(spark, data_dir, TICKET_SOURCES).values(), TICKET_SALES
    )
    df, _ = split_by_global_sort(sales, ["week", "artist_id"], n_folds=0)
    scalers = fit_quantile_scalings(df.where("split = 'train'"), TICKET_SALES)
    for method, scaler in scalers.items():
        df = scaler.apply(df, f"_{method}")
    return df.select(
        "artist_id",
        "week",
        "split",
        *(f"{column}_{method}" for column in TICKET_SALES for method in scalers),
    )


def genre_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode and one-hot encode the genre of each ticket row."""
    genres = read_table(spark, data_dir, TICKETS_L).select(
        "artist_id", "start_date", "genre"
    )
    return encode_category(genres, "genre", "genre_code", "one_hot")
