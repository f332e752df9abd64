"""Unsupervised learning jobs: audience dimensionality reduction and artist clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, greatest, isnotnull, lit, log1p

from crescendo.models.base import SEED
from crescendo.models.clustering import with_clusters
from crescendo.operators.ranking import MIN_HISTORY_ROWS
from crescendo.operators.scaling import with_principal_components
from crescendo.plans.streams import growth_rates
from crescendo.sources.feeds import read_table
from crescendo.sources.schemas import ACCOUNTS, AUDIENCE_COUNTS, STREAM_COUNT

COMPONENTS = 3
COHORTS = 5


def audience_components(
    spark: SparkSession, data_dir: str, components: int = COMPONENTS
) -> DataFrame:
    """Reduce each account's 20 strongly correlated audience counts to their principal components."""
    accounts_df = read_table(spark, data_dir, ACCOUNTS).selectExpr(
        "account_id", *AUDIENCE_COUNTS
    )
    return with_principal_components(accounts_df, AUDIENCE_COUNTS, components).drop(
        *AUDIENCE_COUNTS
    )


def artist_cohorts(
    spark: SparkSession, data_dir: str, cohorts: int = COHORTS, seed: int = SEED
) -> DataFrame:
    """Cluster artists with enough history by popularity and momentum. Cohort 1 is the most popular."""
    artist_stats_df = (
        growth_rates(spark, data_dir)
        .groupBy("artist_id")
        .agg(
            count("*").alias("n_rows"),
            log1p(greatest(avg(STREAM_COUNT), lit(0.0))).alias("popularity"),
            avg("growth_1w").alias("momentum"),
        )
    )
    eligible_df = artist_stats_df.where(
        (col("n_rows") >= MIN_HISTORY_ROWS) & isnotnull("momentum")
    ).drop("n_rows")
    return with_clusters(
        eligible_df, ["popularity", "momentum"], cohorts, "cohort", seed
    )
