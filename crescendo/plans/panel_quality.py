"""Data quality jobs that report completeness and summary statistics for the weekly panel."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crescendo.functions.numeric import percentage, total
from crescendo.operators.features import get_measure_columns
from crescendo.operators.frames import get_existing_columns, union_by_name
from crescendo.operators.impute import COLUMN_GROUPS, flagged_counts, impute_panel
from crescendo.operators.panel import build_panel
from crescendo.operators.profile import approx_describe, describe, summarise
from crescendo.operators.series import Series
from crescendo.operators.weeks import ARTIST, ARTIST_WEEK, find_date_column, dated_rows
from crescendo.plans.panel import load_panel
from crescendo.sources.feeds import read_feeds
from crescendo.sources.schemas import ARTIST_FEEDS, TICKET_SOURCES
from crescendo.sources.sinks import records_to_dataframe
from crescendo.sources.storage import checkpoint


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing value counts and percentages per column, along with the panel's size and week range."""
    panel_df = load_panel(spark, data_dir).rows
    summary = summarise(panel_df, panel_df.drop("seq").columns)
    return records_to_dataframe(
        spark,
        (
            {
                "column_name": column,
                "n_missing": count,
                "missing_pct": summary.missing_pct(column),
                **asdict(summary),
            }
            for column, count in summary.missing.items()
        ),
        "column_name string, n_missing bigint, missing_pct double, n_rows bigint, n_artists bigint, n_weeks bigint, "
        "first_week string, last_week string",
    )


def describe_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each panel measure."""
    panel = load_panel(spark, data_dir)
    measure_columns = get_measure_columns(panel)
    return describe(
        checkpoint(panel.rows.selectExpr(*measure_columns)), measure_columns
    )


def approx_describe_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and distinct count of each measure in one pass, without materialising the panel."""
    panel = load_panel(spark, data_dir)
    return approx_describe(panel.rows, get_measure_columns(panel))


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the panel's missing value counts before and after imputation, by column group."""
    panel = load_panel(spark, data_dir)
    columns = panel.short.columns
    missing_counts = flagged_counts(impute_panel(panel, flag=columns).rows, columns)
    groups = {
        name: get_existing_columns(panel.short, group_columns)
        for name, group_columns in COLUMN_GROUPS.items()
    }
    groups["other"] = [
        column
        for column in columns
        if not any(column in group_columns for group_columns in COLUMN_GROUPS.values())
    ]
    groups["all"] = columns
    report_df = records_to_dataframe(
        spark,
        (
            {
                "column_group": name,
                "columns_with_gaps": sum(
                    missing_counts[column][0] > 0 for column in group_columns
                ),
                "missing_before": sum(
                    missing_counts[column][0] for column in group_columns
                ),
                "missing_after": sum(
                    missing_counts[column][1] for column in group_columns
                ),
            }
            for name, group_columns in groups.items()
        ),
        "column_group string, columns_with_gaps bigint, missing_before bigint, missing_after bigint",
    )
    return report_df.withColumn(
        "reduction_pct",
        percentage(F.expr("missing_before - missing_after"), col("missing_before")),
    )


def ticket_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ticket feeds' join coverage of the panel's artists, weeks and rows.

    Both sides are aggregated to one row per artist and week. Each artist is counted only on its first row, so
    every distinct count can be computed as a sum.
    """
    feeds = read_feeds(spark, data_dir, ARTIST_FEEDS)
    ticket_dfs = [
        dated_rows(feeds[name])
        for name in TICKET_SOURCES.values()
        if name in feeds and find_date_column(feeds[name])
    ]
    combined_df = union_by_name(
        [
            build_panel(feeds).rows.selectExpr(
                *ARTIST_WEEK, "1 AS n_panel", "false AS sold"
            ),
            *(
                df.selectExpr(*ARTIST_WEEK, "0 AS n_panel", "true AS sold")
                for df in ticket_dfs
            ),
        ]
    )
    artist_week_df = combined_df.groupBy(*ARTIST_WEEK).agg(
        total("n_panel"), F.max("sold").alias("sold")
    )
    artist_series = Series.periodic(artist_week_df, ARTIST, "week").with_totals(
        {"in_panel": "max(n_panel > 0)", "sells": "max(sold)"}
    )
    count_exprs = {
        "ticket_rows": "count_if(sold)",
        "ticket_artists": "count_if(seq = 1 AND sells)",
        "panel_rows": "sum(n_panel)",
        "panel_artists": "count_if(seq = 1 AND in_panel)",
        "panel_weeks": "int(max(n_panel > 0))",
        "overlap_artists": "count_if(seq = 1 AND sells AND in_panel)",
        "kept_ticket_rows": "count_if(sold AND in_panel)",
        "overlap_weeks": "int(max(n_panel > 0) AND max(sold AND in_panel))",
        "rows_with_tickets": "sum(IF(sold, n_panel, 0))",
    }
    weekly_counts_df = artist_series.rows.groupBy("week").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items())
    )
    coverage_pct = percentage(col("rows_with_tickets"), col("panel_rows"))
    return weekly_counts_df.agg(*map(total, count_exprs)).withColumn(
        "pct_with_tickets", coverage_pct
    )
