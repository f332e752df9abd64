"""Jobs that build the weekly panel from the feeds and export it."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from crescendo.operators.impute import INDICATOR_COLUMNS, flagged_counts, impute_panel
from crescendo.operators.panel import build_panel
from crescendo.operators.profile import summarise
from crescendo.operators.ranking import (
    MIN_HISTORY_ROWS,
    TOP_ARTISTS,
    order_by_streams_desc,
    select_eligible_artists,
)
from crescendo.operators.series import Series
from crescendo.operators.weeks import filter_platform_rows
from crescendo.plans.streams import ARTISTS_FILE, ROW_ID_COLUMNS
from crescendo.session import run_concurrently
from crescendo.sources import storage
from crescendo.sources.feeds import read_feeds
from crescendo.sources.schemas import ARTIST_FEEDS, STREAMS
from crescendo.sources.sinks import write_csv, write_json_lines

log = logging.getLogger(__name__)

PANEL_CSV = "panel.csv"


@dataclass(frozen=True)
class StudyDataset:
    """The artists selected for the study, with their stream totals and weekly panel."""

    artists: DataFrame
    panel: Series

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        data_dir: str,
        limit: int | None = None,
        min_weeks: int = MIN_HISTORY_ROWS,
    ) -> StudyDataset:
        """Load artists with at least ``min_weeks`` stream rows, optionally only the top ``limit`` by streams."""
        feeds = read_feeds(spark, data_dir)
        artists_df = select_eligible_artists(
            filter_platform_rows(feeds[STREAMS]), limit, min_weeks
        )
        return cls(
            artists_df,
            build_panel(feeds, min_weeks, None if limit is None else artists_df),
        )

    def write_artists(self, output_path: str) -> None:
        """Write the artists as JSON Lines, sorted by total streams descending."""
        write_json_lines(
            self.artists.orderBy(*order_by_streams_desc()),
            storage.join_path(output_path, ARTISTS_FILE),
        )


def load_panel(spark: SparkSession, data_dir: str) -> Series:
    """Build the panel for all artists that meet the minimum history length."""
    return build_panel(read_feeds(spark, data_dir))


def export_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int | None = None,
    min_weeks: int = MIN_HISTORY_ROWS,
) -> DataFrame:
    """Join the available feeds into the weekly panel, and write it as CSV sorted by artist and week.

    Only the streams feed is required. If ``limit`` is set, only the top ``limit`` artists by streams are included,
    and the artist list is also written as JSON Lines.
    """
    output_path = storage.output_folder(spark, output_dir, "panel")
    dataset = StudyDataset.load(spark, data_dir, limit, min_weeks)
    panel_df = dataset.panel.checkpointed().rows
    actions = [
        lambda: _write_panel_csv(panel_df, output_path, dataset.panel.tasks),
        lambda: log.info("The panel has %s", summarise(panel_df, panel_df.columns)),
    ]
    run_concurrently(
        *actions,
        *([] if limit is None else [lambda: dataset.write_artists(output_path)]),
    )
    return panel_df


def export_top_artists_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = TOP_ARTISTS,
    min_weeks: int = MIN_HISTORY_ROWS,
) -> DataFrame:
    """Export the weekly panel for the most streamed artists, which is the standard study dataset."""
    return export_panel(spark, data_dir, output_dir, limit, min_weeks)


def export_imputed_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the weekly panel with missing values imputed by column group, and write it as CSV."""
    panel = load_panel(spark, data_dir)
    columns = panel.short.columns
    flagged_df = impute_panel(panel, flag=columns).rows
    imputed_df = flagged_df.selectExpr(*columns)
    _, missing_counts = run_concurrently(
        lambda: _write_panel_csv(
            imputed_df,
            storage.output_folder(spark, output_dir, "filled_panel"),
            panel.tasks,
        ),
        lambda: flagged_counts(flagged_df, columns),
    )
    log.info(
        "Missing cells: %d before filling, %d after",
        *map(sum, zip(*missing_counts.values())),
    )
    return imputed_df


def missing_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three key panel measures after imputation, each with a missing value indicator."""
    panel = build_panel(read_feeds(spark, data_dir, ARTIST_FEEDS))
    measures = panel.transform(
        lambda df: df.select(*ROW_ID_COLUMNS, *INDICATOR_COLUMNS)
    )
    return impute_panel(measures, flag=INDICATOR_COLUMNS).rows


def _write_panel_csv(
    panel_df: DataFrame, output_path: str, num_partitions: int
) -> None:
    partitioned_df = panel_df.repartitionByRange(num_partitions, "artist_id", "seq")
    write_csv(
        partitioned_df.sortWithinPartitions("artist_id", "seq"),
        storage.join_path(output_path, PANEL_CSV),
    )
