"""Incrementally refresh a stored panel, one delivery at a time."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from itertools import count, takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from crescendo.operators.frames import union_by_name
from crescendo.operators.panel import build_panel
from crescendo.operators.ranking import MIN_HISTORY_ROWS
from crescendo.operators.reach import has_market_columns, build_market_bitmaps
from crescendo.operators.weeks import ARTIST
from crescendo.session import map_concurrently
from crescendo.sources import storage
from crescendo.sources.feeds import read_feeds
from crescendo.sources.schemas import ACCOUNTS, MARKET_FEEDS, STREAMS
from crescendo.sources.sinks import (
    read_document,
    records_to_dataframe,
    write_json_document,
    write_parquet,
)
from crescendo.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

# Text columns that account for most of a feed's size and are not used by the panel.
UNUSED_COLUMNS = ("artist_name", "dma_name", "week_end_date", "end_date")


class PanelStore:
    """Storage for all delivered feed rows, bucketed by artist, and the panel built from them.

    A late-arriving row changes an artist's subsequent running totals and row numbers, and can make the artist
    newly eligible. A refresh therefore rebuilds the full history of each affected artist, reading only their
    buckets, and leaves all other artists unchanged. Weekly rows are appended, while accounts are upserted.
    A delivery is durable once its manifest is written under ``receipts``, and every later step is idempotent;
    to recover from an interruption, apply the delivery again.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_weeks: int = MIN_HISTORY_ROWS
    ):
        self._spark = spark
        self._folder = folder
        self._min_weeks = min_weeks
        self._panel = VersionedTable(spark, storage.join_path(folder, "panel"), ARTIST)

    def read(self) -> DataFrame:
        """Read the stored panel."""
        return self._panel.read()

    def apply(self, delivery_id: str, feeds: Mapping[str, DataFrame]) -> None:
        """Merge a delivery's feeds, keyed by table name, into the panel. Idempotent for a given ``delivery_id``."""
        panel_version = self._panel.version
        known_columns = (
            self._receipt(panel_version)["columns"] if panel_version >= 0 else {}
        )
        pending = list(takewhile(bool, map(self._receipt, count(panel_version + 1))))
        is_pending = any(manifest["delivery"] == delivery_id for manifest in pending)
        if not is_pending and not storage.exists(self._spark, self._stamp(delivery_id)):
            columns = pending[-1]["columns"] if pending else known_columns
            if not feeds or STREAMS not in {*feeds, *columns}:
                raise ValueError(
                    f"A delivery needs at least one feed, and the first one needs {STREAMS}"
                )
            pending.append(
                self._land(
                    panel_version + len(pending) + 1, delivery_id, feeds, columns
                )
            )
        if pending:
            # A new feed or column affects every artist, so it requires a full rebuild.
            self._merge(pending, rebuild=pending[-1]["columns"] != known_columns)
        else:
            log.info("Delivery %s is already in the panel", delivery_id)

    def _merge(self, pending: Sequence[Mapping[str, Any]], rebuild: bool) -> None:
        tables = {
            feed: self._table(feed, columns)
            for feed, columns in pending[-1]["columns"].items()
        }

        def commit_feed(feed: str) -> None:
            for manifest in pending:
                if feed in manifest["feeds"]:
                    # Legacy stores hold a plain copy of each delivery instead of staged files.
                    batch = (
                        manifest["staged"][feed]
                        if "staged" in manifest
                        else self._landed(manifest, feed)
                    )
                    tables[feed].commit(manifest["number"], batch)

        map_concurrently(commit_feed, tables)
        for manifest in pending:
            storage.write_text(
                self._spark, self._stamp(manifest["delivery"]), str(manifest["number"])
            )
        affected_artists_df = None
        if not rebuild:
            affected_artists_df = storage.checkpoint(
                union_by_name(
                    self._landed(manifest, "artists") for manifest in pending
                ).distinct()
            )
        feed_dfs = map_concurrently(
            lambda feed: tables[feed].read(
                near=None if feed == ACCOUNTS else affected_artists_df
            ),
            tables,
        )
        panel = build_panel(
            dict(zip(tables, feed_dfs)), self._min_weeks, affected_artists_df
        )
        self._panel.commit(pending[-1]["number"], panel.rows, snapshot=rebuild)

    def _land(
        self,
        version: int,
        delivery_id: str,
        feeds: Mapping[str, DataFrame],
        known_columns: Mapping[str, list[str]],
    ) -> dict[str, Any]:
        """Stage a delivery in the feed tables, record the affected artists, and then write its manifest."""
        feeds, delivery_dir = _prune_and_reduce_feeds(feeds), storage.join_path(
            "deliveries", storage.unique_name(str(version))
        )
        columns = {
            **known_columns,
            **{
                feed: sorted({*known_columns.get(feed, ()), *df.columns})
                for feed, df in feeds.items()
            },
        }
        manifest = {
            "number": version,
            "delivery": delivery_id,
            "folder": delivery_dir,
            "feeds": list(feeds),
            "columns": columns,
        }
        tables = {feed: self._table(feed, columns[feed]) for feed in feeds}
        manifest["staged"] = dict(
            zip(
                feeds,
                map_concurrently(
                    lambda feed: tables[feed].stage(version, feeds[feed]), feeds
                ),
            )
        )
        affected_dfs = [
            tables[feed].read_staged(staged)
            for feed, staged in manifest["staged"].items()
        ]
        if "account_id" in known_columns.get(ACCOUNTS, ()) and ACCOUNTS in feeds:
            # An account may have been reassigned, in which case its previous artist is also affected.
            existing_accounts_df = self._table(ACCOUNTS, known_columns[ACCOUNTS]).read(
                near=feeds[ACCOUNTS]
            )
            affected_dfs.append(
                existing_accounts_df.join(feeds[ACCOUNTS], "account_id", "left_semi")
            )
        empty_df = records_to_dataframe(self._spark, [], "artist_id bigint")
        affected_artists_df = union_by_name(
            df.select(*ARTIST) for df in (empty_df, *affected_dfs)
        ).distinct()
        write_parquet(
            affected_artists_df,
            storage.join_path(self._folder, delivery_dir, "artists"),
        )
        write_json_document(self._spark, self._receipt_path(version), manifest)
        return manifest

    def _landed(self, manifest: Mapping[str, Any], table_name: str) -> DataFrame:
        return self._spark.read.parquet(
            storage.join_path(self._folder, manifest["folder"], table_name)
        )

    def _table(self, feed: str, columns: Sequence[str]) -> VersionedTable:
        folder = storage.join_path(self._folder, "feeds", feed)
        if feed == ACCOUNTS:
            return VersionedTable(
                self._spark,
                folder,
                ["account_id"] if "account_id" in columns else ARTIST,
            )
        return VersionedTable(self._spark, folder, bucket_by="artist_id")

    def _receipt(self, version: int) -> dict[str, Any] | None:
        path = self._receipt_path(version)
        return (
            read_document(self._spark, path)
            if storage.exists(self._spark, path)
            else None
        )

    def _receipt_path(self, version: int) -> str:
        return storage.join_path(self._folder, "receipts", f"{version:08d}.json")

    def _stamp(self, delivery_id: str) -> str:
        """Return the marker file path for an applied delivery. The marker avoids scanning old manifests."""
        return storage.join_path(
            self._folder, "applied", hashlib.sha256(delivery_id.encode()).hexdigest()
        )


def refresh_panel(
    spark: SparkSession, data_dir: str, output_dir: str, delivery_id: str | None = None
) -> DataFrame:
    """Merge the delivery in ``data_dir`` into the panel stored in ``output_dir``, and return the updated panel.

    ``delivery_id`` defaults to the delivery's folder path.
    """
    store = PanelStore(spark, output_dir)
    store.apply(delivery_id or storage.join_path(data_dir), read_feeds(spark, data_dir))
    return store.read()


def _prune_and_reduce_feeds(feeds: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Drop unused columns and pre-aggregate the large market feeds so later refreshes never reread their raw rows."""
    reduced_feeds = {}
    for feed, df in feeds.items():
        if feed not in MARKET_FEEDS:
            reduced_feeds[feed] = df.drop(*UNUSED_COLUMNS)
        elif has_market_columns(df):
            reduced_feeds[feed] = build_market_bitmaps([df])
        else:
            log.warning("Skipping %s: it has no date or no market column", feed)
    return reduced_feeds
