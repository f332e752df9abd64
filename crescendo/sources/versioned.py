"""A Parquet table that supports upserts, for clusters without a MERGE-capable table format."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from crescendo.functions.sql import quote
from crescendo.operators.skew import HotKeys, LookupTable
from crescendo.sources import storage
from crescendo.sources.sinks import (
    read_document,
    records_to_dataframe,
    write_json_document,
)

BUCKETS_SETTING = "spark.crescendo.tableBuckets"
COMPACT_AFTER = 4


class VersionedTable:
    """A merge-on-read table in which each version's rows supersede all earlier rows with the same ``keys``.

    Without keys, the table is append-only. Rows are hash-bucketed on ``bucket_by``, which defaults to the first key.
    The ``tableBuckets`` setting fixes the bucket count at table creation. Each version adds a segment (a Parquet
    directory) to every bucket it affects. When a bucket's last ``compact_after`` segments share a generation, they
    are compacted into one segment of the next generation. Segments per bucket and write amplification therefore
    grow logarithmically with the number of versions.

    Segments become visible only when a numbered commit manifest lists them, and the latest manifest alone defines the
    current table. Commits are therefore atomic and idempotent. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        schema: str | None = None,
        compact_after: int = COMPACT_AFTER,
        bucket_by: str | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._keys = list(keys)
        self._schema = schema
        self._compact_after = compact_after
        self._bucket_by = bucket_by or next(iter(keys), None)

    @property
    def version(self) -> int:
        """The latest committed version, or -1 for an empty table."""
        return self._marker(self._commits() - 1)["version"]

    def stage(self, version: int, rows: DataFrame) -> dict[str, Any]:
        """Write the segments for ``version`` without committing them, and return their JSON-serializable metadata."""
        return self._stage(self._marker(self._commits() - 1), version, rows)

    def read_staged(self, staged: Mapping[str, Any]) -> DataFrame:
        """Read the rows written by ``stage``."""
        return self._scan(staged, staged["added"].values()).drop("_version")

    def commit(
        self, version: int, rows: DataFrame | Mapping[str, Any], snapshot: bool = False
    ) -> bool:
        """Commit ``rows`` as ``version``, overwriting the table if ``snapshot``. Return False if already committed.

        Output from ``stage`` is reused unless it was staged for a different version or bucket count.
        """
        commit_number = self._commits()
        manifest = self._marker(commit_number - 1)
        if version <= manifest["version"]:
            return False
        staged = (
            rows if isinstance(rows, Mapping) else self._stage(manifest, version, rows)
        )
        if (staged["version"], staged["buckets"]) != (version, manifest["buckets"]):
            staged = self._stage(manifest, version, self.read_staged(staged))
        manifest |= {"version": version} | (
            {"columns": {}, "pieces": {}} if snapshot else {}
        )
        manifest["columns"] |= staged["columns"]
        manifest["added"] = staged["added"]
        for bucket, path in manifest["added"].items():
            manifest["pieces"].setdefault(bucket, []).append(
                {"path": path, "generation": 0}
            )
        self._compact(manifest)
        write_json_document(self._spark, self._marker_path(commit_number), manifest)
        return True

    def read(self, only: int | None = None, near: DataFrame | None = None) -> DataFrame:
        """Read the current rows, or just those added by version ``only``.

        When reading the current rows, ``near`` prunes the scan to the buckets that its rows hash to.
        """
        manifests = map(self._marker, range(self._commits() - 1, -2, -1))
        manifest = next(
            candidate
            for candidate in manifests
            if only is None or candidate["version"] <= only
        )
        if not manifest["columns"] and self._schema is None:
            raise FileNotFoundError(f"Nothing has been committed to {self._folder}")
        if only is not None:
            return self._scan(
                manifest,
                manifest["added"].values() if manifest["version"] == only else (),
            ).drop("_version")
        buckets = manifest["pieces"].keys()
        if near is not None and buckets:
            buckets &= {
                str(row[0])
                for row in near.select(self._bucket(manifest)).distinct().collect()
            }
        return self._current(
            manifest, [manifest["pieces"][bucket] for bucket in sorted(buckets)]
        ).drop("_version")

    def _stage(
        self, manifest: dict[str, Any], version: int, rows: DataFrame
    ) -> dict[str, Any]:
        staged = {
            "version": version,
            "buckets": manifest["buckets"],
            "columns": dict(rows.dtypes),
        }
        return staged | {
            "added": self._write(
                staged, rows.withColumn("_version", lit(version).cast("bigint"))
            )
        }

    def _compact(self, manifest: dict[str, Any]) -> None:
        while True:
            tails = {
                bucket: segments[-self._compact_after :]
                for bucket, segments in manifest["pieces"].items()
            }
            to_compact = {
                bucket: tail
                for bucket, tail in tails.items()
                if len(tail) == self._compact_after
                and tail[0]["generation"] == tail[-1]["generation"]
            }
            if not to_compact:
                return
            for bucket, path in self._write(
                manifest, self._current(manifest, list(to_compact.values()))
            ).items():
                compacted = {
                    "path": path,
                    "generation": to_compact[bucket][0]["generation"] + 1,
                }
                manifest["pieces"][bucket][-self._compact_after :] = [compacted]

    def _current(
        self, manifest: dict[str, Any], buckets: Sequence[Sequence[dict[str, Any]]]
    ) -> DataFrame:
        """Read the given segments of each bucket, keeping only the rows of each key's latest version among them.

        Adaptive execution cannot split a skewed join against an aggregate, so hot keys are joined separately.
        Counting by the first key alone detects all of them with minimal shuffle.
        """
        df = self._scan(
            manifest, (segment["path"] for segments in buckets for segment in segments)
        )
        delta_paths = [
            segment["path"] for segments in buckets for segment in segments[1:]
        ]
        if not self._keys or not delta_paths:
            return df
        latest = (
            self._scan(manifest, delta_paths)
            .groupBy(*self._keys)
            .agg(F.max("_version").alias("_latest"))
        )
        hot_keys = HotKeys(df, self._keys[:1])
        joined = hot_keys.ordinary(df).join(latest, self._keys, "left")
        if hot_keys:
            joined = joined.unionByName(
                LookupTable(hot_keys.crowded(latest), self._keys).join(
                    hot_keys.crowded(df), "left"
                )
            )
        return joined.where("_latest IS NULL OR _version >= _latest").selectExpr(
            *map(quote, df.columns)
        )

    def _scan(self, manifest: Mapping[str, Any], pieces: Iterable[str]) -> DataFrame:
        columns = self._schema or ", ".join(
            f"{quote(name)} {dtype}" for name, dtype in manifest["columns"].items()
        )
        schema = f"{columns}, _version bigint"
        paths = [storage.join_path(self._folder, path) for path in pieces]
        return (
            self._spark.read.schema(schema).parquet(*paths)
            if paths
            else records_to_dataframe(self._spark, [], schema)
        )

    def _write(self, manifest: dict[str, Any], rows: DataFrame) -> dict[str, str]:
        """Write rows to a new directory partitioned by bucket, and return each bucket's relative segment path."""
        dir_name = storage.unique_name(f"rows-{manifest['version']}")
        bucketed = rows.withColumn("bucket_", self._bucket(manifest)).hint(
            "rebalance", "bucket_"
        )
        bucketed.write.partitionBy("bucket_").parquet(
            storage.join_path(self._folder, dir_name)
        )
        names = storage.list_names(
            self._spark, storage.join_path(self._folder, dir_name)
        )
        return {
            name.split("=")[1]: storage.join_path(dir_name, name)
            for name in names
            if name.startswith("bucket_=")
        }

    def _bucket(self, manifest: dict[str, Any]) -> Column:
        return (
            pmod(xxhash64(self._bucket_by), manifest["buckets"])
            if self._bucket_by
            else lit(0)
        )

    def _commits(self) -> int:
        """Count the commit manifests by exponential search, avoiding a full directory listing."""

        def is_missing(number: int) -> bool:
            return not storage.exists(self._spark, self._marker_path(number))

        upper_bound = next(2**power for power in range(63) if is_missing(2**power - 1))
        return bisect_left(range(upper_bound), True, key=is_missing)

    def _marker(self, number: int) -> dict[str, Any]:
        if number >= 0:
            return read_document(self._spark, self._marker_path(number))
        return {
            "version": -1,
            "buckets": int(self._spark.conf.get(BUCKETS_SETTING, "16")),
            "columns": {},
            "pieces": {},
        }

    def _marker_path(self, number: int) -> str:
        return storage.join_path(self._folder, "commits", f"{number:012d}.json")
