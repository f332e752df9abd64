"""Compute exact similarity clusters of texts that share a bucket, without materializing all candidate pairs.

Each text is first aligned with the leader of each of its buckets, which connects a group of near-duplicates of any
size with one alignment per member. A bucket needs further work only if its members still span several groups. In that
case, texts outside its largest group are compared with the rest in bounded-size tiles (pairs of blocks), which emit
only edges that merge groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    row_number,
    struct,
)

from crescendo.llm.alignment import max_edit_distance, are_similar
from crescendo.llm.batches import RaggedArray, is_run_start, concat_ranges
from crescendo.llm.components import connected_components
from crescendo.operators.skew import LookupTable, repartition_by_keys
from crescendo.sources.storage import checkpoint

_EDGE_SCHEMA = "a long, b long"

# A bucket with more outer blocks than this is treated as skewed and re-bucketed by rare shingles before tiling.
_SKEW_THRESHOLD_BLOCKS = 4


def cluster_similar_texts(
    members: DataFrame, texts: DataFrame, similarity: float, block_shingles: int
) -> DataFrame:
    """Cluster similar texts that share a bucket, returning node and ``grp`` for every row of ``texts``.

    ``members`` has node, band, bucket, and the bucket's leader and size. ``texts`` has node, keys (its bucket in each
    band), shingles and length (the shingle count). A tile holds two blocks of about ``block_shingles`` shingles.
    """
    non_leaders = members.where("node != leader")
    pairs = (
        non_leaders.select("leader", "node")
        .distinct()
        .join(texts.select("node", "shingles"), "node")
    )
    pairs = pairs.join(
        texts.selectExpr("node AS leader", "shingles AS leader_shingles"), "leader"
    )
    texts = _merge_linked_groups(
        texts.withColumn("grp", col("node")),
        pairs.mapInArrow(partial(_align_pairs, similarity=similarity), _EDGE_SCHEMA),
    )
    groups = LookupTable(texts.select("node", "grp", "length"), ["node"])

    remaining = _with_groups(non_leaders.where("size > 2"), groups)
    layout = _layout(remaining, block_shingles)
    remaining = layout.join(remaining)
    is_skewed = col("outer_blocks") > _SKEW_THRESHOLD_BLOCKS
    if layout.rows.where(is_skewed).count():
        skewed_texts = texts.join(remaining.where(is_skewed), "node", "left_semi")
        rebucketed = _with_groups(
            _bucket_by_rare_shingles(skewed_texts, similarity), groups
        )
        remaining = remaining.where(~is_skewed).unionByName(
            _layout(rebucketed, block_shingles).join(rebucketed)
        )

    tiles = _build_tiles(remaining, texts.select("node", "keys", "shingles"))
    tiles = repartition_by_keys(tiles, ["tile"]).sortWithinPartitions("tile", "node")
    edges = tiles.mapInArrow(
        partial(_search_tiles, similarity=similarity), _EDGE_SCHEMA
    )
    return _merge_linked_groups(groups.rows, edges).select("node", "grp")


def _with_groups(members: DataFrame, groups: LookupTable) -> DataFrame:
    """Add the node's group and length to each (node, band, bucket) row, with one lookup per node."""
    nodes = members.groupBy("node").agg(
        collect_list(struct("band", "bucket")).alias("places")
    )
    return checkpoint(
        groups.join(nodes).select("node", "grp", "length", inline("places"))
    )


def _merge_linked_groups(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge groups connected by ``edges``, replacing ``grp`` with its connected component ID."""
    by_group = df.withColumnsRenamed({"node": "member", "grp": "node"})
    merged = (
        connected_components(edges)
        .join(by_group, "left")
        .withColumn("grp", coalesce("component", "node"))
    )
    return merged.drop("node", "component").withColumnRenamed("member", "node")


def _layout(members: DataFrame, block_shingles: int) -> LookupTable:
    """Compute the largest group and the block counts for each bucket that spans several groups.

    Inner blocks hold the largest group and outer blocks hold the rest. If the largest group fits in one block, it
    goes in the outer blocks too.
    """
    weights = members.groupBy("bucket", "grp").agg(F.sum("length").alias("weight"))
    buckets = weights.groupBy("bucket").agg(
        F.max(struct("weight", "grp")).alias("main"), F.sum("weight").alias("total")
    )
    inner_weight_sql = f"if(main.weight > {block_shingles}, main.weight, 0)"
    layout = buckets.where("total > main.weight").selectExpr(
        "bucket",
        "main.grp AS main_grp",
        f"ceil((total - {inner_weight_sql}) / {block_shingles}) AS outer_blocks",
        f"ceil({inner_weight_sql} / {block_shingles}) AS inner_blocks",
    )
    return LookupTable(layout, ["bucket"])


def _build_tiles(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Replicate each member's text to every tile containing its block. Two inner blocks are never paired.

    Each text is joined once, to the list of its blocks, and is only replicated after the join.
    """
    block = expr(
        "if(grp = main_grp AND inner_blocks > 0,"
        " outer_blocks + pmod(xxhash64(node), inner_blocks), pmod(xxhash64(node), outer_blocks))"
    )
    partner_count = expr(
        "outer_blocks + if(block < outer_blocks, inner_blocks, 0)"
    ).alias("partners")
    assignments = collect_list(struct("bucket", "band", "block", partner_count)).alias(
        "places"
    )
    nodes = (
        members.withColumn("block", block)
        .groupBy("node")
        .agg(F.min("grp").alias("grp"), assignments)
    )
    tile_id_sql = (
        "xxhash64(own.bucket, least(own.block, other), greatest(own.block, other))"
    )
    tile_sql = (
        f"struct({tile_id_sql}, own.band, own.block <= other, own.block >= other)"
    )
    all_tiles_sql = f"flatten(transform(places, own -> transform(sequence(0, own.partners - 1), other -> {tile_sql})))"
    return nodes.join(texts, "node").selectExpr(
        "* EXCEPT (places)",
        f"inline({all_tiles_sql}) AS (tile, band, is_probe, is_target)",
    )


def _bucket_by_rare_shingles(texts: DataFrame, similarity: float) -> DataFrame:
    """Bucket texts by prefix filtering. No edges are lost, because similar texts share one of their rarest shingles.

    This separates texts that only share a common passage. Band -1 disables skipping pairs seen in an earlier band.
    """
    occurrences = texts.select("node", "length", explode("shingles").alias("bucket"))
    frequencies = occurrences.groupBy("bucket").agg(
        count("*").alias("frequency"), expr("min(node) < max(node) AS shared")
    )
    occurrences = LookupTable(
        frequencies.where("shared").drop("shared"), ["bucket"]
    ).join(occurrences, "left")
    rank = (
        row_number().over(
            Window.partitionBy("node").orderBy(asc_nulls_first("frequency"), "bucket")
        )
        - 1
    )
    prefixes = occurrences.withColumn("rarer", rank).where(
        col("rarer") <= (1 - similarity) * col("length") + 1e-9
    )
    return (
        prefixes.where("frequency IS NOT NULL")
        .select("node", lit(-1).alias("band"), "bucket")
        .distinct()
    )


def _align_pairs(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shingles, leader_shingles = RaggedArray.from_arrow(
            batch["shingles"]
        ), RaggedArray.from_arrow(batch["leader_shingles"])
        is_similar = [
            are_similar(shingles[row], leader_shingles[row], similarity)
            for row in range(batch.num_rows)
        ]
        yield batch.select(["leader", "node"]).filter(
            pa.array(is_similar, pa.bool_())
        ).rename_columns(["a", "b"])


def _search_tiles(
    batches: Iterator[pa.RecordBatch], similarity: float
) -> Iterator[pa.RecordBatch]:
    for tile in _group_batches_by_tile(batches):
        edges = np.array(list(_find_tile_edges(tile, similarity)), np.int64)
        if len(edges):
            yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})


def _group_batches_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches that are sorted by tile into one table per tile."""
    slices, current_tile = [], None
    for batch in batches:
        tile_ids = batch["tile"].to_numpy()
        run_starts = np.flatnonzero(is_run_start(tile_ids)).tolist()
        for start, end in zip(run_starts, [*run_starts[1:], len(tile_ids)]):
            if slices and tile_ids[start] != current_tile:
                yield pa.Table.from_batches(slices)
                slices = []
            current_tile = tile_ids[start]
            slices.append(batch.slice(start, end - start))
    if slices:
        yield pa.Table.from_batches(slices)


def _find_tile_edges(tile: pa.Table, similarity: float) -> Iterator[tuple[int, int]]:
    """Yield edges that each merge two previously disconnected groups in a tile.

    A pair is only checked in the first band where it collides, and is only aligned if it shares enough shingles to
    reach the similarity threshold.
    """
    shingles = RaggedArray.from_arrow(tile["shingles"])
    groups = tile["grp"].to_numpy().copy()
    lengths = shingles.sizes
    codes, unique_shingles = pd.factorize(shingles.values)
    occurrence_groups = np.repeat(groups, lengths)
    representative_group = np.empty(len(unique_shingles), np.int64)
    representative_group[codes] = occurrence_groups
    shingle_mask = np.zeros(len(unique_shingles), bool)
    shingle_mask[codes[representative_group[codes] != occurrence_groups]] = True
    min_overlap = lengths - max_edit_distance(lengths, similarity)
    is_candidate = shingles.sums(shingle_mask[codes]) >= min_overlap

    is_target = is_candidate & tile["is_target"].to_numpy()
    earlier_keys = RaggedArray.from_arrow(tile["keys"]).values.reshape(len(groups), -1)[
        :, : max(tile["band"][0].as_py(), 0)
    ]
    for probe in np.flatnonzero(is_candidate & tile["is_probe"].to_numpy()):
        is_target[probe] = False
        targets = np.flatnonzero(is_target & (groups != groups[probe]))
        targets = targets[(earlier_keys[targets] != earlier_keys[probe]).all(axis=1)]
        if not len(targets):
            continue
        shingle_mask[:] = False
        shingle_mask[codes[shingles.bounds[probe] : shingles.bounds[probe + 1]]] = True
        target_codes = RaggedArray.of_sizes(
            codes[concat_ranges(shingles.bounds[targets], lengths[targets])],
            lengths[targets],
        )
        for target in targets[
            target_codes.sums(shingle_mask[target_codes.values])
            >= np.maximum(min_overlap[targets], min_overlap[probe])
        ]:
            if groups[target] != groups[probe] and are_similar(
                shingles[probe], shingles[target], similarity
            ):
                yield groups[probe], groups[target]
                groups[groups == groups[target]] = groups[probe]
