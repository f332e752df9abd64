"""Cluster near-duplicate documents with Order MinHash, verifying every match by sequence alignment."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    first,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
)

from crescendo.llm.batches import RaggedArray, split_batches
from crescendo.llm.bucket_links import cluster_similar_texts
from crescendo.llm.frames import (
    limit_arrow_batch_bytes,
    document_id,
    releasing_shuffles,
    text_key,
    unique_column_name,
    sanitize_text,
)
from crescendo.llm.order_minhash import shingles, compute_sketch
from crescendo.operators.skew import LookupTable
from crescendo.sources.storage import checkpoint


@dataclass(frozen=True)
class NearDuplicateOptions:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if they share one of ``bands`` sketch keys and their sequences of ``width``-word shingles have
    an edit similarity (1 - edits / longer length) of at least ``similarity``. At Jaccard similarity J, a key collides
    with probability about J ** ``picks``. With the defaults, the false negative rate is one in a thousand at the
    threshold (J = 2/3) and below one in a million at J = 0.8. ``block_shingles`` sets the size of the blocks that
    large buckets are split into and does not affect recall.
    """

    width: int = 5
    similarity: float = 0.8
    bands: int = 32
    picks: int = 4
    block_shingles: int = 50_000

    def __post_init__(self) -> None:
        if (
            min(self.width, self.bands, self.picks, self.block_shingles) < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "Counts must be at least 1, and the similarity above 0 and at most 1"
            )


def near_duplicate_classes(
    documents: DataFrame, options: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """Assign each row to a near-duplicate class, returning doc_id, class_id, class_size and is_kept.

    class_id is the smallest doc_id in the class. Exactly one row per class is kept, and it has that id. Matching
    normalizes case and whitespace. A text shorter than one shingle matches only texts with the same words, and all
    null or wordless texts form one class. Identical rows count as ordinary duplicates. Null ids sort last, and a class
    with only null ids has a null class_id. Empty input produces empty output, and other columns are ignored.
    """
    return _assign_duplicate_classes(documents, options).drop("text_key")


def drop_near_duplicates(
    documents: DataFrame, options: NearDuplicateOptions = NearDuplicateOptions()
) -> DataFrame:
    """Deduplicate to the one row per class selected by ``near_duplicate_classes``, preserving all columns."""
    key_col = unique_column_name(documents, "row_key")
    keep_flags_df = _assign_duplicate_classes(documents, options).where(
        "class_size > 1"
    )
    keep_flags_df = keep_flags_df.groupBy(_row_key(col("text_key")).alias(key_col)).agg(
        F.max("is_kept").alias("any_kept"), F.min("is_kept").alias("all_kept")
    )
    keep_flags_df = checkpoint(keep_flags_df.where("NOT all_kept"))
    keyed_df = documents.withColumn(key_col, _row_key(text_key()))
    deduplicated_df = LookupTable(keep_flags_df.select(key_col), [key_col]).join(
        keyed_df, "left_anti"
    )
    duplicate_key_lookup = LookupTable(
        keep_flags_df.where("any_kept").select(key_col), [key_col]
    )
    if not duplicate_key_lookup.is_empty:
        deduplicated_df = deduplicated_df.union(
            duplicate_key_lookup.join(keyed_df, "left_semi").dropDuplicates([key_col])
        )
    return deduplicated_df.drop(key_col)


def _assign_duplicate_classes(
    documents: DataFrame, options: NearDuplicateOptions
) -> DataFrame:
    limit_arrow_batch_bytes(documents.sparkSession)
    keyed_df = documents.select(document_id(), text_key(), sanitize_text())
    with releasing_shuffles(documents.sparkSession):
        sketches_df = keyed_df.mapInArrow(
            partial(_sketch_batches, options=options),
            "doc_id long, text_key binary, keys array<long>",
        )
        sketches_df = checkpoint(
            sketches_df.withColumn("row", monotonically_increasing_id())
        )
        # Collapse exact duplicates of a text into a single graph node.
        sort_key = struct(
            isnull("doc_id").alias("nameless"), "doc_id", "text_key", "row"
        )
        nodes_df = sketches_df.groupBy("text_key").agg(
            F.min(sort_key).alias("senior"),
            count("*").alias("copies"),
            first("keys").alias("keys"),
        )
        nodes_df = checkpoint(nodes_df.withColumn("node", col("senior.row")))

        group_lookup = LookupTable(
            _find_similar_groups(nodes_df, keyed_df, options), ["node"]
        )
        node_groups_df = group_lookup.join(nodes_df.drop("keys"), "left").withColumn(
            "grp", coalesce("grp", "node")
        )
        classes_df = node_groups_df.groupBy("grp").agg(
            F.min("senior").alias("kept"), F.sum("copies").alias("class_size")
        )
        class_assignments = LookupTable(
            classes_df.where("class_size > 1"), ["grp"]
        ).join(node_groups_df)
        class_assignments = class_assignments.selectExpr(
            "text_key", "kept.doc_id AS class_id", "class_size", "kept.row AS kept_row"
        )
        class_assignments = LookupTable(class_assignments, ["text_key"])
    return class_assignments.join(sketches_df.drop("keys"), "left").selectExpr(
        "doc_id",
        "coalesce(class_id, doc_id) AS class_id",
        "coalesce(class_size, 1) AS class_size",
        "coalesce(kept_row = row, true) AS is_kept",
        "text_key",
    )


def _find_similar_groups(
    nodes_df: DataFrame, keyed_df: DataFrame, options: NearDuplicateOptions
) -> DataFrame:
    """Cluster the nodes that share a sketch key with another node. Only these candidates' texts are reprocessed."""
    band_keys_df = nodes_df.select("node", posexplode("keys").alias("band", "bucket"))
    buckets_df = band_keys_df.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("size")
    )
    members_df = checkpoint(
        LookupTable(buckets_df.where("size > 1"), ["bucket"]).join(band_keys_df)
    )
    candidates_df = nodes_df.join(members_df.select("node").distinct(), "node").select(
        "text_key", "node", "keys"
    )
    texts_df = (
        LookupTable(candidates_df, ["text_key"])
        .join(keyed_df)
        .select("node", "keys", "text")
        .dropDuplicates(["node"])
    )
    schema = "node long, keys array<long>, shingles array<long>"
    texts_df = texts_df.mapInArrow(
        partial(_shingle_batches, width=options.width), schema
    )
    texts_df = checkpoint(texts_df.withColumn("length", size("shingles")))
    return cluster_similar_texts(
        members_df, texts_df, options.similarity, options.block_shingles
    )


def _row_key(text_key_col: Column) -> Column:
    return concat(
        text_key_col, coalesce(document_id().cast("string"), lit("")).cast("binary")
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], options: NearDuplicateOptions
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        keys = compute_sketch(
            shingles(batch["text"], options.width), options.bands, options.picks
        )
        key_lists = RaggedArray.of_sizes(
            keys.ravel(), np.full(len(keys), options.bands)
        )
        yield batch.drop_columns("text").append_column("keys", key_lists.to_arrow())


def _shingle_batches(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        hashes = shingles(batch["text"], width)
        shingle_lists = RaggedArray(hashes.values.view(np.int64), hashes.bounds)
        yield batch.drop_columns("text").append_column(
            "shingles", shingle_lists.to_arrow()
        )
