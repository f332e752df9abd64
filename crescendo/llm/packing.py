"""Pack tokenized documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    sort_array,
    spark_partition_id,
    struct,
)

from crescendo.llm.batches import RaggedArray, concat_ranges, split_batches
from crescendo.llm.frames import (
    limit_arrow_batch_bytes,
    document_id,
    materialize_to_parquet,
    sanitize_text,
)
from crescendo.llm.packing_plan import PackingRun, plan_packing
from crescendo.llm.subwords import BATCH_BYTES, SubwordEncoder, read_vocabulary
from crescendo.operators.skew import LookupTable

_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, local_rank long"
)
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "first_sequence",
    "sequences",
    "copies",
    "first_offset",
)


def pack_documents(
    documents: DataFrame,
    vocabulary_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    groups: int = 192,
    small_length_ratio: float = 1 / 8,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, splitting only documents that exceed it.

    Each document is encoded as its subword ids followed by ``end_id``. An oversized document is split into pieces:
    the first holds the remainder and the rest are full length. Returns one row per piece: doc_id, piece (zero-based),
    start (token offset in the document), length, ids (little-endian uint32), sequence_id (zero-based) and offset
    (position in the sequence, where pieces are contiguous from 0).

    A single packing plan is built from the corpus-wide length histogram; see ``plan_packing`` for ``groups`` and
    ``small_length_ratio``. Each piece is assigned a slot by its rank among pieces of the same length. Ranks are
    computed per task during tokenization, so pieces of one length are never shuffled to a single partition. Slot
    assignment among equal-length pieces depends on input order, but the number of sequences does not.

    Null or empty text is encoded as just ``end_id``. Every input row is packed, including duplicates and rows with
    a null id. Empty input returns an empty DataFrame, and extra columns are ignored.
    """
    if capacity < 1 or groups < 1:
        raise ValueError("capacity and groups must be at least 1")
    spark = documents.sparkSession
    limit_arrow_batch_bytes(spark)
    tokenize = partial(
        _tokenize_and_split,
        vocabulary=read_vocabulary(spark, vocabulary_path),
        capacity=capacity,
        end_id=end_id,
    )
    pieces = documents.select(document_id(), sanitize_text()).mapInArrow(
        tokenize, _PIECE_SCHEMA
    )
    pieces = materialize_to_parquet(
        pieces.withColumn("task", spark_partition_id()), "pieces"
    )

    length_window = Window.partitionBy("length").orderBy("task")
    task_counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    task_counts = LookupTable(
        task_counts.withColumn("earlier", F.sum("n").over(length_window) - col("n")),
        ["length", "task"],
    )
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in task_counts.rows.groupBy("length").sum("n").collect():
        histogram[length] = count

    slots = LookupTable(
        _build_slot_table(spark, plan_packing(histogram, groups, small_length_ratio)),
        ["length"],
    )
    slot_rank_sql = "(earlier + local_rank - first_rank)"
    assigned_pieces = slots.join(task_counts.join(pieces)).where(
        f"{slot_rank_sql} BETWEEN 0 AND sequences * copies - 1"
    )
    return assigned_pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        f"first_sequence + {slot_rank_sql} DIV copies AS sequence_id",
        f"first_offset + {slot_rank_sql} % copies * length AS offset",
    )


def build_training_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack_documents`` output into one row per sequence: sequence_id, ids, doc_ids and offsets."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], vocabulary: str, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    rank_offsets = np.zeros(capacity + 1, np.int64)
    for batch in split_batches(batches, BATCH_BYTES):
        encoder = encoder or SubwordEncoder(vocabulary)
        ids = encoder.encode(batch["text"], end_id)
        piece_counts = -(-ids.sizes // capacity)
        row_idx = np.repeat(np.arange(len(ids)), piece_counts)
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = ids.sizes[row_idx] - capacity * (piece_counts[row_idx] - 1 - piece_idx)
        length = np.minimum(end, capacity)

        length_counts = np.bincount(length, minlength=capacity + 1)
        rank = np.empty_like(length)
        rank[np.argsort(length, kind="stable")] = concat_ranges(
            rank_offsets, length_counts
        )
        rank_offsets += length_counts
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": RaggedArray.of_sizes(ids.values, length).to_binary("<u4"),
                "local_rank": rank,
            }
        )


def _build_slot_table(spark: SparkSession, runs: list[PackingRun]) -> DataFrame:
    """Return one row per slot in each run, mapping a piece length and rank range to sequence ids and offsets."""
    rows, next_rank, first_sequence = [], {}, 0
    for run in runs:
        offset = 0
        for length, copies in run.slots:
            rank = next_rank.get(length, 0)
            rows.append((length, rank, first_sequence, run.count, copies, offset))
            next_rank[length] = rank + run.count * copies
            offset += length * copies
        first_sequence += run.count
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
