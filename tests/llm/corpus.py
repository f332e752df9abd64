"""Synthetic texts and tables for testing the corpus operators."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé".split()

# Intermediate and output column names used by the operators, which may collide with input columns.
CONFLICTING_COLUMN_NAMES = "text_key row_key spans score row node length ids word keys kept version held_out host start".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate ``n_words`` synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def replace_words(text: str, positions: Iterable[int], suffix: str = "x") -> str:
    """Return the text with ``suffix`` appended to the words at the given positions."""
    words = text.split()
    for position in positions:
        words[position] += suffix
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Build rows covering null, empty and very long texts, unusual characters, duplicate rows and IDs, and a null ID."""
    special_chars = "nul\0byte no\u00a0break \U0001f600 İß\x0bx\x1cy"
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        special_chars,
        "z" * 70_000,
        generate_text(-1, 40_000),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate = (first_id + 10, generate_text(-20002, 60))
    return [
        *rows,
        duplicate,
        duplicate,
        (first_id + 10, generate_text(-20003, 60)),
        (None, generate_text(-20004, 60)),
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    """Create a DataFrame from rows with the given column names and types."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
    )


def documents(
    spark: SparkSession,
    rows: Iterable[tuple[int | None, str | None]],
    n_partitions: int = 3,
) -> DataFrame:
    """Create a repartitioned DataFrame of IDs and texts, with extra columns to test for name collisions."""
    df = table(spark, rows, doc_id=pa.int64(), text=pa.string()).repartition(
        n_partitions
    )
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def ordered(rows: Iterable) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    """Return the path to a public tokenizer file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    """Load the reference tokenizer."""
    return Tokenizer.from_file(vocabulary_path(name))
