"""Extract the main text of web pages by labeling their leaf blocks with a conditional random field."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, xxhash64

from crescendo.llm.crf import ChainModel
from crescendo.llm.frames import sample_by_hash, sanitize_text
from crescendo.llm.html_blocks import Page, parse_page
from crescendo.llm.html_features import extract_block_features, label_blocks_by_markup

BLOCK_SEPARATOR = "\n\n"

_EXAMPLE_SCHEMA = pa.schema(
    {"features": pa.list_(pa.list_(pa.string())), "labels": pa.list_(pa.bool_())}
)


def train_extractor(labeled_pages: DataFrame, max_pages: int = 2000) -> ChainModel:
    """Train the block classifier on pages with html and a ground-truth main_text (blocks joined by blank lines).

    Training uses a uniform sample of at most ``max_pages`` pages to bound memory use. Pages with null HTML or a null
    main text are ignored. A model trained on no pages extracts nothing.
    """
    sample = sample_by_hash(
        labeled_pages.select("html", "main_text").dropna(),
        xxhash64("html", "main_text"),
        max_pages,
    )
    sample = sample.select(sanitize_text("html"), sanitize_text("main_text"))
    examples = sample.mapInArrow(
        _build_training_examples, "features array<array<string>>, labels array<boolean>"
    ).toArrow()
    return ChainModel.fit(
        examples["features"].to_pylist(), examples["labels"].to_pylist()
    )


def label_by_markup(pages: DataFrame, max_pages: int = 500) -> DataFrame:
    """Build automatically labeled training data from a uniform sample of pages with an ``article`` or ``main`` tag."""

    def extract_text_by_markup(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _join_main_blocks(page, label_blocks_by_markup(page))
                for page in _parse_pages(html_batch)
            ],
            pa.string(),
        )

    tagged_pages = pages.where(col("html").rlike(r"(?i)<(article|main)[\s>]"))
    sample = sample_by_hash(
        tagged_pages, xxhash64("page_id", "html"), max_pages
    ).select(sanitize_text("html"))
    return sample.withColumn(
        "main_text", arrow_udf(extract_text_by_markup, "string")("html")
    )


def extract_main_text(pages: DataFrame, model: ChainModel) -> DataFrame:
    """Extract the main text from each page's full html. Returns page_id, url, text and n_chars per input row.

    The text consists of the blocks the model labels as main content, in page order and joined by blank lines. Within
    a block, character references are decoded and whitespace is collapsed. Null or empty HTML and pages without an
    article produce an empty string. Duplicate rows and rows with a null ID or URL are processed normally. Empty input
    produces empty output, and other columns are ignored.
    """

    def predict_main_text(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                _join_main_blocks(page, model.decode(extract_block_features(page)))
                for page in _parse_pages(html_batch)
            ],
            pa.string(),
        )

    text = arrow_udf(predict_main_text, "string")(sanitize_text("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def _parse_pages(html_batch: pa.Array) -> Iterator[Page]:
    return (parse_page(html.as_py()) for html in html_batch)


def _join_main_blocks(page: Page, is_main: Iterable[bool]) -> str:
    return BLOCK_SEPARATOR.join(block.text for block in compress(page.blocks, is_main))


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            {
                "features": extract_block_features(page),
                "labels": _label_blocks(page, main_text.as_py()),
            }
            for page, main_text in zip(_parse_pages(batch["html"]), batch["main_text"])
        ]
        yield pa.RecordBatch.from_pylist(rows, _EXAMPLE_SCHEMA)


def _label_blocks(page: Page, main_text: str) -> list[bool]:
    """Label blocks by aligning them with the main text, so a sentence that also appears in an ad is labeled only once."""
    expected_blocks = [
        " ".join(part.split()) for part in main_text.split(BLOCK_SEPARATOR)
    ]
    labels = [False] * len(page.blocks)
    matcher = SequenceMatcher(
        None, [block.text for block in page.blocks], expected_blocks, autojunk=False
    )
    for start, _, size in matcher.get_matching_blocks():
        labels[start : start + size] = [True] * size
    return labels
