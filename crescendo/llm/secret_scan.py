"""Detect and redact credentials with regex patterns and randomness tests, using only DataFrame operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    inline,
    isnull,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from crescendo.llm.frames import (
    document_id,
    text_key,
    unique_column_name,
    sanitize_text,
)
from crescendo.llm.randomness import select_random_tokens, run_randomness_tests
from crescendo.operators.skew import LookupTable
from crescendo.sources.storage import checkpoint

# Regex patterns for secrets with a recognizable format, in tie-breaking order.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
MIN_ASSIGNED_LENGTH = 6
RANDOM_KIND = "random"


def find_secrets(
    documents: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.01
) -> DataFrame:
    """Return doc_id and secret spans for each row. Each span has kind, start and end (code points, end exclusive).

    ``SECRET_PATTERNS`` matches (leftmost and non-overlapping within a kind) are always reported, except assignments
    whose value is shorter than six characters. Every run of at least ``min_length`` base64 characters is also tested
    for randomness. It is reported as kind ``random`` if it passes the threshold that controls the corpus-wide
    ``false_discovery_rate`` for its encoding and length. Spans are sorted by start, then kind precedence, and may
    overlap.

    Null and empty texts have no spans. Duplicate texts count once when computing thresholds, but duplicate rows and
    rows with a null id still get their spans. Empty input returns an empty DataFrame, and extra columns are ignored.
    Secret values are never shuffled or persisted, only their offsets.
    """
    span_lookup = _find_spans_by_text(
        documents, min_length, false_discovery_rate, "text_key", "spans"
    )
    joined_df = span_lookup.join(documents.select(document_id(), text_key()), "left")
    return joined_df.selectExpr("doc_id", "coalesce(spans, array()) AS spans")


def redact_secrets(
    documents: DataFrame,
    marker: str = "[REDACTED]",
    min_length: int = 20,
    false_discovery_rate: float = 0.01,
) -> DataFrame:
    """Replace each span detected by ``find_secrets`` with ``marker``, merging overlapping or adjacent spans first.

    All rows and columns are preserved. Texts without secrets, including null texts, are unchanged.
    """
    key_col = unique_column_name(documents, "text_key")
    spans_col = unique_column_name(documents, "spans")
    span_lookup = _find_spans_by_text(
        documents, min_length, false_discovery_rate, key_col, spans_col, merged=True
    )

    def redact_spans(characters: Column) -> Column:
        starts = concat(array(lit(0)), col(spans_col)["end"])
        ends = concat(col(spans_col)["start"], array(size(characters)))
        safe_segments = zip_with(
            starts, ends, lambda start, end: F.slice(characters, start + 1, end - start)
        )
        return array_join(
            transform(safe_segments, lambda segment: array_join(segment, "")), marker
        )

    redacted_text = transform(array(split(sanitize_text(), "")), redact_spans)[0]
    text = when(isnull(spans_col), col("text")).otherwise(redacted_text)
    return (
        span_lookup.join(documents.withColumn(key_col, text_key()), "left")
        .withColumn("text", text)
        .drop(key_col, spans_col)
    )


def _find_spans_by_text(
    documents: DataFrame,
    min_length: int,
    false_discovery_rate: float,
    key_col: str,
    spans_col: str,
    merged: bool = False,
) -> LookupTable:
    if min_length < 8:
        raise ValueError("Strings of fewer than 8 characters are too short to test")
    patterns = {
        **SECRET_PATTERNS,
        RANDOM_KIND: f"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}",
    }
    match_array = concat(
        *(
            _find_pattern_matches(kind, precedence, pattern)
            for precedence, (kind, pattern) in enumerate(patterns.items())
        )
    )
    matches = run_randomness_tests(
        documents.select(text_key(), sanitize_text()).select(
            "text_key", inline(match_array)
        )
    ).distinct()
    end = (
        F.sum("advance")
        .over(Window.partitionBy("text_key", "kind").orderBy("number"))
        .cast("int")
    )
    matches = checkpoint(
        matches.withColumn("end", end).withColumn("start", expr("end - length"))
    )

    columns = ["text_key", "start", "precedence", "kind", "end"]
    random_matches = select_random_tokens(
        matches.where(col("kind") == RANDOM_KIND), false_discovery_rate
    )
    secrets = (
        matches.where("is_certain")
        .select(columns)
        .union(random_matches.select(columns))
    )
    sorted_spans = sort_array(collect_list(struct(*columns[1:])))
    spans = transform(
        sorted_spans,
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    grouped_by_text = (
        _merge_overlapping_spans(secrets) if merged else secrets
    ).groupBy(col("text_key").alias(key_col))
    return LookupTable(grouped_by_text.agg(spans.alias(spans_col)), [key_col])


def _find_pattern_matches(kind: str, precedence: int, pattern: str) -> Column:
    """Return the pattern's matches in ``text``, each with its end offset relative to the previous match's end."""

    def is_certain(match: Column) -> Column:
        if kind == "assign":
            return length(regexp_extract(match, pattern, 2)) >= MIN_ASSIGNED_LENGTH
        return lit(kind != RANDOM_KIND)

    def build_match_struct(pair: Column, index: Column) -> Column:
        return struct(
            lit(kind).alias("kind"),
            lit(precedence).alias("precedence"),
            index.alias("number"),
            length(pair["match"]).alias("length"),
            (length(pair["gap"]) + length(pair["match"])).alias("advance"),
            is_certain(pair["match"]).alias("is_certain"),
            (pair["match"] if kind == RANDOM_KIND else lit(None).cast("string")).alias(
                "token"
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split("text", pattern), 1, size(matches))
        pairs = zip_with(
            gaps,
            matches,
            lambda gap, match: struct(gap.alias("gap"), match.alias("match")),
        )
        return when(size(matches) > 0, transform(pairs, build_match_struct)).otherwise(
            array()
        )

    return flatten(
        transform(array(regexp_extract_all("text", lit(pattern), 0)), locate_matches)
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text, keeping the kind that takes precedence."""
    span_window = Window.partitionBy("text_key").orderBy("start", "precedence")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_spans = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True)).cast("int")
    )
    return (
        flagged_spans.withColumn("stretch", F.sum("opens").over(span_window))
        .groupBy("text_key", "stretch")
        .agg(
            F.min("start").alias("start"),
            F.min("precedence").alias("precedence"),
            min_by("kind", "precedence").alias("kind"),
            F.max("end").alias("end"),
        )
    )
