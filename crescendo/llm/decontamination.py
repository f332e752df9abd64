"""Detect benchmark contamination in documents with SimHash, using only DataFrame operations.

Documents are scanned with sliding windows that have the same word count as a benchmark item. Windows and items get
64-bit SimHash fingerprints of their weighted shingles (Charikar, 2002). Multi-index hashing (Norouzi et al., 2012)
pairs each window with every item of the same size within a Hamming radius. Each candidate pair is then verified with
the exact cosine similarity of the two shingle sets.

A text has one window per word and item size, but a window can only reach the similarity threshold if enough of its
shingles occur in items of that size. Other windows are pruned before fingerprinting, which does not affect the result.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    expr,
    size,
    sort_array,
    struct,
)

from crescendo.llm.frames import (
    document_id,
    text_key,
    unique_column_name,
    sanitize_text,
)
from crescendo.operators.skew import LookupTable, get_shuffle_partitions
from crescendo.sources.storage import checkpoint

_SIMHASH_BITS = 64

# A shingle is packed into one long: its hash, with its weight (the number of letters and digits) in the low byte.
_MAX_WEIGHT = 255

# Windows are grouped by text segment: one long is a bitmask over this many consecutive start positions.
_SEGMENT_SIZE = 64

_WORDS_SQL = r"regexp_extract_all(lower(text), '[\\p{L}\\p{M}\\p{N}]+', 0)"


@dataclass(frozen=True)
class LeakOptions:
    """Matching thresholds and index settings for leak detection.

    Shingles are ``width`` words long and ignore case and punctuation. They are weighted by length, so runs of short
    common words contribute little. A window matches an item if their fingerprints differ in at most ``radius`` bits
    and their cosine similarity is at least ``similarity``. A verbatim copy has Hamming distance 0. The default radius
    gives 99.7% recall at a cosine of 0.9 and about 91% at 0.8. Fewer ``blocks`` make a larger but more selective
    index. ``skip_hopeless`` prunes windows that cannot match and only affects performance.
    """

    width: int = 5
    similarity: float = 0.8
    radius: int = 17
    blocks: int = 6
    skip_hopeless: bool = True

    def __post_init__(self) -> None:
        if (
            self.width < 1
            or self.radius < 0
            or not 2 <= self.blocks <= _SIMHASH_BITS
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "Need a width from 1, a radius from 0, 2 to 64 blocks and a similarity in (0, 1]"
            )


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Find ``benchmark`` items (item_id, text) in documents. Returns doc_id, contaminated and leaks per input row.

    Each leak has the similarity, item_id, and the start and end (in words, end exclusive) of the item's best window.
    Leaks are sorted by descending similarity. A text shorter than an item is treated as one window. Null and empty
    texts are never flagged, and an empty benchmark flags nothing. An item with fewer words than a shingle is too
    short to identify a leak and never matches. Duplicate rows and rows with a null ID are processed normally. Other
    columns are ignored.
    """
    leaks = _find_leaks_by_text(documents, benchmark, options)
    annotated = leaks.join(documents.select(document_id(), text_key()), "left")
    return annotated.selectExpr(
        "doc_id",
        "leaks IS NOT NULL AS contaminated",
        "coalesce(leaks, array()) AS leaks",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, options: LeakOptions = LeakOptions()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all columns."""
    join_key = unique_column_name(documents, "text_key")
    contaminated_keys = LookupTable(
        _find_leaks_by_text(documents, benchmark, options).rows.select(
            col("text_key").alias(join_key)
        ),
        [join_key],
    )
    return contaminated_keys.join(
        documents.withColumn(join_key, text_key()), "left_anti"
    ).drop(join_key)


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int, num_blocks: int
) -> DataFrame:
    """Join windows to items of the same size where fingerprint and item_fingerprint differ in at most ``radius`` bits.

    Two such fingerprints differ in at most ``radius // num_blocks`` bits of some block. Each item is indexed under
    every variant of each block within that distance, and a pair is emitted only for its first matching block.
    """
    block_bounds = [
        _SIMHASH_BITS * block // num_blocks for block in range(num_blocks + 1)
    ]
    block_radius = radius // num_blocks

    def build_block_exprs(value_sql: str) -> list[str]:
        return [
            f"(shiftrightunsigned({value_sql}, {low}) & {(1 << high - low) - 1}L)"
            for low, high in pairwise(block_bounds)
        ]

    def build_flip_masks(num_bits: int) -> str:
        bit_subsets = (
            subset
            for count in range(block_radius + 1)
            for subset in combinations(range(num_bits), count)
        )
        return f"array({', '.join(f'{sum(1 << bit for bit in subset)}L' for subset in bit_subsets)})"

    def explode_blocks(df: DataFrame, column: str) -> DataFrame:
        return df.selectExpr(
            "*",
            f"posexplode(array({', '.join(build_block_exprs(column))})) AS (block, part)",
        )

    flip_masks_sql = f"array({', '.join(build_flip_masks(high - low) for low, high in pairwise(block_bounds))})"
    variants = explode_blocks(items, "item_fingerprint").selectExpr(
        "*", f"explode({flip_masks_sql}[block]) AS flip"
    )
    index = LookupTable(
        variants.withColumn("part", expr("part ^ flip")).drop("flip"),
        ["size", "block", "part"],
    )

    xor_sql = "fingerprint ^ item_fingerprint"
    when_clauses = " ".join(
        f"WHEN bit_count({block_sql}) <= {block_radius} THEN {block}"
        for block, block_sql in enumerate(build_block_exprs(xor_sql))
    )
    pairs = index.join(explode_blocks(windows, "fingerprint"))
    return pairs.where(
        f"bit_count({xor_sql}) <= {radius} AND block = CASE {when_clauses} END"
    ).drop("block", "part")


def _find_leaks_by_text(
    documents: DataFrame, benchmark: DataFrame, options: LeakOptions
) -> LookupTable:
    items = _fingerprint_benchmark_items(benchmark, options)
    windows = _build_candidate_windows(
        documents.select(text_key(), sanitize_text()), items, options
    )
    windows = checkpoint(
        windows.withColumn("fingerprint", expr(_simhash_sql("shingles")))
    )
    fingerprints = items.select("size", "item_fingerprint").distinct()
    candidates = join_within_hamming_radius(
        windows, fingerprints, options.radius, options.blocks
    )
    candidates = LookupTable(items.drop("needed"), ["size", "item_fingerprint"]).join(
        candidates
    )

    dot_product_sql = _squared_norm_sql("array_intersect(shingles, item_shingles)")
    cosine_sql = f"{dot_product_sql} / sqrt(double({_squared_norm_sql('shingles')}) * {_squared_norm_sql('item_shingles')})"
    scored = candidates.selectExpr(
        "text_key",
        "item_id",
        f"struct({cosine_sql} AS similarity, -start AS early, end) AS fit",
    )
    best_matches = scored.groupBy("text_key", "item_id").agg(F.max("fit").alias("best"))
    leak_sql = "named_struct('similarity', best.similarity, 'item_id', item_id, 'start', -best.early, 'end', best.end)"
    leaks = best_matches.where(col("best.similarity") >= options.similarity).groupBy(
        "text_key"
    )
    return LookupTable(
        leaks.agg(expr(f"sort_array(collect_list({leak_sql}), false)").alias("leaks")),
        ["text_key"],
    )


def _fingerprint_benchmark_items(
    benchmark: DataFrame, options: LeakOptions
) -> DataFrame:
    """Compute each item's size (in shingles), item_shingles, item_fingerprint and minimum overlap (``needed``).

    A cosine of s requires the shared shingles to cover s * s of the item's squared norm. Counting the highest-weight
    shingles first gives a lower bound on how many must be shared.
    """
    tokenized = (
        benchmark.select("item_id", sanitize_text())
        .distinct()
        .selectExpr("item_id", f"{_WORDS_SQL} AS words")
    )
    valid_items = tokenized.withColumn("size", size("words") - options.width + 1).where(
        "size > 0"
    )
    item_shingles_sql = (
        f"array_distinct({_shingles_sql('0', 'size - 1', options)}) AS item_shingles"
    )
    items = valid_items.selectExpr("item_id", "size", item_shingles_sql)
    sorted_squares_sql = f"sort_array(transform(item_shingles, shingle -> pow(shingle & {_MAX_WEIGHT}, 2)), false)"
    min_squared_norm_sql = (
        f"{options.similarity**2 - 1e-9}D * {_squared_norm_sql('item_shingles')}"
    )
    min_overlap_sql = (
        f"aggregate({sorted_squares_sql}, named_struct('taken', 0, 'lacking', {min_squared_norm_sql}), (state, square) ->"
        " named_struct('taken', state.taken + int(state.lacking > 0), 'lacking', state.lacking - square)).taken"
    )
    return checkpoint(
        items.selectExpr(
            "*",
            f"{_simhash_sql('item_shingles')} AS item_fingerprint",
            f"{min_overlap_sql} AS needed",
        )
    )


def _build_candidate_windows(
    texts: DataFrame, items: DataFrame, options: LeakOptions
) -> DataFrame:
    """Return the candidate windows of each distinct text: text_key, size, start, end and shingles."""
    segments = _extract_candidate_segments(texts, items, options).dropDuplicates(
        ["text_key", "size", "origin"]
    )
    # Fingerprinting is CPU-heavy relative to its input size, so use more partitions than AQE would choose.
    repartitioned = segments.repartition(get_shuffle_partitions(texts.sparkSession))
    hashed = repartitioned.withColumn(
        "hashes", expr(_shingles_sql("0", f"size(words) - {options.width}", options))
    )
    is_window_sql = "getbit(starts, shift) = 1 AND (origin + shift = 0 OR shift + size <= size(hashes))"
    offsets = expr(
        f"explode_outer(filter(sequence(0, {_SEGMENT_SIZE - 1}), shift -> {is_window_sql}))"
    )
    windows = hashed.withColumn("shift", offsets).where("shift IS NOT NULL")
    return windows.selectExpr(
        "text_key",
        "size",
        "origin + shift AS start",
        f"origin + least(shift + size, size(hashes)) + {options.width - 1} AS end",
        "array_distinct(slice(hashes, shift + 1, size)) AS shingles",
    )


def _extract_candidate_segments(
    texts: DataFrame, items: DataFrame, options: LeakOptions
) -> DataFrame:
    """Extract the candidate segments of each text, keeping only the words that their windows cover.

    A task holds all rows generated from one text in memory at once, so they must not each carry the full text.
    """
    if options.skip_hopeless:
        texts = LookupTable(
            _prefilter_windows(texts, items, options), ["text_key"]
        ).join(texts)
    else:
        sizes = items.agg(collect_set("size")).scalar()
        segments_per_size_sql = f"transform(sequence(0, length(text), {_SEGMENT_SIZE}), origin -> struct(size, origin, -1L AS starts))"
        all_segments_sql = f"flatten(transform(sizes, size -> {segments_per_size_sql}))"
        texts = texts.withColumn("sizes", sizes).withColumn(
            "wanted", expr(all_segments_sql)
        )
    tokenized = texts.selectExpr(
        "text_key", "wanted", f"explode(array({_WORDS_SQL})) AS words"
    )
    word_slice_sql = f"slice(words, part.origin + 1, part.size + {_SEGMENT_SIZE + options.width - 2})"
    segments_sql = f"transform(wanted, part -> struct(part.size, part.origin, part.starts, {word_slice_sql}))"
    segments = tokenized.selectExpr(
        "text_key", f"inline({segments_sql}) AS (size, origin, starts, words)"
    )
    return segments.where(f"size(words) >= {options.width}")


def _prefilter_windows(
    texts: DataFrame, items: DataFrame, options: LeakOptions
) -> DataFrame:
    """Find the windows of each text that meet the minimum shingle overlap with items of their size.

    ``wanted`` encodes them as a window size, a segment's word offset, and a bitmask of window starts in that segment.
    """
    item_shingles = items.selectExpr(
        "explode(item_shingles) AS shingle", "size", "needed"
    )
    item_shingles = item_shingles.groupBy(
        expr(f"shingle | {_MAX_WEIGHT}").alias("hash"), "size"
    ).agg(F.min("needed").alias("needed"))
    positions_sql = f"if(size(words) < {options.width}, array(), sequence(0, size(words) - {options.width}))"
    # Emit the key from a generator so that it is computed once per text instead of once per hit.
    tokenized = texts.selectExpr(
        f"inline(array(struct(text_key, {_WORDS_SQL} AS words)))"
    )
    positions = tokenized.selectExpr("*", f"explode({positions_sql}) AS place")
    unweighted_hash_sql = (
        f"xxhash64({', '.join(_shingle_words_sql('place', options))}) | {_MAX_WEIGHT}"
    )
    hashes = positions.selectExpr("text_key", "place", f"{unweighted_hash_sql} AS hash")
    hits = LookupTable(item_shingles, ["hash"]).join(hashes).groupBy("text_key", "size")
    hits = hits.agg(
        sort_array(collect_set("place")).alias("at"), F.min("needed").alias("needed")
    )

    # Enumerate the windows whose first hit is hit i and that contain at least `needed` hits.
    min_start_sql = (
        "greatest(coalesce(get(at, i - 1) + 1, 0), at[i + needed - 1] - size + 1)"
    )
    start_range_sql = (
        f"if({min_start_sql} <= at[i], sequence({min_start_sql}, at[i]), array())"
    )
    window_starts = hits.where("size(at) >= needed").selectExpr(
        "text_key",
        "size",
        f"explode(flatten(transform(sequence(0, size(at) - needed), i -> {start_range_sql}))) AS start",
    )
    segments = window_starts.groupBy(
        "text_key", "size", expr(f"start - start % {_SEGMENT_SIZE}").alias("origin")
    ).agg(expr(f"bit_or(shiftleft(1L, start % {_SEGMENT_SIZE})) AS starts"))
    return segments.groupBy("text_key").agg(
        collect_list(struct("size", "origin", "starts")).alias("wanted")
    )


def _shingle_words_sql(position: str, options: LeakOptions) -> list[str]:
    return [f"words[{position} + {offset}]" for offset in range(options.width)]


def _shingles_sql(first: str, last: str, options: LeakOptions) -> str:
    words = _shingle_words_sql("i", options)
    weight_sql = (
        f"least({' + '.join(f'length({word})' for word in words)}, {_MAX_WEIGHT})"
    )
    return f"transform(sequence({first}, {last}), i -> xxhash64({', '.join(words)}) & ~{_MAX_WEIGHT}L | {weight_sql})"


def _squared_norm_sql(shingles: str) -> str:
    weight_sql = f"(shingle & {_MAX_WEIGHT})"
    return f"aggregate({shingles}, 0L, (total, shingle) -> total + {weight_sql} * {weight_sql})"


def _simhash_sql(shingles: str) -> str:
    """Build the SimHash SQL expression: each bit is a weighted majority vote over that bit of the shingle hashes."""
    votes_sql = f"transform({shingles}, shingle -> struct(xxhash64(shingle) AS hash, shingle & {_MAX_WEIGHT} AS weight))"
    margin_sql = "aggregate(votes, 0L, (sum, vote) -> if(getbit(vote.hash, bit) = 1, sum + vote.weight, sum - vote.weight))"
    fingerprint_sql = f"aggregate(sequence(0, {_SIMHASH_BITS - 1}), 0L, (bits, bit) -> bits | shiftleft(bigint({margin_sql} > 0), bit))"
    return f"transform(array({votes_sql}), votes -> {fingerprint_sql})[0]"
