"""Distinguish random strings from human-written ones with statistical tests, using only DataFrame operations."""

from __future__ import annotations

from string import ascii_lowercase as LOWER
from string import ascii_uppercase as UPPER
from string import digits as DIGITS

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, expr, greatest, lit, log10, when

# The character classes of each key encoding, smallest alphabet first.
ENCODINGS = {
    "hex": (DIGITS, LOWER[:6]),
    "upper_hex": (DIGITS, UPPER[:6]),
    "base32": (DIGITS[2:8], UPPER),
    "base36": (DIGITS, LOWER),
    "upper_base36": (DIGITS, UPPER),
    "base62": (DIGITS, UPPER, LOWER),
    "base64": (DIGITS, UPPER, LOWER, "+/"),
}

# P-values are binned on a log scale, with this many levels per power of ten.
_LEVELS_PER_DECADE = 4
# P-values are rarely above 10 ** -2 for human-written strings, and rarely below 10 ** -5 for random ones.
_CLEAR_DECADES, _HOPELESS_DECADES = 2, 5


def run_randomness_tests(tokens: DataFrame) -> DataFrame:
    """Replace the ``token`` column with its encoding, length_class and p-values from four uniform randomness tests.

    The encoding is the smallest alphabet in ``ENCODINGS`` that covers the token, with URL-safe base64 treated as
    base64. Letter-only tokens are treated as base62, since a long random key almost always contains a digit.

    - p_symbols, p_classes: chi-squared goodness-of-fit tests on symbol and character class frequencies.
    - p_runs: runs test on the number of transitions between character classes.
    - p_serial: serial correlation test on adjacent symbol values.

    p_value is the Sidak-corrected minimum of the four, so it is approximately uniform for random tokens.
    """
    passthrough_cols = [name for name in tokens.columns if name != "token"]
    encoding_cases = " ".join(
        f"WHEN token RLIKE '^[{''.join(classes)}]*$' THEN '{name}'"
        for name, classes in ENCODINGS.items()
    )
    class_map_entries = ", ".join(
        f"'{name}', array{classes}" for name, classes in ENCODINGS.items()
    )
    power_sum_sql = "aggregate(classes, 0D, (total, members) -> total + pow(length(members) / k, {}))".format
    projections = (
        {"token": "translate(token, '-_=', '+/')"},
        {
            "encoding": f"CASE WHEN token RLIKE '^[A-Za-z]*$' THEN 'base62' {encoding_cases} END",
            "n": "length(token)",
        },
        {
            "classes": f"map({class_map_entries})[encoding]",
            "characters": "split(token, '')",
        },
        {"alphabet": "array_join(classes, '')", "k": "length(array_join(classes, ''))"},
        {
            "centred": "transform(characters, symbol -> instr(alphabet, symbol) - (k + 1) / 2)",
            "kinds": "transform(characters, symbol -> if(symbol < '0', 0, ascii(symbol) DIV 32))",
            "same": power_sum_sql(2),
            "thrice": power_sum_sql(3),
            "symbol_misfit": _chi_squared_sql("split(alphabet, '')"),
            "class_misfit": _chi_squared_sql("classes"),
        },
        {
            "z_symbols": _chi_squared_to_z_sql("symbol_misfit", "(k - 1)"),
            "z_classes": _chi_squared_to_z_sql("class_misfit", "(size(classes) - 1)"),
            "z_runs": f"abs(try_divide({_sum_adjacent_pairs_sql('kinds', 'double(one = next)')} - (n - 1) * same,"
            " sqrt((n - 1) * same * (1 - same) + 2 * (n - 2) * (thrice - same * same))))",
            "z_serial": f"abs(try_divide({_sum_adjacent_pairs_sql('centred', 'one * next')}, (k * k - 1) / 12 * sqrt(n - 1)))",
        },
        {
            "p_symbols": _normal_upper_tail_sql("z_symbols"),
            "p_classes": _normal_upper_tail_sql("z_classes"),
            "p_runs": f"2 * {_normal_upper_tail_sql('z_runs')}",
            "p_serial": f"2 * {_normal_upper_tail_sql('z_serial')}",
        },
        {
            "p_value": "-expm1(4 * log1p(-least(p_symbols, p_classes, p_runs, p_serial, 0.999D)))",
            "length_class": "int(2 * log2(n))",
        },
    )
    for projection in projections:
        tokens = tokens.withColumns(
            {name: expr(sql) for name, sql in projection.items()}
        )
    return tokens.select(
        *passthrough_cols,
        "encoding",
        "length_class",
        "p_symbols",
        "p_classes",
        "p_runs",
        "p_serial",
        "p_value",
    )


def select_random_tokens(
    test_results: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Filter ``run_randomness_tests`` output to random tokens, approximately controlling the false discovery rate.

    Each (encoding, length_class) stratum has its own threshold, since short strings pass the tests more easily.
    Random tokens have uniform p-values, so the count of high p-values estimates how many random tokens lie above any
    threshold (following Storey, 2002). Any excess is counted as false discoveries, i.e. human-written strings. The
    lowest p-value threshold whose estimated rate is within ``false_discovery_rate`` is used.
    """
    stratum_cols = ["encoding", "length_class"]
    level = greatest(
        ceil(-log10("p_value") * _LEVELS_PER_DECADE),
        lit(_CLEAR_DECADES * _LEVELS_PER_DECADE),
    )
    candidates = test_results.where(
        col("p_value") >= 10.0**-_HOPELESS_DECADES
    ).withColumn("level", level)
    cumulative_window = Window.partitionBy(*stratum_cols).orderBy("level")
    high_p_count = F.sum(
        when(col("level") == _CLEAR_DECADES * _LEVELS_PER_DECADE, col("count"))
    ).over(cumulative_window)
    expected_count = (
        high_p_count
        / (1 - 10.0**-_CLEAR_DECADES)
        * (1 - F.pow(10.0, -col("level") / _LEVELS_PER_DECADE))
    )
    fdr_by_level = (
        candidates.groupBy(*stratum_cols, "level")
        .count()
        .withColumn("rate", 1 - expected_count / F.sum("count").over(cumulative_window))
    )
    thresholds = (
        fdr_by_level.where(col("rate") <= false_discovery_rate + 1e-9)
        .groupBy(*stratum_cols)
        .agg(F.max("level").alias("cut"))
    )
    # Safe to broadcast: there are at most 62 length classes per encoding.
    return (
        candidates.join(broadcast(thresholds), stratum_cols)
        .where("level <= cut")
        .drop("level", "cut")
    )


def _chi_squared_sql(categories: str) -> str:
    """Build SQL for the token's Pearson chi-squared statistic. Each category is a string of the characters in it."""
    observed_sql = "(n - length(if(length(cell) = 1, replace(token, cell), translate(token, cell, ''))))"
    return f"aggregate({categories}, 0D, (total, cell) -> total + pow({observed_sql}, 2) / length(cell)) * k / nullif(n, 0) - n"


def _sum_adjacent_pairs_sql(values: str, term: str) -> str:
    """Build SQL that sums ``term`` over adjacent array elements, which it references as ``one`` and ``next``."""
    terms = f"zip_with({values}, slice({values}, 2, n), (one, next) -> coalesce({term}, 0D))"
    return f"aggregate({terms}, 0D, (total, term) -> total + term)"


def _chi_squared_to_z_sql(statistic: str, dof: str) -> str:
    """Build SQL that converts a chi-squared statistic to a z-score (Wilson and Hilferty, 1931)."""
    return f"(cbrt({statistic} / {dof}) - 1 + 2 / (9 * {dof})) / sqrt(2 / (9 * {dof}))"


def _normal_upper_tail_sql(z: str) -> str:
    """Build SQL for the standard normal upper tail, using the logistic approximation of Bowling et al. (2009)."""
    return f"1 / (1 + exp(1.5976 * {z} + 0.07056 * pow({z}, 3)))"
