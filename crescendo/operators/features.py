"""Select features from a panel's schema and compute them along with the prediction target."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame

from crescendo.functions import windows
from crescendo.functions.windows import WindowExpression
from crescendo.operators.frames import get_numeric_columns
from crescendo.operators.series import Series
from crescendo.sources.schemas import CUMULATIVE_STREAMS, STREAM_COUNT

log = logging.getLogger(__name__)

# Column name keywords that select feature source columns, and the subset that also gets growth features.
KEY_MEASURE_KEYWORDS = ("stream", "follower", "engagement", "ticket", "sales")
GROWTH_KEYWORDS = ("stream", "follower")

ColumnCount = int | Literal["all"]

GROWTH_PERIODS = (1, 4)
MOMENTUM_WINDOWS = (8, 12)


@dataclass(frozen=True)
class FeatureOptions:
    """Configuration for the prediction target and features.

    Attributes:
        target_col: The measure whose row-over-row growth is predicted. No feature is derived from it.
        use_cumulative: Predict cumulative streams ``horizon`` rows ahead instead.
        include_cumulative_features: Derive features from cumulative streams even when they are the target. This
            causes target leakage and is for comparison only.
        observed_target_only: Leave the target null where the measure is null. Otherwise the measure is
            forward-filled, which implies zero growth. That suits gaps in a regular feed, but not a feed that only
            reports weeks with sales.
        lags: The lags to compute. All become features, unless ``model_lags`` specifies a subset.
        rolling_windows: Trailing window sizes. Each requires a non-null fraction of at least ``min_window_share``.
        key_words: Column name keywords that select columns for lag features. The first ``rolling_columns`` matches,
            in panel order, also get rolling features; ``all`` selects every match.
        growth_words: Column name keywords for growth features, limited to the first ``growth_columns`` matches.
        lag_growth: Lag growth features by one row, so that no feature uses the current week.
        exclude: Additional columns to exclude as feature sources.
    """

    target_col: str = STREAM_COUNT
    use_cumulative: bool = False
    include_cumulative_features: bool = False
    observed_target_only: bool = False
    horizon: int = 1
    lags: tuple[int, ...] = (1, 2, 4)
    model_lags: tuple[int, ...] | None = None
    rolling_windows: tuple[int, ...] = (4, 8)
    min_window_share: float = windows.MIN_WINDOW_FRACTION
    key_words: tuple[str, ...] = KEY_MEASURE_KEYWORDS
    rolling_columns: ColumnCount = 5
    growth_words: tuple[str, ...] = GROWTH_KEYWORDS
    growth_columns: ColumnCount = 3
    lag_growth: bool = False
    exclude: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.use_cumulative and self.target_col != STREAM_COUNT:
            raise ValueError(
                f"Only {STREAM_COUNT} has a running total to predict, not {self.target_col}"
            )
        if not set(self.model_lags or ()) <= set(self.lags):
            raise ValueError(
                f"model_lags {self.model_lags} must be among the lags {self.lags}"
            )
        if any(
            count != "all" and count < 0
            for count in (self.rolling_columns, self.growth_columns)
        ):
            raise ValueError("A number of columns is 'all' or at least 0")


GROWTH_OPTIONS = FeatureOptions()
CUMULATIVE_OPTIONS = FeatureOptions(use_cumulative=True)
LEAKY_CUMULATIVE_OPTIONS = FeatureOptions(
    use_cumulative=True, include_cumulative_features=True
)


@dataclass(frozen=True)
class FeatureSet:
    """Column expressions to compute from a panel, with the names of the target and the model's features."""

    target: str
    features: tuple[str, ...]
    columns: Mapping[str, WindowExpression]
    growth_sources: tuple[str, ...]


def build_lag_columns(
    column: str, lags: Sequence[int], prefix: str = ""
) -> dict[str, WindowExpression]:
    """Build a ``<prefix>lagK`` expression for each lag."""
    return {f"{prefix}lag{lag}": windows.lag(column, lag) for lag in lags}


def rolling_columns(
    column: str,
    window_sizes: Sequence[int],
    prefix: str = "",
    min_fraction: float = windows.MIN_WINDOW_FRACTION,
) -> dict[str, WindowExpression]:
    """Build ``<prefix>rollN_mean`` and ``<prefix>rollN_std`` expressions for each window size."""
    statistics = {"mean": windows.rolling_mean, "std": windows.rolling_std}
    return {
        f"{prefix}roll{size}_{name}": statistic(column, size, min_fraction)
        for size in window_sizes
        for name, statistic in statistics.items()
    }


def growth_columns(
    column: str, prefix: str = "", delay: int = 0
) -> dict[str, WindowExpression]:
    """Build ``<prefix>growth_Kw`` expressions over one and four rows. Requires ``with_forward_filled`` first."""
    return {
        f"{prefix}growth_{period}w": windows.growth(bridged(column), period, delay)
        for period in GROWTH_PERIODS
    }


def bridged(column: str) -> str:
    """Return the name of a column's forward-filled copy."""
    return f"_bridged_{column}"


def with_forward_filled(series: Series, columns: Sequence[str]) -> Series:
    """Add forward-filled copies of columns, so that growth is measured across missing values."""
    return series.with_running(
        {bridged(column): windows.forward_fill(column) for column in columns}
    )


def with_momentum(series: Series, column: str, prefix: str = "") -> Series:
    """Add ``<prefix>acceleration`` and ``<prefix>momentum_Nw``, which indicate whether growth is accelerating."""
    change_col = "_change"
    changes = with_forward_filled(series, [column]).with_windows(
        {change_col: windows.relative_change(bridged(column), 1)}
    )
    momentum_exprs = {
        f"{prefix}momentum_{size}w": windows.momentum(change_col, size)
        for size in MOMENTUM_WINDOWS
    }
    derived = changes.with_windows(
        {f"{prefix}acceleration": windows.acceleration(change_col), **momentum_exprs}
    )
    return derived.transform(lambda df: df.drop(change_col, bridged(column)))


def get_measure_columns(panel: Series) -> list[str]:
    """Return the panel's numeric non-key columns in schema order."""
    return get_numeric_columns(panel.short, exclude=(*panel.keys, "seq"))


def validate_target(panel: Series, target_col: str) -> None:
    """Raise ``ValueError`` if the target is not one of the panel's measures."""
    if target_col not in get_measure_columns(panel):
        raise ValueError(
            f"Unknown target column {target_col!r}: the panel has {get_measure_columns(panel)}"
        )


def select_features(
    panel: Series, options: FeatureOptions = GROWTH_OPTIONS
) -> FeatureSet:
    """Build the feature set for the given options, using only the panel's schema."""
    validate_target(panel, options.target_col)
    measures = get_measure_columns(panel)
    is_cumulative = options.use_cumulative and CUMULATIVE_STREAMS in measures
    if options.use_cumulative and not is_cumulative:
        log.warning("The panel has no running total: predicting growth instead")
    excluded_cols = set(options.exclude)
    if is_cumulative and options.include_cumulative_features:
        log.warning(
            "The running total leaks the target into the features: use these scores for comparison only"
        )
    elif is_cumulative:
        excluded_cols.add(CUMULATIVE_STREAMS)

    source_cols = [
        column
        for column in measures
        if options.target_col not in column and column not in excluded_cols
    ]
    growth_sources = _filter_columns_by_keywords(
        source_cols, options.growth_words, options.growth_columns
    )
    model_lags = options.lags if options.model_lags is None else options.model_lags

    features, extra_lags = {}, {}
    for column in _filter_columns_by_keywords(source_cols, options.key_words):
        features |= build_lag_columns(
            column, [lag for lag in options.lags if lag in model_lags], f"{column}_"
        )
        extra_lags |= build_lag_columns(
            column, [lag for lag in options.lags if lag not in model_lags], f"{column}_"
        )
    for column in _filter_columns_by_keywords(
        source_cols, options.key_words, options.rolling_columns
    ):
        features |= rolling_columns(
            column, options.rolling_windows, f"{column}_", options.min_window_share
        )
    for column in growth_sources:
        features |= growth_columns(column, f"{column}_", delay=int(options.lag_growth))

    target = f"{options.target_col}_target"
    if is_cumulative:
        target += "" if options.horizon == 1 else f"_{options.horizon}w"
        label = windows.lead(CUMULATIVE_STREAMS, options.horizon)
    else:
        growth_sources.append(options.target_col)
        label = windows.growth(bridged(options.target_col), 1)
        label = (
            windows.propagate_nulls(label, options.target_col)
            if options.observed_target_only
            else label
        )
    return FeatureSet(
        target,
        tuple(features),
        {target: label, **features, **extra_lags},
        tuple(growth_sources),
    )


def derive_features(panel: Series, *feature_sets: FeatureSet) -> DataFrame:
    """Add the columns of the given feature sets to the panel's rows, using a single shuffle and sort."""
    source_cols = list(
        dict.fromkeys(
            column
            for feature_set in feature_sets
            for column in feature_set.growth_sources
        )
    )
    columns = {
        name: column
        for feature_set in feature_sets
        for name, column in feature_set.columns.items()
    }
    return (
        with_forward_filled(panel.spread(), source_cols)
        .with_windows(columns)
        .rows.drop(*map(bridged, source_cols))
    )


def _filter_columns_by_keywords(
    columns: Sequence[str], words: Sequence[str], limit: ColumnCount = "all"
) -> list[str]:
    matches = [
        column
        for column in columns
        if any(word.lower() in column.lower() for word in words)
    ]
    return matches if limit == "all" else matches[:limit]
