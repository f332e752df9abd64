"""DuckDB reference queries for the feature tables, the training set and their reports."""

from crescendo.plans.feeds_sql import (
    ARTIST_WINDOW,
    forward_fill_sql,
    pct_change_sql,
    clip_growth_sql,
    rolling_aggregate_sql,
)
from crescendo.plans.panel_quality_sql import null_counts_sql
from crescendo.plans.panel_sql import PANEL
from crescendo.sources.schemas import (
    CUMULATIVE_STREAMS,
    ETHNICITIES,
    PANEL_LANGUAGES,
    REACH_SOURCES,
    STREAM_COUNT,
)

_SOURCE_COLUMNS = (
    STREAM_COUNT,
    CUMULATIVE_STREAMS,
    "st_num_tickets",
    *REACH_SOURCES,
    "engagement_rate",
    *ETHNICITIES,
    *PANEL_LANGUAGES,
)


def _features(*excluded_columns: str) -> dict[str, str]:
    source_columns = [
        column for column in _SOURCE_COLUMNS if column not in excluded_columns
    ]
    growth_columns = [
        column
        for column in source_columns
        if "stream" in column or "follower" in column
    ]
    lag_features = {
        f"{column}_lag{periods}": f"lag({column}, {periods}) OVER history"
        for column in source_columns
        for periods in (1, 2, 4)
    }
    rolling_features = {
        f"{column}_roll{window_size}_{name}": rolling_aggregate_sql(
            aggregate, column, window_size
        )
        for column in source_columns[:5]
        for window_size in (4, 8)
        for name, aggregate in (("mean", "avg"), ("std", "stddev_samp"))
    }
    growth_features = {
        f"{column}_growth_{periods}w": clip_growth_sql(
            pct_change_sql(f"bridged_{column}", periods)
        )
        for column in growth_columns[:3]
        for periods in (1, 4)
    }
    return lag_features | rolling_features | growth_features


def _build_feature_table_query(target: str, features: dict[str, str]) -> str:
    forward_fill_exprs = ", ".join(
        f"{forward_fill_sql(column)} AS bridged_{column}" for column in _SOURCE_COLUMNS
    )
    return f"""
    SELECT artist_id, seq, week, {target} AS number_of_streams_target,
           {", ".join(f"{expr} AS {name}" for name, expr in features.items())},
           {clip_growth_sql("p")} - lag({clip_growth_sql("p")}) OVER history AS number_of_streams_acceleration,
           {rolling_aggregate_sql("avg", "p", 4)} - {rolling_aggregate_sql("avg", "p", 8)} AS number_of_streams_momentum_8w,
           {rolling_aggregate_sql("avg", "p", 4)} - {rolling_aggregate_sql("avg", "p", 12)} AS number_of_streams_momentum_12w
    FROM (
        SELECT *, {pct_change_sql("bridged_number_of_streams", 1)} AS p
        FROM (SELECT *, {forward_fill_exprs} FROM ({PANEL}) {ARTIST_WINDOW})
        {ARTIST_WINDOW}
    )
    {ARTIST_WINDOW}
    """


def _standardise_sql(column: str) -> str:
    over_train = f"(CASE WHEN split = 'train' THEN {column} END) OVER ()"
    return f"IF(min{over_train} = max{over_train}, {column} - min{over_train}, ({column} - avg{over_train}) / stddev_pop{over_train})"


_FEATURES_BY_MODE = {
    "growth": _features(STREAM_COUNT),
    "cumulative": _features(STREAM_COUNT, CUMULATIVE_STREAMS),
    "tickets": _features("st_num_tickets"),
}
GROWTH_FEATURES = list(_FEATURES_BY_MODE["growth"])
CUMULATIVE_FEATURES = list(_FEATURES_BY_MODE["cumulative"])

GROWTH_FEATURE_TABLE = _build_feature_table_query(
    clip_growth_sql("p"), _FEATURES_BY_MODE["growth"]
)

CUMULATIVE_FEATURE_TABLE = _build_feature_table_query(
    f"lead({CUMULATIVE_STREAMS}) OVER history", _FEATURES_BY_MODE["cumulative"]
)

FEATURE_LISTS = " UNION ALL ".join(
    f"""
    SELECT '{mode}' AS mode, column_name AS feature, list_position({list(features)}, column_name)::INTEGER AS position,
           n_missing, 100 * n_missing / nullif((SELECT count(*) FROM ({PANEL})), 0) AS missing_pct
    FROM {null_counts_sql(f"({_build_feature_table_query('0', features)})")} WHERE column_name IN {tuple(features)}"""
    for mode, features in _FEATURES_BY_MODE.items()
)

_UNSCALED_TRAINING_SET = f"""(
    SELECT artist_id, seq, week, row_number() OVER (ORDER BY week, artist_id, seq) - 1 AS ordinal,
           CASE WHEN row_number() OVER (ORDER BY week, artist_id, seq) <= count(*) OVER () * 4 // 5
                THEN 'train' ELSE 'test' END AS split,
           ln(1 + y + CASE WHEN min(y) OVER () <= 0 THEN abs(min(y) OVER ()) + 1 ELSE 0 END) AS label,
           {", ".join(f"{feature}::DOUBLE AS {feature}" for feature in GROWTH_FEATURES)}
    FROM (SELECT *, number_of_streams_target AS y FROM ({GROWTH_FEATURE_TABLE}))
    WHERE {" AND ".join(f"{column} IS NOT NULL" for column in ("y", *GROWTH_FEATURES))}
)"""

TRAINING_SET = f"""
SELECT * REPLACE ({", ".join(f"{_standardise_sql(feature)} AS {feature}" for feature in GROWTH_FEATURES)}) FROM {_UNSCALED_TRAINING_SET}
"""

SPLITS_AND_FOLDS = f"""
WITH prepared AS MATERIALIZED {_UNSCALED_TRAINING_SET},
sizes AS (SELECT count(*) AS n, count(*) FILTER (split = 'train') AS m, m // 6 AS t FROM prepared),
folds AS (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM sizes),
roles(fold, role, low, high) AS (
    SELECT 0, 'train', 0, m FROM sizes
    UNION ALL SELECT 0, 'test', m, n FROM sizes
    UNION ALL SELECT fold, 'train', 0, m - (6 - fold) * t FROM folds
    UNION ALL SELECT fold, 'validation', m - (6 - fold) * t, m - (5 - fold) * t FROM folds
)
SELECT fold, role, count(ordinal) AS n_rows, count(DISTINCT artist_id) AS n_artists,
       min(week) AS first_week, max(week) AS last_week
FROM roles LEFT JOIN prepared ON ordinal >= low AND ordinal < high GROUP BY fold, role
"""

# Add a null placeholder row per feature so it still appears in the results when the training split is empty.
_UNPIVOTED_TRAIN_ROWS = f"""(
    SELECT ordinal, label, feature, x FROM (SELECT * FROM {_UNSCALED_TRAINING_SET} WHERE split = 'train')
    UNPIVOT (x FOR feature IN ({", ".join(GROWTH_FEATURES)}))
    UNION ALL SELECT -1, NULL, unnest({GROWTH_FEATURES}), NULL
)"""

_RANKED_FEATURES = f"""(
    SELECT *, row_number() OVER (ORDER BY round(abs(correlation), 9) DESC NULLS LAST, feature)::INTEGER AS rank
    FROM (
        SELECT feature, CASE WHEN min(x) < max(x) AND min(label) < max(label) THEN corr(label, x) END AS correlation,
               regr_slope(label, x) AS slope, regr_intercept(label, x) AS intercept, min(x) AS x_min, max(x) AS x_max
        FROM {_UNPIVOTED_TRAIN_ROWS} GROUP BY feature
    )
)"""

CONTRIBUTIONS = f"""
SELECT feature, correlation, abs(correlation) AS abs_correlation,
       CASE WHEN correlation > 0 THEN 'Positive' ELSE 'Negative' END AS contribution_type, rank, rank <= 15 AS in_top_15
FROM {_RANKED_FEATURES}
"""

TREND_LINES = f"""
SELECT feature, rank, correlation, slope, intercept, x_min, x_max
FROM {_RANKED_FEATURES} WHERE rank <= 6 AND correlation IS NOT NULL
"""

FEATURE_CORRELATIONS = f"""
WITH cells AS MATERIALIZED {_UNPIVOTED_TRAIN_ROWS}
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.x) < max(a.x) AND min(b.x) < max(b.x) THEN corr(a.x, b.x) END AS correlation
FROM cells AS a JOIN cells AS b ON a.ordinal = b.ordinal AND a.feature < b.feature GROUP BY ALL
"""
