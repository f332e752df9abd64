"""DuckDB SQL equivalents of the jobs that analyse saved results documents."""

from crescendo.plans.feeds_sql import finite_or_null_sql

_MODELS = """(
    WITH documents AS (
        SELECT run_name, CASE WHEN json_valid(results_json) THEN results_json::JSON END AS doc FROM saved_results
    ),
    entries AS (
        SELECT run_name, doc, item.key AS name, item.value AS entry,
               coalesce((item.value ->> 'is_multihorizon') = 'true', false) AS has_horizons
        FROM (SELECT *, unnest(map_entries((doc -> 'models')::MAP(VARCHAR, JSON))) AS item FROM documents)
    )
    SELECT run_name, doc, name AS model, entry FROM entries WHERE NOT has_horizons
    UNION ALL
    SELECT run_name, doc, name || '_' || horizon.key, horizon.value
    FROM (
        SELECT *, unnest(map_entries((entry -> 'horizons')::MAP(VARCHAR, JSON))) AS horizon
        FROM entries WHERE has_horizons
    )
)"""


def _json_number_sql(json_column: str, path: str) -> str:
    return finite_or_null_sql(f"({json_column} ->> '$.{path}')::DOUBLE")


_METRIC_EXPRESSIONS = ", ".join(
    f"coalesce({_json_number_sql('entry', f'{split}_metrics.{metric}')}, 0) AS {split}_{metric}"
    for split in ("train", "test")
    for metric in ("rmse", "mae", "r2")
)

RANKED_MODELS = f"""
SELECT run_name, model, row_number() OVER (PARTITION BY run_name ORDER BY test_r2 DESC, model)::INTEGER AS rank,
       train_rmse, train_mae, train_r2, test_rmse, test_mae, test_r2,
       row_number() OVER (PARTITION BY run_name ORDER BY test_rmse, model) = 1 AS best_rmse,
       CASE WHEN test_r2 >= 0.7 THEN 'excellent' WHEN test_r2 >= 0.5 THEN 'good' WHEN test_r2 >= 0.3 THEN 'moderate'
            ELSE 'limited' END AS band,
       CASE WHEN regexp_matches(lower(model), 'linear|ridge|lasso') THEN 'linear' ELSE 'tree' END AS family,
       coalesce((doc ->> '$.config.include_cumulative_features')::BOOLEAN, false) AS leakage_warning
FROM (SELECT run_name, model, doc, {_METRIC_EXPRESSIONS} FROM {_MODELS})
"""

STABILITY = rf"""
SELECT run_name, model,
       array_to_string(
           [upper(part[1]) || lower(part[2:]) FOR part IN regexp_extract_all(replace(model, '_', ' '), '\pL+|\PL+')], ''
       ) AS title,
       {_json_number_sql("entry", "test_metrics.r2")} AS test_r2,
       {_json_number_sql("entry", "cv_scores.r2_mean")} AS cv_r2_mean,
       {_json_number_sql("entry", "cv_scores.r2_std")} AS cv_r2_std,
       test_r2 - cv_r2_mean AS gap, abs(gap) <= cv_r2_std AS is_stable
FROM {_MODELS}
"""

IMPORTANCE_MATRIX = f"""
WITH lists AS (
    SELECT * FROM (SELECT run_name, model, (entry -> 'feature_importance')::JSON[] AS items FROM {_MODELS})
    WHERE len(items) > 0
),
listed AS (
    SELECT run_name, model, item ->> 'feature' AS feature, min(place) AS place,
           arg_min(coalesce({_json_number_sql("item", "importance")}, 0), place) AS importance
    FROM (SELECT run_name, model, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM lists) GROUP BY ALL
),
cells AS (
    SELECT run_name, feature, model, coalesce(listed.importance, 0) AS importance,
           avg(coalesce(listed.importance, 0)) OVER (PARTITION BY run_name, feature) AS mean_importance
    FROM (SELECT DISTINCT run_name, feature FROM listed WHERE place <= 15 AND feature IS NOT NULL)
    JOIN lists USING (run_name) LEFT JOIN listed USING (run_name, model, feature)
)
SELECT *, dense_rank() OVER (PARTITION BY run_name ORDER BY round(mean_importance, 12) DESC, feature)::INTEGER AS rank
FROM cells QUALIFY rank <= 15
"""
