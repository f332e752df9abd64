"""DuckDB SQL equivalents of the jobs that evaluate saved predictions."""

SCORABLE_PREDICTIONS = "(SELECT *, y_true - y_pred AS error FROM saved_predictions WHERE isfinite(y_true) AND isfinite(y_pred))"

MAE = "avg(abs(error)) AS mae"
RMSE = "sqrt(avg(error * error)) AS rmse"
R2 = "CASE WHEN min(y_true) < max(y_true) THEN 1 - avg(error * error) / var_pop(y_true) END AS r2"

OVERALL_METRICS = f"""
SELECT run_name, model, count(*) AS n, count(DISTINCT artist_id) AS n_artists, count(DISTINCT week) AS n_weeks,
       {RMSE}, {MAE}, {R2}, least(min(y_true), min(y_pred)) AS axis_min, greatest(max(y_true), max(y_pred)) AS axis_max
FROM {SCORABLE_PREDICTIONS} GROUP BY run_name, model
"""

ARTIST_ERRORS = f"SELECT run_name, model, artist_id, count(*) AS n, {MAE}, {RMSE}, {R2} FROM {SCORABLE_PREDICTIONS} GROUP BY ALL"

WEEKLY_ERRORS = f"SELECT run_name, model, week, count(*) AS n, {MAE}, {RMSE} FROM {SCORABLE_PREDICTIONS} GROUP BY ALL"

RESIDUAL_HISTOGRAM = f"""
WITH axes AS (
    SELECT run_name, model, CASE WHEN min(error) = max(error) THEN 0.5 ELSE 0 END AS padding,
           min(error) - padding AS low, (max(error) + padding - low) / 50 AS width
    FROM {SCORABLE_PREDICTIONS} GROUP BY run_name, model
),
counts AS (
    SELECT run_name, model, least(floor((error - low) / width), 49) AS bin, count(*) AS n
    FROM {SCORABLE_PREDICTIONS} JOIN axes USING (run_name, model) GROUP BY ALL
)
SELECT run_name, model, bin::INTEGER AS bin, low + bin * width AS bin_start, bin_start + width AS bin_end,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(50)) AS bin FROM axes) LEFT JOIN counts USING (run_name, model, bin)
"""

LONGEST_SERIES = f"""
SELECT run_name, model, artist_id,
       (row_number() OVER (PARTITION BY run_name, model, artist_id ORDER BY week, y_true, y_pred) - 1)::INTEGER
       AS position, artist_rank, week, y_true, y_pred, n, mae, r2
FROM {SCORABLE_PREDICTIONS}
JOIN (
    SELECT *, row_number() OVER (PARTITION BY run_name, model ORDER BY n DESC, artist_id)::INTEGER AS artist_rank
    FROM ({ARTIST_ERRORS}) QUALIFY artist_rank <= 8
) USING (run_name, model, artist_id)
"""

CLASSIFICATION_METRICS = f"""
WITH classed AS (SELECT run_name, model, floor(y_true) AS actual, floor(y_pred) AS predicted FROM {SCORABLE_PREDICTIONS}),
classes AS (
    SELECT run_name, model, size, hits, coalesce(hits / n_predicted, 0) AS exactness, hits / size AS recall
    FROM (
        SELECT run_name, model, actual AS class, count(*) AS size, count(*) FILTER (actual = predicted) AS hits
        FROM classed GROUP BY ALL
    )
    LEFT JOIN (SELECT run_name, model, predicted AS class, count(*) AS n_predicted FROM classed GROUP BY ALL)
    USING (run_name, model, class)
)
SELECT run_name, model, sum(size)::BIGINT AS n, count(*) AS n_classes, sum(hits) / n AS accuracy,
       sum(size * exactness) / n AS weighted_precision, sum(size * recall) / n AS weighted_recall,
       sum(size * coalesce(2 * exactness * recall / nullif(exactness + recall, 0), 0)) / n AS weighted_f1
FROM classes GROUP BY run_name, model
"""

ARTIST_CODES = """
SELECT run_name, model, artist_id, rank() OVER (PARTITION BY run_name, model ORDER BY artist_id) - 1 AS artist_code,
       count(*) AS n_rows
FROM saved_predictions GROUP BY run_name, model, artist_id
"""

PAIRED_COMPARISON = """
WITH losses AS (
    SELECT run_name, model, artist_id, week, avg((y_true - y_pred) ** 2) AS loss
    FROM saved_predictions WHERE isfinite(y_true) AND isfinite(y_pred) GROUP BY ALL
), artists AS (
    SELECT run_name, one.model AS model_a, other.model AS model_b, artist_id,
           count(*) AS n, avg(one.loss) AS a, avg(other.loss) AS b
    FROM losses AS one JOIN losses AS other USING (run_name, artist_id, week) WHERE one.model < other.model GROUP BY ALL
), pairs AS (
    SELECT run_name, model_a, model_b, sum(n)::BIGINT AS n_shared, count(*) AS n_artists, avg(a) AS mse_a,
           avg(b) AS mse_b, avg(a - b) AS mean_diff, stddev_samp(a - b) / sqrt(count(*)) AS std_error
    FROM artists GROUP BY ALL
)
SELECT *, CASE WHEN abs(mean_diff) > 1.96 * std_error THEN IF(mse_a < mse_b, model_a, model_b) END AS winner FROM pairs
"""
