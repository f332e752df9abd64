"""DuckDB reference queries for the outlier jobs."""

from crescendo.plans.streams_sql import GROWTH_RATES

_GROWTH = f"(SELECT artist_id, seq, week, growth_1w AS y FROM ({GROWTH_RATES}) WHERE growth_1w IS NOT NULL)"

WITHOUT_OUTLIERS = f"""
SELECT *, (y - avg(y) OVER ()) / nullif(stddev_samp(y) OVER (), 0) AS z FROM {_GROWTH} QUALIFY abs(z) < 3
"""

WINSORIZED = f"""
SELECT artist_id, seq, week, y, least(greatest(y, lower_bound), upper_bound) AS y_capped,
       y NOT BETWEEN lower_bound AND upper_bound AS was_capped, lower_bound, upper_bound
FROM (
    SELECT *, quantile_cont(y, 0.01) OVER () AS lower_bound, quantile_cont(y, 0.99) OVER () AS upper_bound
    FROM {_GROWTH}
)
"""

IQR_OUTLIERS = f"""
SELECT artist_id, seq, week, y, CASE WHEN y < q1 THEN 'low' ELSE 'high' END AS side,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM (SELECT *, quantile_cont(y, 0.25) OVER () AS q1, quantile_cont(y, 0.75) OVER () AS q3 FROM {_GROWTH})
WHERE y NOT BETWEEN lower_fence AND upper_fence
"""

LOG_TRANSFORMED = f"""
SELECT artist_id, seq, week, y, ln(1 + y + shift) AS y_logged, shift
FROM (SELECT *, CASE WHEN min(y) OVER () <= 0 THEN abs(min(y) OVER ()) + 1 ELSE 0 END AS shift FROM {_GROWTH})
"""
