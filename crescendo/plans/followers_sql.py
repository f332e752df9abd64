"""DuckDB reference queries for the follower count jobs."""

from crescendo.plans.feeds_sql import (
    ARTIST_WINDOW,
    FOLLOWER_HISTORY,
    forward_fill_sql,
    rolling,
)

ROLLING_FEATURES = f"""
SELECT artist_id, seq, week, max_following, {rolling("max_following", (4, 8, 12), "max_following_")}
FROM {FOLLOWER_HISTORY} {ARTIST_WINDOW}
"""

FILL_METHODS = f"""
SELECT artist_id, seq, week, max_following,
       coalesce(max_following, avg(max_following) OVER ()) AS by_mean,
       coalesce(max_following, median(max_following::DOUBLE) OVER ()) AS by_median,
       {forward_fill_sql("max_following")} AS by_forward,
       first_value(max_following IGNORE NULLS) OVER (history ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
       AS by_backward,
       max_following IS NULL AS dropped
FROM {FOLLOWER_HISTORY} {ARTIST_WINDOW}
"""
