WITH points AS (
    SELECT aid, tname, metric, log10(view_count) AS log_views, log10(value) AS log_value
    FROM (
        SELECT aid, tname, view_count, 'like' AS metric, like_count AS value FROM weekly_videos
        UNION ALL SELECT aid, tname, view_count, 'reply', reply_count FROM weekly_videos
        UNION ALL SELECT aid, tname, view_count, 'danmaku', danmaku_count FROM weekly_videos
        UNION ALL SELECT aid, tname, view_count, 'share', share_count FROM weekly_videos
    ) AS pairs
    WHERE view_count > 0 AND value > 0
), fitted AS (
    SELECT *, count(*) OVER one AS n,
           regr_intercept(log_value, log_views) OVER one + regr_slope(log_value, log_views) OVER one * log_views AS expected
    FROM points
    WINDOW one AS (PARTITION BY metric, tname)
    QUALIFY count(*) OVER one >= 3 AND min(log_views) OVER one < max(log_views) OVER one
), spread AS (
    SELECT *, sqrt(sum((log_value - expected) ** 2) OVER (PARTITION BY metric, tname) / (n - 2)) AS spread
    FROM fitted
)
SELECT aid, tname, metric, log_views, log_value, 10 ** expected AS expected_count,
       (log_value - expected) / spread AS score
FROM spread
WHERE abs(log_value - expected) > greatest(3 * spread, 0.000001)
