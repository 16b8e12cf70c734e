WITH points AS (
    SELECT aid, tname, metric, log10(view_count) AS log_views, log10(value) AS log_value
    FROM (
        SELECT aid, tname, view_count, 'like' AS metric, like_count AS value FROM weekly_videos
        UNION ALL SELECT aid, tname, view_count, 'reply', reply_count FROM weekly_videos
        UNION ALL SELECT aid, tname, view_count, 'danmaku', danmaku_count FROM weekly_videos
        UNION ALL SELECT aid, tname, view_count, 'share', share_count FROM weekly_videos
    ) AS pairs
    WHERE view_count > 0 AND value > 0
)
SELECT metric, CASE WHEN grouping(tname) = 1 THEN 'all' ELSE 'category' END AS scope, tname,
       count(*) AS point_count,
       CASE WHEN min(log_views) < max(log_views) AND min(log_value) < max(log_value)
            THEN corr(log_views, log_value) END AS correlation,
       CASE WHEN min(log_views) < max(log_views) THEN regr_slope(log_value, log_views) END AS slope,
       CASE WHEN min(log_views) < max(log_views) THEN regr_intercept(log_value, log_views) END AS intercept
FROM points
GROUP BY GROUPING SETS ((metric, tname), (metric))
