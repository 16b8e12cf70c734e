SELECT aid, tname, metric, log10(view_count) AS log_views, log10(value) AS log_value
FROM (
    SELECT aid, tname, view_count, 'like' AS metric, like_count AS value FROM weekly_videos
    UNION ALL SELECT aid, tname, view_count, 'reply', reply_count FROM weekly_videos
    UNION ALL SELECT aid, tname, view_count, 'danmaku', danmaku_count FROM weekly_videos
    UNION ALL SELECT aid, tname, view_count, 'share', share_count FROM weekly_videos
) AS pairs
WHERE view_count > 0 AND value > 0
