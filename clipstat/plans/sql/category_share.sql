WITH c AS (SELECT tname, count(*) AS video_count FROM weekly_videos GROUP BY tname)
SELECT tname, video_count,
       100.0 * video_count / sum(video_count) OVER () AS share_pct,
       printf('%.1f', 100.0 * video_count / sum(video_count) OVER ()) || '%' AS share_label
FROM c
