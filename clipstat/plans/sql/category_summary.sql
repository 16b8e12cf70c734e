SELECT tname, count(*) AS video_count,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct,
       avg(view_count) AS avg_view_count,
       CAST(sum(view_count) AS BIGINT) AS total_views,
       CAST(sum(like_count) AS BIGINT) AS total_likes
FROM weekly_videos GROUP BY tname
