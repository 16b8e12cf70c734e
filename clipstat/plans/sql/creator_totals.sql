SELECT owner_name, CAST(sum(view_count) AS BIGINT) AS total_views, count(*) AS video_count
FROM weekly_videos GROUP BY owner_name
