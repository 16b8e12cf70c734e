SELECT tname, count(*) AS video_count FROM weekly_videos GROUP BY tname
