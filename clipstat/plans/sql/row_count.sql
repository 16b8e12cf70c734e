SELECT count(*) AS row_count FROM weekly_videos
