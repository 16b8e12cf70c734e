SELECT aid, duration, CAST(duration AS DOUBLE) / 60 AS duration_min FROM weekly_videos
