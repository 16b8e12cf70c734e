SELECT aid, count(*) AS row_count FROM weekly_videos GROUP BY aid HAVING count(*) > 1
