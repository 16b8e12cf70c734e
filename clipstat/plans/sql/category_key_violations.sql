SELECT tid, count(*) AS row_count FROM video_categories GROUP BY tid HAVING count(*) > 1
