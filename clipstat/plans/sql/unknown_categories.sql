SELECT v.tname, count(*) AS row_count
FROM weekly_videos AS v
WHERE v.tname IS NOT NULL AND v.tname NOT IN (SELECT tname FROM video_categories WHERE tname IS NOT NULL)
GROUP BY v.tname
