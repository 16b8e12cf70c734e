SELECT tname, count(*) AS video_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, tname ASC NULLS LAST) AS INTEGER) AS rank
FROM weekly_videos GROUP BY tname
