SELECT tname, avg(view_count) AS avg_view_count,
       CAST(row_number() OVER (ORDER BY avg(view_count) DESC NULLS LAST, tname ASC NULLS LAST) AS INTEGER) AS rank
FROM weekly_videos GROUP BY tname
