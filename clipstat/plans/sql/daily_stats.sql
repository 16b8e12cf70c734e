SELECT DATE '1970-01-01' + CAST(floor(pubdate / 86400) AS INTEGER) AS pubdate_day,
       CAST(sum(view_count) AS BIGINT) AS view_count,
       CAST(sum(like_count) AS BIGINT) AS like_count,
       count(*) AS video_count
FROM weekly_videos GROUP BY 1
