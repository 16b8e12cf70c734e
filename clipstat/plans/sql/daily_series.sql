WITH d AS (
    SELECT DATE '1970-01-01' + CAST(floor(pubdate / 86400) AS INTEGER) AS pubdate_day,
           CAST(sum(view_count) AS BIGINT) AS view_count,
           CAST(sum(like_count) AS BIGINT) AS like_count,
           count(*) AS video_count
    FROM weekly_videos WHERE pubdate IS NOT NULL GROUP BY 1
)
SELECT pubdate_day, CAST(row_number() OVER (ORDER BY pubdate_day) - 1 AS INTEGER) AS x,
       coalesce(view_count, 0) AS view_count, like_count, video_count
FROM d
