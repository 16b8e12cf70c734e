WITH loads AS (
    SELECT aid, DATE '1970-01-01' + CAST(floor(epoch(insert_time) / 86400) AS INTEGER) AS load_day, count(*) AS n
    FROM weekly_videos GROUP BY 1, 2
), marked AS (
    SELECT load_day, n,
           CASE WHEN load_day IS NOT DISTINCT FROM first_value(load_day) OVER (PARTITION BY aid ORDER BY load_day NULLS FIRST) THEN 1 ELSE 0 END AS is_new
    FROM loads
)
SELECT load_day, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS video_count,
       CAST(sum(is_new) AS BIGINT) AS new_videos, CAST(count(*) - sum(is_new) AS BIGINT) AS reloaded_videos
FROM marked GROUP BY load_day
