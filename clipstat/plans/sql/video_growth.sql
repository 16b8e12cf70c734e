WITH loads AS (
    SELECT aid, DATE '1970-01-01' + CAST(floor(epoch(insert_time) / 86400) AS INTEGER) AS load_day, max(view_count) AS v,
           max(like_count) AS l, max(reply_count) AS r, max(danmaku_count) AS d, max(share_count) AS s
    FROM weekly_videos WHERE insert_time IS NOT NULL GROUP BY 1, 2
)
SELECT aid, load_day, lag(load_day) OVER w AS previous_day,
       v - lag(v) OVER w AS views_gained, l - lag(l) OVER w AS likes_gained,
       r - lag(r) OVER w AS replies_gained, d - lag(d) OVER w AS danmaku_gained,
       s - lag(s) OVER w AS shares_gained
FROM loads
WINDOW w AS (PARTITION BY aid ORDER BY load_day)
QUALIFY lag(load_day) OVER w IS NOT NULL
