SELECT aid, title, tname, owner_name,
       make_timestamp(pubdate * 1000000) AS pubdate,
       duration, view_count, danmaku_count, reply_count, favorite_count, coin_count, share_count, like_count,
       CAST(duration AS DOUBLE) / 60 AS duration_min
FROM weekly_videos
