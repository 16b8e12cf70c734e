SELECT tname, count(*) AS video_count, CAST(sum(view_count) AS BIGINT) AS total_views,
       CAST(sum(CASE WHEN view_count IS NOT NULL AND like_count IS NOT NULL THEN like_count END) AS DOUBLE)
         / nullif(sum(CASE WHEN view_count IS NOT NULL AND like_count IS NOT NULL THEN view_count END), 0) AS like_rate,
       CAST(sum(CASE WHEN view_count IS NOT NULL AND reply_count IS NOT NULL THEN reply_count END) AS DOUBLE)
         / nullif(sum(CASE WHEN view_count IS NOT NULL AND reply_count IS NOT NULL THEN view_count END), 0) AS reply_rate,
       CAST(sum(CASE WHEN view_count IS NOT NULL AND danmaku_count IS NOT NULL THEN danmaku_count END) AS DOUBLE)
         / nullif(sum(CASE WHEN view_count IS NOT NULL AND danmaku_count IS NOT NULL THEN view_count END), 0) AS danmaku_rate,
       CAST(sum(CASE WHEN view_count IS NOT NULL AND share_count IS NOT NULL THEN share_count END) AS DOUBLE)
         / nullif(sum(CASE WHEN view_count IS NOT NULL AND share_count IS NOT NULL THEN view_count END), 0) AS share_rate,
       CAST(sum(CASE WHEN view_count IS NOT NULL AND favorite_count IS NOT NULL THEN favorite_count END) AS DOUBLE)
         / nullif(sum(CASE WHEN view_count IS NOT NULL AND favorite_count IS NOT NULL THEN view_count END), 0) AS favorite_rate,
       CAST(sum(CASE WHEN view_count IS NOT NULL AND coin_count IS NOT NULL THEN coin_count END) AS DOUBLE)
         / nullif(sum(CASE WHEN view_count IS NOT NULL AND coin_count IS NOT NULL THEN view_count END), 0) AS coin_rate
FROM weekly_videos GROUP BY tname
