SELECT owner_mid, total_views, video_count, CAST(rank AS INTEGER) AS rank
FROM (
    SELECT owner_mid, CAST(sum(view_count) AS BIGINT) AS total_views, count(*) AS video_count,
           row_number() OVER (ORDER BY sum(view_count) DESC NULLS LAST, owner_mid ASC NULLS LAST) AS rank
    FROM weekly_videos GROUP BY owner_mid
) AS ranked
WHERE rank <= 10
