SELECT owner_name, total_views, video_count, CAST(rank AS INTEGER) AS rank
FROM (
    SELECT owner_name, CAST(sum(view_count) AS BIGINT) AS total_views, count(*) AS video_count,
           row_number() OVER (ORDER BY sum(view_count) DESC NULLS LAST, owner_name ASC NULLS LAST) AS rank
    FROM weekly_videos GROUP BY owner_name
) AS ranked
WHERE rank <= 10
