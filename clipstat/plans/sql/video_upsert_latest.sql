SELECT aid, bvid, title, tname, owner_mid, owner_name, pubdate, duration, description, dynamic, pic_url, view_count, danmaku_count, reply_count, favorite_count, coin_count, share_count, like_count, cid, dimension_width, dimension_height, short_link, rcmd_reason, timezone('UTC', insert_time) AS insert_time
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY aid
        ORDER BY insert_time DESC NULLS LAST, view_count DESC NULLS LAST,
            md5(concat_ws('|', coalesce(CAST(aid AS VARCHAR), '~'),
                coalesce(CAST(bvid AS VARCHAR), '~'),
                coalesce(CAST(title AS VARCHAR), '~'),
                coalesce(CAST(tname AS VARCHAR), '~'),
                coalesce(CAST(owner_mid AS VARCHAR), '~'),
                coalesce(CAST(owner_name AS VARCHAR), '~'),
                coalesce(CAST(pubdate AS VARCHAR), '~'),
                coalesce(CAST(duration AS VARCHAR), '~'),
                coalesce(CAST(description AS VARCHAR), '~'),
                coalesce(CAST(dynamic AS VARCHAR), '~'),
                coalesce(CAST(pic_url AS VARCHAR), '~'),
                coalesce(CAST(danmaku_count AS VARCHAR), '~'),
                coalesce(CAST(reply_count AS VARCHAR), '~'),
                coalesce(CAST(favorite_count AS VARCHAR), '~'),
                coalesce(CAST(coin_count AS VARCHAR), '~'),
                coalesce(CAST(share_count AS VARCHAR), '~'),
                coalesce(CAST(like_count AS VARCHAR), '~'),
                coalesce(CAST(cid AS VARCHAR), '~'),
                coalesce(CAST(dimension_width AS VARCHAR), '~'),
                coalesce(CAST(dimension_height AS VARCHAR), '~'),
                coalesce(CAST(short_link AS VARCHAR), '~'),
                coalesce(CAST(rcmd_reason AS VARCHAR), '~'))) DESC
    ) AS pick
    FROM weekly_videos
) AS ranked
WHERE pick = 1
