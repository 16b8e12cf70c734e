SELECT aid, bvid, title, tname, owner_mid, owner_name, pubdate, duration, description, dynamic, pic_url, view_count, danmaku_count, reply_count, favorite_count, coin_count, share_count, like_count, cid, dimension_width, dimension_height, short_link, rcmd_reason, timezone('UTC', insert_time) AS insert_time FROM weekly_videos
