SELECT aid, bvid, title, tname, owner_mid, owner_name, pubdate, duration, description, dynamic, pic_url, view_count, danmaku_count, reply_count, favorite_count, coin_count, share_count, like_count, cid, dimension_width, dimension_height, short_link, rcmd_reason, timezone('UTC', insert_time) AS insert_time
FROM weekly_videos
WHERE aid IS NOT NULL
  AND coalesce(length(bvid) <= 20, true)
  AND coalesce(length(title) <= 255, true)
  AND coalesce(length(tname) <= 50, true)
  AND coalesce(length(owner_name) <= 100, true)
  AND coalesce(strlen(description) <= 65535, true)
  AND coalesce(strlen(dynamic) <= 65535, true)
  AND coalesce(length(pic_url) <= 255, true)
  AND coalesce(length(short_link) <= 100, true)
  AND coalesce(length(rcmd_reason) <= 255, true)
