SELECT view_count, reply_count, tname FROM weekly_videos WHERE view_count > 0 AND reply_count > 0
