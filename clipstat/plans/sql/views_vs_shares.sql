SELECT view_count, share_count, tname FROM weekly_videos WHERE view_count > 0 AND share_count > 0
