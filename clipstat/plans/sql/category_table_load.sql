SELECT tid, tname FROM video_categories
