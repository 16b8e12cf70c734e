SELECT aid, pubdate, make_timestamp(pubdate * 1000000) AS publish_time FROM weekly_videos
