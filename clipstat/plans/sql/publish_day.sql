SELECT aid, pubdate,
       DATE '1970-01-01' + CAST(floor(pubdate / 86400) AS INTEGER) AS day_utc,
       DATE '1970-01-01' + CAST(floor((pubdate + 28800) / 86400) AS INTEGER) AS day_utc8
FROM weekly_videos
