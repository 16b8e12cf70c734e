SELECT aid, view_count, printf('%.1f', CAST(view_count AS DOUBLE) / 10000) || '万' AS view_label FROM weekly_videos
