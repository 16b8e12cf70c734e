SELECT aid, timezone('UTC', insert_time) AS insert_time, reasons
FROM (
    SELECT aid, insert_time, list_filter([
        CASE WHEN aid IS NULL THEN 'aid_missing' END,
        CASE WHEN length(bvid) > 20 THEN 'bvid_too_long' END,
        CASE WHEN length(title) > 255 THEN 'title_too_long' END,
        CASE WHEN length(tname) > 50 THEN 'tname_too_long' END,
        CASE WHEN length(owner_name) > 100 THEN 'owner_name_too_long' END,
        CASE WHEN strlen(description) > 65535 THEN 'description_too_long' END,
        CASE WHEN strlen(dynamic) > 65535 THEN 'dynamic_too_long' END,
        CASE WHEN length(pic_url) > 255 THEN 'pic_url_too_long' END,
        CASE WHEN length(short_link) > 100 THEN 'short_link_too_long' END,
        CASE WHEN length(rcmd_reason) > 255 THEN 'rcmd_reason_too_long' END
    ], lambda r: r IS NOT NULL) AS reasons
    FROM weekly_videos
) AS checked
WHERE len(reasons) > 0
