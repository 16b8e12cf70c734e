-- Rows of every report table, each as its own statement defines it.
SELECT 'category_counts' AS table_name, count(*) AS row_count FROM (
    SELECT tname, count(*) AS video_count,
           CAST(row_number() OVER (ORDER BY count(*) DESC, tname ASC NULLS LAST) AS INTEGER) AS rank
    FROM weekly_videos GROUP BY tname
) AS category_counts
UNION ALL
SELECT 'category_share' AS table_name, count(*) AS row_count FROM (
    WITH c AS (SELECT tname, count(*) AS video_count FROM weekly_videos GROUP BY tname)
    SELECT tname, video_count,
           100.0 * video_count / sum(video_count) OVER () AS share_pct,
           printf('%.1f', 100.0 * video_count / sum(video_count) OVER ()) || '%' AS share_label
    FROM c
) AS category_share
UNION ALL
SELECT 'category_avg_views' AS table_name, count(*) AS row_count FROM (
    SELECT tname, avg(view_count) AS avg_view_count,
           CAST(row_number() OVER (ORDER BY avg(view_count) DESC NULLS LAST, tname ASC NULLS LAST) AS INTEGER) AS rank
    FROM weekly_videos GROUP BY tname
) AS category_avg_views
UNION ALL
SELECT 'views_vs_likes' AS table_name, count(*) AS row_count FROM (
    SELECT view_count, like_count, tname FROM weekly_videos WHERE view_count > 0 AND like_count > 0
) AS views_vs_likes
UNION ALL
SELECT 'views_vs_replies' AS table_name, count(*) AS row_count FROM (
    SELECT view_count, reply_count, tname FROM weekly_videos WHERE view_count > 0 AND reply_count > 0
) AS views_vs_replies
UNION ALL
SELECT 'views_vs_danmaku' AS table_name, count(*) AS row_count FROM (
    SELECT view_count, danmaku_count, tname FROM weekly_videos WHERE view_count > 0 AND danmaku_count > 0
) AS views_vs_danmaku
UNION ALL
SELECT 'views_vs_shares' AS table_name, count(*) AS row_count FROM (
    SELECT view_count, share_count, tname FROM weekly_videos WHERE view_count > 0 AND share_count > 0
) AS views_vs_shares
UNION ALL
SELECT 'engagement_log_points' AS table_name, count(*) AS row_count FROM (
    SELECT aid, tname, metric, log10(view_count) AS log_views, log10(value) AS log_value
    FROM (
        SELECT aid, tname, view_count, 'like' AS metric, like_count AS value FROM weekly_videos
        UNION ALL SELECT aid, tname, view_count, 'reply', reply_count FROM weekly_videos
        UNION ALL SELECT aid, tname, view_count, 'danmaku', danmaku_count FROM weekly_videos
        UNION ALL SELECT aid, tname, view_count, 'share', share_count FROM weekly_videos
    ) AS pairs
    WHERE view_count > 0 AND value > 0
) AS engagement_log_points
UNION ALL
SELECT 'duration_histogram' AS table_name, count(*) AS row_count FROM (
    WITH v AS (
        SELECT CAST(duration AS DOUBLE) / 60 AS m FROM weekly_videos WHERE duration IS NOT NULL
    ), s AS (
        SELECT CASE WHEN min(m) = max(m) THEN min(m) - 0.5 ELSE min(m) END AS lo,
               CASE WHEN min(m) = max(m) THEN max(m) + 0.5 ELSE max(m) END AS hi
        FROM v HAVING count(*) > 0
    ), p AS (
        SELECT lo, (hi - lo) / 20 AS w FROM s
    ), edges AS (
        SELECT i, CAST(i AS DOUBLE) * w + lo AS edge FROM p, range(1, 20) AS t(i)
    ), binned AS (
        SELECT v.m, (SELECT count(*) FROM edges WHERE edges.edge <= v.m) AS bin FROM v
    ), counts AS (
        SELECT bin, count(*) AS n FROM binned GROUP BY bin
    )
    SELECT CAST(g.i AS INTEGER) AS bin,
           CAST(g.i AS DOUBLE) * p.w + p.lo AS bin_start,
           CAST(g.i + 1 AS DOUBLE) * p.w + p.lo AS bin_end,
           coalesce(counts.n, 0) AS video_count
    FROM p CROSS JOIN range(0, 20) AS g(i)
    LEFT JOIN counts ON counts.bin = g.i
) AS duration_histogram
UNION ALL
SELECT 'duration_kde' AS table_name, count(*) AS row_count FROM (
    WITH v AS (
        SELECT CAST(duration AS DOUBLE) / 60 AS m FROM weekly_videos WHERE duration IS NOT NULL
    ), s AS (
        SELECT count(*) AS n, min(m) AS lo, max(m) AS hi,
               stddev_samp(m) * pow(count(*), -0.2) AS h
        FROM v HAVING count(*) >= 2 AND stddev_samp(m) > 0
    ), grid AS (
        SELECT CAST(j AS INTEGER) AS grid_index, lo + CAST(j AS DOUBLE) * (hi - lo) / 199 AS x, n, lo, hi, h
        FROM s CROSS JOIN range(0, 200) AS t(j)
    ), dens AS (
        SELECT grid_index, x, n, lo, hi,
               sum(exp(-0.5 * ((x - v.m) / h) * ((x - v.m) / h))) / (n * h * sqrt(2 * pi())) AS density
        FROM grid CROSS JOIN v
        GROUP BY grid_index, x, n, lo, hi, h
    )
    SELECT grid_index, x, density, density * n * (hi - lo) / 20 AS scaled_count FROM dens
) AS duration_kde
UNION ALL
SELECT 'daily_stats' AS table_name, count(*) AS row_count FROM (
    SELECT DATE '1970-01-01' + CAST(floor(pubdate / 86400) AS INTEGER) AS pubdate_day,
           CAST(sum(view_count) AS BIGINT) AS view_count,
           CAST(sum(like_count) AS BIGINT) AS like_count,
           count(*) AS video_count
    FROM weekly_videos GROUP BY 1
) AS daily_stats
UNION ALL
SELECT 'daily_series' AS table_name, count(*) AS row_count FROM (
    WITH d AS (
        SELECT DATE '1970-01-01' + CAST(floor(pubdate / 86400) AS INTEGER) AS pubdate_day,
               CAST(sum(view_count) AS BIGINT) AS view_count,
               CAST(sum(like_count) AS BIGINT) AS like_count,
               count(*) AS video_count
        FROM weekly_videos WHERE pubdate IS NOT NULL GROUP BY 1
    )
    SELECT pubdate_day, CAST(row_number() OVER (ORDER BY pubdate_day) - 1 AS INTEGER) AS x,
           coalesce(view_count, 0) AS view_count, like_count, video_count
    FROM d
) AS daily_series
UNION ALL
SELECT 'creator_totals' AS table_name, count(*) AS row_count FROM (
    SELECT owner_name, CAST(sum(view_count) AS BIGINT) AS total_views, count(*) AS video_count
    FROM weekly_videos GROUP BY owner_name
) AS creator_totals
UNION ALL
SELECT 'top_creators' AS table_name, count(*) AS row_count FROM (
    SELECT owner_name, total_views, video_count, CAST(rank AS INTEGER) AS rank
    FROM (
        SELECT owner_name, CAST(sum(view_count) AS BIGINT) AS total_views, count(*) AS video_count,
               row_number() OVER (ORDER BY sum(view_count) DESC NULLS LAST, owner_name ASC NULLS LAST) AS rank
        FROM weekly_videos GROUP BY owner_name
    ) AS ranked
    WHERE rank <= 10
) AS top_creators
UNION ALL
SELECT 'trend_fitted' AS table_name, count(*) AS row_count FROM (
    WITH d AS (
        SELECT DATE '1970-01-01' + CAST(floor(pubdate / 86400) AS INTEGER) AS pubdate_day, coalesce(CAST(sum(view_count) AS DOUBLE), 0) AS y
        FROM weekly_videos WHERE pubdate IS NOT NULL GROUP BY 1
    ), s AS (
        SELECT pubdate_day, CAST(row_number() OVER (ORDER BY pubdate_day) - 1 AS INTEGER) AS x, y,
               count(*) OVER () AS n
        FROM d
    ), c AS (
        SELECT pubdate_day, x, y, n, x - (n - 1) / 2.0 AS xc FROM s
    ), sums AS (
        SELECT count(*) AS n, max(pubdate_day) AS last_day, (count(*) - 1) / 2.0 AS m,
               count(*) AS s0, sum(xc) AS s1, sum(xc * xc) AS s2, sum(xc * xc * xc) AS s3, sum(xc * xc * xc * xc) AS s4,
               sum(y) AS t0, sum(xc * y) AS t1, sum(xc * xc * y) AS t2,
               min(CASE WHEN x = 0 THEN y END) AS y0, min(CASE WHEN x = 1 THEN y END) AS y1
        FROM c
    ), solved AS (
        SELECT *,
               s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det
        FROM sums WHERE n >= 3
    ), centred AS (
        SELECT n, last_day, m,
               (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)) / det AS a0,
               (s0 * (t1 * s4 - s3 * t2) - t0 * (s1 * s4 - s3 * s2) + s2 * (s1 * t2 - t1 * s2)) / det AS a1,
               (s0 * (s2 * t2 - t1 * s3) - s1 * (s1 * t2 - t1 * s2) + t0 * (s1 * s3 - s2 * s2)) / det AS a2
        FROM solved
    ), model AS (
        SELECT n, last_day, a0 - a1 * m + a2 * m * m AS b0, a1 - 2 * a2 * m AS b1, a2 AS b2 FROM centred
        UNION ALL
        SELECT n, last_day, y0 AS b0,
               CASE WHEN n = 2 THEN (y1 - y0) / 2 ELSE 0.0 END AS b1,
               CASE WHEN n = 2 THEN (y1 - y0) / 2 ELSE 0.0 END AS b2
        FROM sums WHERE n BETWEEN 1 AND 2
    )
    SELECT c.pubdate_day, c.x, CAST(c.y AS BIGINT) AS actual_views, b0 + b1 * c.x + b2 * c.x * c.x AS fitted_views FROM c CROSS JOIN model
) AS trend_fitted
UNION ALL
SELECT 'trend_r2' AS table_name, count(*) AS row_count FROM (
    WITH d AS (
        SELECT DATE '1970-01-01' + CAST(floor(pubdate / 86400) AS INTEGER) AS pubdate_day, coalesce(CAST(sum(view_count) AS DOUBLE), 0) AS y
        FROM weekly_videos WHERE pubdate IS NOT NULL GROUP BY 1
    ), s AS (
        SELECT pubdate_day, CAST(row_number() OVER (ORDER BY pubdate_day) - 1 AS INTEGER) AS x, y,
               count(*) OVER () AS n
        FROM d
    ), c AS (
        SELECT pubdate_day, x, y, n, x - (n - 1) / 2.0 AS xc FROM s
    ), sums AS (
        SELECT count(*) AS n, max(pubdate_day) AS last_day, (count(*) - 1) / 2.0 AS m,
               count(*) AS s0, sum(xc) AS s1, sum(xc * xc) AS s2, sum(xc * xc * xc) AS s3, sum(xc * xc * xc * xc) AS s4,
               sum(y) AS t0, sum(xc * y) AS t1, sum(xc * xc * y) AS t2,
               min(CASE WHEN x = 0 THEN y END) AS y0, min(CASE WHEN x = 1 THEN y END) AS y1
        FROM c
    ), solved AS (
        SELECT *,
               s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det
        FROM sums WHERE n >= 3
    ), centred AS (
        SELECT n, last_day, m,
               (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)) / det AS a0,
               (s0 * (t1 * s4 - s3 * t2) - t0 * (s1 * s4 - s3 * s2) + s2 * (s1 * t2 - t1 * s2)) / det AS a1,
               (s0 * (s2 * t2 - t1 * s3) - s1 * (s1 * t2 - t1 * s2) + t0 * (s1 * s3 - s2 * s2)) / det AS a2
        FROM solved
    ), model AS (
        SELECT n, last_day, a0 - a1 * m + a2 * m * m AS b0, a1 - 2 * a2 * m AS b1, a2 AS b2 FROM centred
        UNION ALL
        SELECT n, last_day, y0 AS b0,
               CASE WHEN n = 2 THEN (y1 - y0) / 2 ELSE 0.0 END AS b1,
               CASE WHEN n = 2 THEN (y1 - y0) / 2 ELSE 0.0 END AS b2
        FROM sums WHERE n BETWEEN 1 AND 2
    )
    SELECT CAST(model.n AS BIGINT) AS n,
           CASE WHEN model.n < 2 THEN NULL
                WHEN sum((c.y - t.mean_y) * (c.y - t.mean_y)) = 0 THEN 1.0
                ELSE 1 - sum((c.y - (b0 + b1 * c.x + b2 * c.x * c.x)) * (c.y - (b0 + b1 * c.x + b2 * c.x * c.x)))
                       / sum((c.y - t.mean_y) * (c.y - t.mean_y)) END AS r2
    FROM c CROSS JOIN model CROSS JOIN (SELECT avg(y) AS mean_y FROM c) AS t
    GROUP BY model.n
) AS trend_r2
UNION ALL
SELECT 'view_forecast' AS table_name, count(*) AS row_count FROM (
    WITH d AS (
        SELECT DATE '1970-01-01' + CAST(floor(pubdate / 86400) AS INTEGER) AS pubdate_day, coalesce(CAST(sum(view_count) AS DOUBLE), 0) AS y
        FROM weekly_videos WHERE pubdate IS NOT NULL GROUP BY 1
    ), s AS (
        SELECT pubdate_day, CAST(row_number() OVER (ORDER BY pubdate_day) - 1 AS INTEGER) AS x, y,
               count(*) OVER () AS n
        FROM d
    ), c AS (
        SELECT pubdate_day, x, y, n, x - (n - 1) / 2.0 AS xc FROM s
    ), sums AS (
        SELECT count(*) AS n, max(pubdate_day) AS last_day, (count(*) - 1) / 2.0 AS m,
               count(*) AS s0, sum(xc) AS s1, sum(xc * xc) AS s2, sum(xc * xc * xc) AS s3, sum(xc * xc * xc * xc) AS s4,
               sum(y) AS t0, sum(xc * y) AS t1, sum(xc * xc * y) AS t2,
               min(CASE WHEN x = 0 THEN y END) AS y0, min(CASE WHEN x = 1 THEN y END) AS y1
        FROM c
    ), solved AS (
        SELECT *,
               s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2) AS det
        FROM sums WHERE n >= 3
    ), centred AS (
        SELECT n, last_day, m,
               (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)) / det AS a0,
               (s0 * (t1 * s4 - s3 * t2) - t0 * (s1 * s4 - s3 * s2) + s2 * (s1 * t2 - t1 * s2)) / det AS a1,
               (s0 * (s2 * t2 - t1 * s3) - s1 * (s1 * t2 - t1 * s2) + t0 * (s1 * s3 - s2 * s2)) / det AS a2
        FROM solved
    ), model AS (
        SELECT n, last_day, a0 - a1 * m + a2 * m * m AS b0, a1 - 2 * a2 * m AS b1, a2 AS b2 FROM centred
        UNION ALL
        SELECT n, last_day, y0 AS b0,
               CASE WHEN n = 2 THEN (y1 - y0) / 2 ELSE 0.0 END AS b1,
               CASE WHEN n = 2 THEN (y1 - y0) / 2 ELSE 0.0 END AS b2
        FROM sums WHERE n BETWEEN 1 AND 2
    )
    SELECT forecast_date, p AS predicted_views, printf('%.1f', p / 10000) || '万' AS predicted_views_label
    FROM (
        SELECT CAST(last_day + CAST(step AS INTEGER) AS DATE) AS forecast_date,
               b0 + b1 * (n - 1 + step) + b2 * (n - 1 + step) * (n - 1 + step) AS p
        FROM model CROSS JOIN range(1, 4) AS t(step)
    ) AS f
) AS view_forecast
