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
SELECT CAST(step AS INTEGER) AS step, CAST(last_day + CAST(step AS INTEGER) AS DATE) AS forecast_date, CAST(n - 1 + step AS INTEGER) AS x FROM model CROSS JOIN range(1, 4) AS t(step)
