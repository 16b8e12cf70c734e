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
