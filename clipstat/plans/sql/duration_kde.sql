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
