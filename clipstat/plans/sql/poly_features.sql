WITH d AS (
    SELECT DISTINCT DATE '1970-01-01' + CAST(floor(pubdate / 86400) AS INTEGER) AS pubdate_day
    FROM weekly_videos WHERE pubdate IS NOT NULL
), s AS (
    SELECT pubdate_day, row_number() OVER (ORDER BY pubdate_day) - 1 AS x FROM d
)
SELECT pubdate_day, CAST(x AS INTEGER) AS x, 1.0::DOUBLE AS f0, CAST(x AS DOUBLE) AS f1, CAST(x * x AS DOUBLE) AS f2 FROM s
