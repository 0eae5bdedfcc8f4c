WITH stored AS (SELECT * REPLACE (nullif(tarih, '') AS tarih) FROM screen_events)
SELECT tarih, sum(n)::BIGINT AS rows_before, count(*) AS rows_after, max(n) > 1 AS rewritten
FROM (SELECT *, count(*) AS n FROM stored GROUP BY ALL)
GROUP BY tarih
