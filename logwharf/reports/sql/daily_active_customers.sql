SELECT
    CASE grouping(tarih, dp_platform) WHEN 0 THEN 'day_platform' WHEN 1 THEN 'day' ELSE 'all' END AS "level",
    tarih,
    dp_platform,
    count(*) AS n_events,
    count(DISTINCT customerid) AS n_customers,
    count(DISTINCT (customerid, cs_sessionid)) FILTER (cs_sessionid IS NOT NULL) AS n_sessions
FROM screen_events
GROUP BY ROLLUP (tarih, dp_platform)
