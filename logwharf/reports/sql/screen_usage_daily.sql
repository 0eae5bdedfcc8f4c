SELECT
    tarih,
    atr_viewid,
    count(*) AS n_views,
    count(DISTINCT customerid) AS n_customers,
    count(dwell) AS n_timed,
    coalesce(sum(dwell), 0) AS total_ms,
    median(dwell) AS median_ms
FROM (SELECT *, CASE WHEN duration > 0 AND duration <= 3600000 THEN duration END AS dwell FROM screen_events)
WHERE eventdisplayname = 'viewStop' AND atr_viewid IS NOT NULL
GROUP BY ALL
