WITH labels AS (
    SELECT atr_viewid, atr_componentid, atr_label, count(*) AS n
    FROM screen_events
    WHERE eventdisplayname = 'buttonClick' AND atr_componentid IS NOT NULL
    GROUP BY ALL
)
SELECT
    atr_viewid,
    (row_number() OVER (PARTITION BY atr_viewid ORDER BY sum(n) DESC, atr_componentid))::INTEGER AS place,
    atr_componentid,
    sum(n)::BIGINT AS n_clicks,
    sum(n) / sum(sum(n)) OVER (PARTITION BY atr_viewid) AS "share",
    first(atr_label ORDER BY n DESC, atr_label) FILTER (atr_label IS NOT NULL) AS "label"
FROM labels
GROUP BY atr_viewid, atr_componentid
QUALIFY place <= 5
