WITH $activity,
spans AS (
    SELECT min(clientcreationdate) AS opened, max(clientcreationdate) AS closed
    FROM timed
    WHERE cs_sessionid IS NOT NULL
    GROUP BY customerid, cs_sessionid
),
starts AS (
    SELECT opened,
        (SELECT count(*) FROM spans AS other WHERE own.opened BETWEEN other.opened AND other.closed) AS n_open
    FROM spans AS own
)
SELECT date_trunc('hour', opened) AS hour_start, count(*) AS n_started, max(n_open) AS peak_open,
    first(opened ORDER BY n_open DESC, opened) AS peak_at
FROM starts
GROUP BY ALL
