WITH $activity,
taps AS (
    SELECT DISTINCT customerid, message_str, clientcreationdate AS tapped_at
    FROM screen_events
    WHERE eventdisplayname = 'pushNotificationTapped' AND clientcreationdate IS NOT NULL
),
followed AS (
    SELECT *, (
        SELECT first(view_id ORDER BY entered_at, view_id)
        FROM visits
        WHERE visits.customerid = taps.customerid AND entered_at BETWEEN tapped_at AND tapped_at + INTERVAL 60 SECONDS
    ) AS next_view
    FROM taps
)
SELECT
    message_str,
    count(*) AS n_taps,
    count(DISTINCT customerid) AS n_customers,
    count(next_view) AS n_followed,
    first(next_view ORDER BY n DESC, next_view) FILTER (next_view IS NOT NULL) AS top_view
FROM (SELECT *, count(*) OVER (PARTITION BY message_str, next_view) AS n FROM followed)
GROUP BY message_str
