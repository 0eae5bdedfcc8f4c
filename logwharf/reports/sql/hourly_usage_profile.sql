WITH clock AS (
    SELECT n::INTEGER AS hour_of_day,
        count(DISTINCT (customerid, cs_sessionid)) FILTER (cs_sessionid IS NOT NULL) AS n_sessions
    FROM range(24) AS hours(n)
    LEFT JOIN screen_events ON cs_start_hour = n
    GROUP BY n
)
SELECT
    hour_of_day,
    count(*) FILTER (eventdisplayname = 'viewStop') AS n_views,
    count(*) FILTER (eventdisplayname = 'buttonClick') AS n_clicks,
    count(*) FILTER (eventdisplayname = 'clientSessionStop') AS n_session_stops,
    count(*) FILTER (eventdisplayname = 'inappMessageClose') AS n_inapp_closes,
    count(*) FILTER (eventdisplayname = 'pushNotificationTapped') AS n_push_taps,
    n_sessions
FROM clock
LEFT JOIN screen_events ON enter_time_hour = hour_of_day
GROUP BY ALL
