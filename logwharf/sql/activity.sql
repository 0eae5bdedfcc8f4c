-- The structured events with a believable clock, and each session's visits with the one that follows.
timed AS (
    SELECT *, clientcreationdate::DATE AS activity_date FROM screen_events WHERE year(clientcreationdate) = 2025
),
visits AS (
    SELECT DISTINCT customerid, cs_sessionid, atr_entertime AS entered_at, atr_viewid AS view_id
    FROM screen_events
    WHERE eventdisplayname = 'viewStop' AND cs_sessionid IS NOT NULL AND atr_entertime IS NOT NULL
        AND atr_viewid IS NOT NULL
),
moves AS (
    SELECT *,
        row_number() OVER in_session AS visit_no,
        lag(view_id) OVER in_session AS previous_view,
        lead(view_id) OVER in_session AS next_view
    FROM visits
    WINDOW in_session AS (PARTITION BY customerid, cs_sessionid ORDER BY entered_at, view_id)
)
