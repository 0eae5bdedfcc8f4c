WITH $activity,
paths AS (
    SELECT customerid, cs_sessionid, view_id AS view_1, lead(view_id, 1) OVER in_session AS view_2,
        lead(view_id, 2) OVER in_session AS view_3, lead(view_id, 3) OVER in_session AS view_4
    FROM moves
    WHERE view_id IS DISTINCT FROM previous_view
    WINDOW in_session AS (PARTITION BY customerid, cs_sessionid ORDER BY visit_no)
),
counted AS (
    SELECT view_1, view_2, view_3, view_4, count(DISTINCT (customerid, cs_sessionid)) AS n_sessions, count(*) AS n_times
    FROM paths
    WHERE view_4 IS NOT NULL
    GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY n_sessions DESC, n_times DESC, view_1, view_2, view_3, view_4))::INTEGER AS place, *
FROM counted
QUALIFY place <= 100
