WITH $activity,
steps(step_no, view_id, pattern) AS (
    VALUES (1, 'transfer_form', '%1%'), (2, 'transfer_confirm', '%1%2%'), (3, 'transfer_done', '%1%2%3%')
),
routes AS (
    SELECT customerid, string_agg(step_no::VARCHAR, '' ORDER BY visit_no) AS route
    FROM moves
    JOIN steps USING (view_id)
    GROUP BY customerid, cs_sessionid
)
SELECT step_no, view_id, count(route) AS n_sessions, count(DISTINCT customerid) AS n_customers,
    count(route) / nullif(first(count(route)) OVER (ORDER BY step_no), 0) AS share_of_first
FROM steps
LEFT JOIN routes ON route LIKE pattern
GROUP BY step_no, view_id
