WITH $activity
SELECT view_id AS from_view, next_view AS to_view, count(*) AS n_moves, count(DISTINCT customerid) AS n_customers,
    count(*) / sum(count(*)) OVER (PARTITION BY view_id) AS "share"
FROM moves
GROUP BY view_id, next_view
