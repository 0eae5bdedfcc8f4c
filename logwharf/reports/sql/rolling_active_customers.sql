WITH $activity,
active AS (
    SELECT DISTINCT customerid, activity_date AS seen, min(activity_date) OVER (PARTITION BY customerid) AS first_seen
    FROM timed
)
SELECT
    activity_date,
    count(DISTINCT customerid) FILTER (seen = activity_date) AS active_1d,
    count(DISTINCT customerid) FILTER (seen > activity_date - 7) AS active_7d,
    count(DISTINCT customerid) AS active_28d,
    count(DISTINCT customerid) FILTER (first_seen = activity_date) AS n_new
FROM (SELECT DISTINCT activity_date FROM timed)
JOIN active ON seen BETWEEN activity_date - 27 AND activity_date
GROUP BY activity_date
