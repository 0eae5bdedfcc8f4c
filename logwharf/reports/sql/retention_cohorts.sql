WITH $activity,
weeks AS (SELECT DISTINCT customerid, date_trunc('week', activity_date)::DATE AS monday FROM timed),
cohorts AS (
    SELECT customerid, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM weeks
    GROUP BY customerid
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS week_no, cohort_size, count(*) AS n_active,
    n_active / cohort_size AS retention
FROM weeks
JOIN cohorts USING (customerid)
GROUP BY cohort_week, monday, cohort_size
