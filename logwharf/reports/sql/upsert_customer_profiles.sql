WITH $activity
SELECT
    customerid,
    min(clientcreationdate) AS first_seen,
    max(clientcreationdate) AS last_seen,
    count(*) AS n_events,
    count(DISTINCT activity_date) AS n_active_days,
    first(dp_appversionname ORDER BY clientcreationdate DESC, dp_appversionname DESC)
        FILTER (dp_appversionname IS NOT NULL) AS last_version,
    CASE WHEN first_seen >= DATE '2025-02-24' THEN 'inserted'
        WHEN last_seen < DATE '2025-02-24' THEN 'unchanged'
        ELSE 'updated'
    END AS last_change
FROM timed
GROUP BY customerid
