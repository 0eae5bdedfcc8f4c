WITH $activity,
latest AS (
    SELECT DISTINCT ON (activity_date, dp_platform, customerid) activity_date, dp_platform, dp_appversionname
    FROM timed
    WHERE dp_platform IS NOT NULL AND dp_appversionname IS NOT NULL
    ORDER BY clientcreationdate DESC, dp_appversionname DESC
)
SELECT *, count(*) AS n_customers, count(*) / sum(count(*)) OVER (PARTITION BY activity_date, dp_platform) AS "share"
FROM latest
GROUP BY activity_date, dp_platform, dp_appversionname
