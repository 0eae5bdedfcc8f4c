WITH $activity,
moments AS (
    SELECT customerid, dp_platform, clientcreationdate AS valid_from, max(dp_appversionname) AS dp_appversionname
    FROM timed
    WHERE dp_platform IS NOT NULL AND dp_appversionname IS NOT NULL
    GROUP BY ALL
),
changes AS (
    SELECT *
    FROM moments
    QUALIFY dp_appversionname
        IS DISTINCT FROM lag(dp_appversionname) OVER (PARTITION BY customerid, dp_platform ORDER BY valid_from)
)
SELECT customerid, dp_platform, valid_from,
    lead(valid_from) OVER (PARTITION BY customerid, dp_platform ORDER BY valid_from) AS valid_to,
    dp_appversionname, valid_to IS NULL AS is_current
FROM changes
