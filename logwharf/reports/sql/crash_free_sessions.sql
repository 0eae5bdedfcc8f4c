WITH $app_lines
SELECT
    platform,
    app_version,
    count(DISTINCT cs_sessionid) AS n_sessions,
    count(DISTINCT cs_sessionid) FILTER (eventdisplayname = 'appCrash') AS n_crashed,
    (n_sessions - n_crashed) / n_sessions AS crash_free_share
FROM lines
WHERE cs_sessionid IS NOT NULL
GROUP BY platform, app_version
