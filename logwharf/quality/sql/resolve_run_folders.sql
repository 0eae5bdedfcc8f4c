WITH runs AS (
    SELECT run_id, app_id,
        CASE WHEN coalesce(date_arg, '') = '' THEN started_at::DATE - 1
            WHEN regexp_full_match(date_arg, '\d{4}-\d\d-\d\d') AND date_arg >= '0001' THEN try_cast(date_arg AS DATE)
        END AS run_day
    FROM ingest_runs
)
SELECT
    run_id,
    run_day,
    'appId=' || runs.app_id || strftime(run_day, '/year=%Y/month=%m/day=%d') AS folder,
    count(DISTINCT file_name) AS n_files,
    count(line_id) AS n_lines,
    CASE WHEN run_day IS NULL THEN 'bad_date' WHEN n_lines = 0 THEN 'no_files' ELSE 'ready' END AS status
FROM runs
LEFT JOIN app_log_lines ON app_log_lines.app_id = runs.app_id AND folder_day = run_day
GROUP BY run_id, run_day, runs.app_id
