WITH $app_lines,
loaded AS (
    SELECT unnest([
        'viewStop', 'clientSessionStop', 'inappMessageClose', 'pushNotificationTapped', 'buttonClick'
    ]) AS meant
)
SELECT
    eventdisplayname AS event_name,
    count(*) AS n_records,
    count(DISTINCT customerid) AS n_customers,
    min(folder_day) AS first_day,
    max(folder_day) AS last_day,
    has_loaded_name AS is_loaded,
    meant AS near_miss_of
FROM lines
LEFT JOIN loaded
    ON NOT has_loaded_name AND lower(meant) = lower(regexp_extract(eventdisplayname, '^ *([A-Za-z]+) *$', 1))
WHERE is_record
GROUP BY ALL
