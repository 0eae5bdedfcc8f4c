WITH $app_lines,
conversions AS (
    SELECT eventdisplayname AS event_name, unnest([
        {path: 'clientCreationDate', field: created, failed: created_wall IS NULL},
        {path: 'attributes.enterTime', field: entered, failed: entered_wall IS NULL},
        {path: 'attributes.exitTime', field: exited, failed: exited_wall IS NULL},
        {path: 'attributes.duration', field: atr_length, failed: atr_duration IS NULL},
        {path: 'clientSession.duration', field: cs_length, failed: cs_duration IS NULL},
        {path: 'receivedAt', field: received, failed: received_ms IS NULL},
        {path: 'clientSession.startDateTime', field: started, failed: started_ms IS NULL},
        {path: 'clientSession.stopDateTime', field: stopped, failed: stopped_ms IS NULL}
    ], recursive := true)
    FROM lines
    WHERE has_loaded_name
)
SELECT event_name, path, count(*) AS n_records, count(*) FILTER (field IS NULL) AS n_missing,
    count(field) FILTER (failed) AS n_failed, min(field) FILTER (failed) AS example
FROM conversions
GROUP BY ALL
