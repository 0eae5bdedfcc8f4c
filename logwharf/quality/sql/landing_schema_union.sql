WITH texts AS (
    SELECT 'app' AS origin, line AS text FROM app_log_lines
    UNION ALL
    SELECT 'atm', msg_value FROM atm_messages
),
members AS (
    SELECT origin, unnest(json_keys(doc)) AS key_name, unnest(json_extract(doc, '$.*')) AS member
    FROM (SELECT origin, CASE WHEN json_valid(text) THEN text::JSON END AS doc FROM texts)
),
typed AS (
    SELECT *, coalesce(json_type(member), 'NULL') AS kind,
        if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'number', replace(lower(kind), 'varchar', 'string'))
            AS json_type
    FROM members
)
SELECT
    key_name,
    count(*) FILTER (origin = 'app') AS app_rows,
    count(*) FILTER (origin = 'atm') AS atm_rows,
    count(*) FILTER ((member ->> '$') <> '') AS filled_rows,
    string_agg(DISTINCT json_type, ',' ORDER BY json_type) AS json_types
FROM typed
GROUP BY key_name
