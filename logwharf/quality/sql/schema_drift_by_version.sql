WITH $app_lines,
records AS (
    SELECT line_id, app_version, doc, count(*) OVER (PARTITION BY app_version) AS n_all
    FROM lines
    WHERE app_version IS NOT NULL
),
members AS (
    SELECT line_id, app_version, n_all, unnest(json_keys(doc)) AS path, unnest(json_extract(doc, '$.*')) AS member
    FROM records
),
paths AS (
    SELECT * FROM members
    UNION ALL
    SELECT line_id, app_version, n_all, path || '.' || unnest(json_keys(member)), unnest(json_extract(member, '$.*'))
    FROM members
),
typed AS (
    SELECT *, coalesce(json_type(member), 'NULL') AS kind,
        if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), 'number', replace(lower(kind), 'varchar', 'string'))
            AS json_type
    FROM paths
)
SELECT app_version, path, json_type, count(DISTINCT line_id) AS n_records, n_records / n_all AS "share",
    count(*) OVER (PARTITION BY path, json_type) AS n_versions
FROM typed
GROUP BY app_version, path, json_type, n_all
