WITH $app_lines,
staged AS (SELECT * FROM lines),
$structuring,
sides AS (
    SELECT {tarih: nullif(tarih, ''), customerid: customerid, eventid: eventid} AS key,
        * EXCLUDE (tarih, customerid, eventid)
    FROM (SELECT true AS is_stored, * FROM screen_events UNION ALL BY NAME SELECT false AS is_stored, * FROM structured)
),
cells AS (
    FROM (SELECT key, is_stored, COLUMNS(* EXCLUDE (key, is_stored))::VARCHAR FROM sides)
    UNPIVOT INCLUDE NULLS (content FOR name IN (COLUMNS(* EXCLUDE (key, is_stored))))
),
changes AS (
    SELECT key, string_agg(DISTINCT name, ',' ORDER BY name) AS names
    FROM cells AS old JOIN cells AS new USING (key, name)
    WHERE old.is_stored AND NOT new.is_stored AND old.content IS DISTINCT FROM new.content
    GROUP BY key
)
SELECT
    key.tarih,
    key.customerid,
    key.eventid,
    CASE WHEN bool_and(is_stored) THEN 'only_stored'
        WHEN NOT bool_or(is_stored) THEN 'only_built'
        WHEN names IS NULL THEN 'same'
        ELSE 'changed'
    END AS status,
    count(*) FILTER (is_stored) AS n_stored,
    coalesce(names, '') AS changed_columns
FROM sides LEFT JOIN changes USING (key)
GROUP BY key, names
