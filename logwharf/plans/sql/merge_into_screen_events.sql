WITH $app_lines,
staged AS (SELECT * FROM lines),
$structuring,
existing AS (SELECT nullif(tarih, '') AS tarih, customerid, eventid FROM screen_events),
incoming AS (SELECT nullif(tarih, '') AS tarih, customerid, eventid FROM structured),
outcomes AS (
    SELECT tarih, 'existing' AS outcome FROM existing
    UNION ALL
    SELECT tarih, if(EXISTS (
        SELECT 1
        FROM existing
        WHERE existing.tarih IS NOT DISTINCT FROM incoming.tarih AND existing.customerid = incoming.customerid
            AND existing.eventid IS NOT DISTINCT FROM incoming.eventid
    ), 'skipped', 'inserted')
    FROM incoming
)
SELECT
    tarih,
    count(*) FILTER (outcome = 'existing') AS existing_rows,
    count(*) FILTER (outcome = 'inserted') AS inserted_rows,
    count(*) FILTER (outcome = 'skipped') AS skipped_rows,
    count(*) FILTER (outcome <> 'skipped') AS final_rows
FROM outcomes
GROUP BY tarih
