WITH $app_lines,
staged AS (SELECT * FROM lines),
$structuring,
fates AS (
    SELECT lines.folder_day,
        CASE WHEN NOT lines.is_record THEN 'not_record'
            WHEN lines.customerid IS NULL THEN 'no_customer'
            WHEN NOT lines.has_loaded_name THEN 'other_name'
            WHEN n_views IS NULL THEN 'duplicate'
            WHEN n_views > 0 THEN 'covered_stop'
            ELSE 'loaded'
        END AS fate
    FROM lines
    LEFT JOIN kept USING (line_id)
)
SELECT
    folder_day,
    count(*) AS n_lines,
    count(*) FILTER (fate = 'not_record') AS not_record,
    count(*) FILTER (fate = 'no_customer') AS no_customer,
    count(*) FILTER (fate = 'other_name') AS other_name,
    count(*) FILTER (fate = 'duplicate') AS duplicate,
    count(*) FILTER (fate = 'covered_stop') AS covered_stop,
    count(*) FILTER (fate = 'loaded') AS loaded
FROM fates
GROUP BY folder_day
