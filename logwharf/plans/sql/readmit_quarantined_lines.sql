WITH $app_lines,
staged AS (SELECT * FROM lines),
$structuring
SELECT
    line_id,
    is_record AS readmitted,
    CASE WHEN is_record THEN '2025-03-18 03:00:00' END AS timestamp_str,
    tarih,
    line IN (SELECT line FROM spans) AS in_structured
FROM lines
WHERE NOT is_accepted
