WITH $app_lines,
earlier AS (
    WITH staged AS (SELECT * FROM lines WHERE folder_day < DATE '2025-03-12'), $structuring
    SELECT tarih FROM structured
),
later AS (
    WITH staged AS (SELECT * FROM lines), $structuring
    SELECT tarih FROM structured
)
SELECT
    tarih,
    (SELECT count(*) FROM earlier WHERE earlier.tarih IS NOT DISTINCT FROM lines.tarih) AS rows_before,
    (SELECT count(*) FROM later WHERE later.tarih IS NOT DISTINCT FROM lines.tarih) AS rows_after,
    bool_or(folder_day >= DATE '2025-03-12') AS rewritten
FROM lines
WHERE customerid IS NOT NULL AND has_loaded_name
GROUP BY tarih
