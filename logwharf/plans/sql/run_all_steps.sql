WITH app_log_lines AS (SELECT 0 AS line_id, parsed_message AS line FROM landing_rows WHERE parsed_message <> ''),
$app_lines,
staged AS (SELECT * FROM lines),
$structuring
SELECT
    tarih,
    count(*) AS staged_rows,
    count(DISTINCT line) FILTER (tarih IS NOT NULL) AS count_rows,
    count(tarih) AS adet_sum,
    (SELECT count(*) FROM structured WHERE structured.tarih IS NOT DISTINCT FROM staged.tarih) AS structured_rows
FROM staged
GROUP BY tarih
