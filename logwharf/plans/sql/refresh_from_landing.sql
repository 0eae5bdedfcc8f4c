WITH app_log_lines AS (SELECT 0 AS line_id, parsed_message AS line FROM landing_rows WHERE parsed_message <> ''),
$app_lines,
staged AS (SELECT * FROM lines),
$structuring
SELECT * FROM headlines
