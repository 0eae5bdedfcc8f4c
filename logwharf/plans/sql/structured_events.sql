WITH $app_lines,
staged AS (SELECT * FROM lines),
$structuring
SELECT * FROM structured
