WITH $app_lines,
staged AS (SELECT * FROM lines WHERE is_accepted),
$structuring
SELECT * FROM headlines
