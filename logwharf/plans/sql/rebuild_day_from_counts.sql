WITH $app_lines,
staged AS (SELECT * FROM lines),
$structuring
SELECT * FROM headlines WHERE tarih = '2025-03-05'
