WITH $app_lines
SELECT line AS log_text, count(*) AS adet, tarih FROM lines WHERE tarih IS NOT NULL GROUP BY ALL
