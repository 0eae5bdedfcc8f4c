WITH $app_lines,
staged AS (SELECT * FROM lines),
$structuring
SELECT tarih, customerid, eventid, atr_viewid, cs_sessionid, cs_duration, n_views FROM kept WHERE n_views > 0
