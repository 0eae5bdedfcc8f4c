WITH $app_lines
SELECT tarih, customerid, eventid, line_id, received_ms AS received_at, eventdisplayname,
    count(*) OVER (PARTITION BY tarih, customerid, eventid) AS n_copies
FROM lines
WHERE customerid IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tarih, customerid, eventid ORDER BY received_ms NULLS LAST, line, line_id) = 1
