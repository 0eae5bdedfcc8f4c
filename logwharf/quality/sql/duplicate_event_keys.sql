WITH $app_lines,
staged AS (SELECT * FROM lines),
$structuring
SELECT
    tarih,
    customerid,
    eventid,
    count(*) AS n_lines,
    count(DISTINCT line) AS n_texts,
    count(DISTINCT eventdisplayname) AS n_names,
    min(received_ms) AS first_received,
    max(received_ms) AS last_received,
    arg_min(line_id, rn) AS kept_line_id
FROM copies
GROUP BY ALL
HAVING n_lines > 1
