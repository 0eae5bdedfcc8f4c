WITH texts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM texts
), keyed AS (
    SELECT *,
           translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *,
           length(key) >= 40 AND count(DISTINCT doc_id) OVER holders >= 5 AND doc_id < max(doc_id) OVER holders AS goes
    FROM keyed
    WINDOW holders AS (PARTITION BY key)
)
SELECT doc_id,
       count(*) AS n_lines,
       count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
