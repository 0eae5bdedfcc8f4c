WITH offsets AS (
    SELECT partition_no, offset_no, count(*) AS n_reads,
        coalesce(offset_no - lag(offset_no) OVER (PARTITION BY partition_no ORDER BY offset_no) - 1, 0) AS gap
    FROM atm_messages
    GROUP BY partition_no, offset_no
)
SELECT
    partition_no,
    min(offset_no) AS first_offset,
    max(offset_no) AS last_offset,
    sum(n_reads)::BIGINT AS n_rows,
    count(*) AS n_messages,
    count(*) FILTER (n_reads > 1) AS n_reread,
    count(*) FILTER (gap > 0) AS n_gaps,
    sum(gap)::BIGINT AS n_missing,
    max(gap) AS largest_gap
FROM offsets
GROUP BY partition_no
