SELECT
    landed_file,
    count(*) AS n_rows,
    count(nullif(parsed_message, '')) AS n_payloads,
    min(nullif(timestamp_str, '')) AS first_time,
    max(nullif(timestamp_str, '')) AS last_time
FROM landing_rows
GROUP BY landed_file
