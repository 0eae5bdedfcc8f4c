WITH files AS (
    SELECT landed_file,
        list_sort(list([timestamp_str, at_timestamp_str, customerid, eventid, message, parsed_message])) AS content
    FROM landing_rows
    GROUP BY landed_file
)
SELECT landed_file, min(landed_file) OVER (PARTITION BY content) AS original_file, len(content) AS n_rows
FROM files
QUALIFY landed_file <> original_file
