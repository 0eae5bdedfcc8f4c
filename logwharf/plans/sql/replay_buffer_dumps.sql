WITH dumps AS (
    SELECT dump_file, json_extract(CASE WHEN json_valid(content) THEN content END, '$[*]') AS elements
    FROM buffer_dumps
),
records AS (
    SELECT dump_file, element_no,
        coalesce(element ->> '$.customerId', '') AS customerid,
        coalesce(element ->> '$.eventId', '') AS eventid,
        element ->> '$.timestamp' AS stamped,
        CASE WHEN regexp_full_match(stamped, '\d+') AND try_cast(stamped AS BIGINT) <= 253402300799999
            THEN epoch_ms(stamped::BIGINT)
            WHEN regexp_full_match(stamped, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(left(stamped, 19) AS TIMESTAMP)
                - coalesce(try_cast(ltrim(regexp_extract(stamped, '[+-]\d\d:\d\d$'), '+')
                    AS INTERVAL), INTERVAL 0 HOURS)
        END AS event_time
    FROM (SELECT dump_file, unnest(elements) AS element, generate_subscripts(elements, 1) - 1 AS element_no FROM dumps)
)
SELECT dump_file, element_no::INTEGER AS element_no, customerid, eventid,
    strftime(event_time, '%Y-%m-%d %H:%M:%S') AS timestamp_str
FROM records
ANTI JOIN (SELECT * FROM landing_rows WHERE customerid <> '' AND eventid <> '') USING (customerid, eventid)
WHERE event_time IS NOT NULL
