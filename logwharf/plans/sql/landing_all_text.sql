WITH $app_lines,
members AS (
    SELECT line_id, lower(key) AS name,
        -- Within nested JSON, characters beyond U+FFFF are written as escaped surrogate pairs.
        CASE WHEN json_type(doc -> key) IN ('OBJECT', 'ARRAY')
            THEN array_to_string([
                if(unicode(c) < 65536, c, printf('\u%X\u%X', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024))
                FOR c IN regexp_extract_all(doc ->> key, '.')
            ], '')
            ELSE coalesce(doc ->> key, '')
        END AS text
    FROM (
        SELECT *, unnest([
            'eventId', 'customerId', 'receivedAt', 'retryCount', 'debug', 'attributes', 'network', 'experiments'
        ]) AS key
        FROM lines
        WHERE is_record
    )
)
SELECT *
FROM members
PIVOT (
    first(text)
    FOR name IN ('eventid', 'customerid', 'receivedat', 'retrycount', 'debug', 'attributes', 'network', 'experiments')
)
