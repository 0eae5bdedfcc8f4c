WITH $atm_deliveries
SELECT
    partition_no,
    offset_no,
    CASE WHEN coalesce(msg_value, '') = '' THEN 'no_value'
        WHEN NOT is_record THEN 'not_record'
        WHEN NOT is_accepted THEN 'bad_time'
        ELSE 'inner_not_json'
    END AS reason,
    NOT is_accepted AS dropped,
    n_deliveries,
    msg_value AS raw
FROM messages
WHERE NOT is_accepted OR (message_text IS NOT NULL AND inner_text IS NULL)
