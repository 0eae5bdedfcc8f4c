-- Each delivery of an ATM message with its fields, and each message once.
envelopes AS (
    SELECT *,
        coalesce(json_type(envelope) = 'OBJECT', false) AS is_record,
        envelope ->> '$."@timestamp"' AS stamped,
        CASE WHEN json_type(envelope, '$.message') = 'VARCHAR' THEN envelope ->> '$.message' END AS message_text,
        CASE WHEN json_valid(message_text) THEN message_text END AS inner_text
    FROM (SELECT *, CASE WHEN json_valid(msg_value) THEN msg_value::JSON END AS envelope FROM atm_messages)
),
inner_fields AS (
    SELECT *,
        inner_text ->> '$.terminal.id' AS terminal_id,
        inner_text ->> '$.transaction.id' AS transaction_id,
        inner_text ->> '$.transaction.status' AS status,
        inner_text ->> '$.transaction.timestamp' AS transacted
    FROM envelopes
),
inner_values AS (
    SELECT *,
        CASE WHEN regexp_full_match(COLUMNS('^(stamped|transacted)$'), '\d+')
                AND try_cast(COLUMNS('^(stamped|transacted)$') AS BIGINT) <= 253402300799999
            THEN epoch_ms(COLUMNS('^(stamped|transacted)$')::BIGINT)
            WHEN regexp_full_match(
                COLUMNS('^(stamped|transacted)$'),
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
            )
            THEN try_cast(regexp_extract(COLUMNS('^(stamped|transacted)$'), '^.{19}(\.\d{1,3})?') AS TIMESTAMP)
                - coalesce(try_cast(ltrim(regexp_extract(COLUMNS('^(stamped|transacted)$'), '[+-]\d\d:\d\d$'), '+')
                    AS INTERVAL), INTERVAL 0 HOURS)
        END AS "\1_instant"
    FROM inner_fields
),
deliveries AS (
    SELECT *,
        CASE WHEN stamped IS NOT NULL THEN stamped_instant ELSE transacted_instant END AS stated_time,
        is_record AND (coalesce(stamped, transacted) IS NULL OR stated_time IS NOT NULL) AS is_accepted
    FROM inner_values
),
messages AS (
    SELECT DISTINCT ON (partition_no, offset_no) *, count(*) OVER (PARTITION BY partition_no, offset_no) AS n_deliveries
    FROM deliveries
)
