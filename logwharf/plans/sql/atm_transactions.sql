WITH $atm_deliveries
SELECT
    partition_no,
    offset_no,
    terminal_id,
    transaction_id,
    inner_text ->> '$.transaction.type' AS transaction_type,
    status,
    inner_text ->> '$.transaction.currency' AS currency,
    try_cast(regexp_extract(
        inner_text ->> '$.transaction.amount', '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
    ) AS DECIMAL(18, 2)) AS amount,
    transacted_instant AS transaction_time
FROM messages
WHERE transaction_id IS NOT NULL
