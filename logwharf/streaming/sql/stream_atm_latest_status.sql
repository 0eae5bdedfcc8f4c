WITH $atm_deliveries
SELECT transaction_id, status, terminal_id, transacted_instant AS status_time,
    count(*) OVER (PARTITION BY transaction_id) AS n_messages
FROM messages
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id ORDER BY transacted_instant DESC NULLS LAST, partition_no DESC, offset_no DESC
) = 1
