WITH $atm_deliveries,
requests AS (
    SELECT transaction_id, min(transacted_instant) AS requested_at
    FROM messages
    WHERE status = 'requested' AND transaction_id IS NOT NULL AND transacted_instant IS NOT NULL
    GROUP BY transaction_id
)
SELECT requests.transaction_id, requested_at, min(transacted_instant) AS result_at
FROM requests
LEFT JOIN messages
    ON messages.transaction_id = requests.transaction_id AND status IN ('approved', 'declined', 'failed')
    AND transacted_instant >= requested_at
GROUP BY ALL
HAVING result_at IS NULL OR result_at > requested_at + INTERVAL 120 SECONDS
